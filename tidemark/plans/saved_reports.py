"""Saved SQL reports, chosen by name, run by Spark SQL over the status tables.

A report is a ``<name>.sql`` file in a report folder (by default the
``reports`` folder beside this module). Its text may use named parameters
such as ``:as_of``, bound by Spark, never by string formatting.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.formatting import format_for_display
from tidemark.functions.predicates import DateLike
from tidemark.plans import status
from tidemark.sources.tables import read_table

STATUS_TABLES = ("objects", "status_history", "status_codes", "plans")


def _folder(folder: str | None) -> str:
    return folder or str(resources.files("tidemark.plans") / "reports")


def list_reports(folder: str | None = None) -> list[str]:
    """Report names (file stems), sorted."""
    path = _folder(folder)
    return sorted(f[: -len(".sql")] for f in os.listdir(path) if f.endswith(".sql"))


def report_text(name: str, folder: str | None = None) -> str:
    if name not in list_reports(folder):
        raise KeyError(f"no saved report named {name!r}")
    with open(os.path.join(_folder(folder), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def run_report(
    spark: SparkSession,
    name: str,
    tables: dict[str, DataFrame],
    args: dict | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run the named report."""
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    text = report_text(name, folder)
    used = {k: v for k, v in (args or {}).items() if f":{k}" in text}
    return spark.sql(text, args=used) if used else spark.sql(text)


def run_report_from_tables(
    spark: SparkSession, root: str, name: str, as_of: DateLike = None, folder: str | None = None
) -> DataFrame:
    tables = {t: read_table(spark, root, t) for t in STATUS_TABLES}
    args = {"as_of": str(as_of)} if as_of is not None else {"as_of": str(_today(spark))}
    return run_report(spark, name, tables, args, folder)


def _today(spark: SparkSession):
    return spark.range(1).selectExpr("current_date() AS d").first()["d"]


def inactive_objects_formatted_from_tables(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """The inactive-periods report as display text."""
    return format_for_display(status.inactive_objects_from_tables(spark, root, as_of))


def latest_status_formatted_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The latest-status report as display text."""
    return format_for_display(status.latest_status_from_tables(spark, root))


# ------------------------------------------------ reference SQL (DuckDB dialect)

INACTIVE_OBJECTS_FORMATTED_SQL = """
SELECT CAST(o.object_number AS VARCHAR) AS object_number,
       STRFTIME(h.valid_from, '%Y-%m-%d') AS valid_from,
       STRFTIME(h.valid_to, '%Y-%m-%d') AS valid_to
FROM status_history h JOIN objects o ON h.object_id = o.object_id
WHERE h.status_code = 2 AND (h.valid_to IS NULL OR h.valid_to >= DATE '{as_of}')
"""
