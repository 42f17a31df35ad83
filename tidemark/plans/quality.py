"""Integrity checks for the declared constraints, and a clean load of the status tables.

Parquet enforces neither keys nor NOT NULL, so each declared constraint is a
job that returns its violations. All checks are aggregations or anti joins
with map-side combining; none collects a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.intervals import overlapping_periods
from tidemark.session import checkpoint_dir
from tidemark.sources import versioned
from tidemark.sources.tables import DECLARED_KEYS, REQUIRED_COLUMNS, SCHEMAS, read_table

STATUS_TABLES = ("objects", "status_codes", "status_history", "plans")
KEYED_TABLES = STATUS_TABLES + ("station_state", "obs_history")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared key values held by two or more rows; NULL values are not counted."""
    found = []
    for table, columns in DECLARED_KEYS:
        df = tables[table]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        found.append(
            df.where(not_null)
            .groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(columns)).alias("key_columns"),
                F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("key_value"),
                "rows",
            )
        )
    return _union(found)


def orphan_rows(objects: DataFrame, history: DataFrame, plans: DataFrame) -> DataFrame:
    """Status periods and plans whose non-NULL object id is not an object."""
    ids = objects.select("object_id").where(F.col("object_id").isNotNull()).distinct()

    def orphans(df: DataFrame, table: str, row_id: str) -> DataFrame:
        return (
            df.where(F.col("object_id").isNotNull())
            .join(ids, "object_id", "left_anti")
            .select(F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), "object_id")
        )

    return orphans(history, "status_history", "status_id").unionByName(
        orphans(plans, "plans", "plan_id")
    )


def invalid_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per row and required column left NULL (one scan per table)."""
    found = []
    for table, columns in REQUIRED_COLUMNS.items():
        row_id = SCHEMAS[table].fieldNames()[0]
        missing = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
            lambda c: c.isNotNull(),
        )
        found.append(
            tables[table]
            .where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
            .select(
                F.lit(table).alias("table_name"),
                F.col(row_id).alias("row_id"),
                F.explode(missing).alias("column_name"),
            )
        )
    return _union(found)


def unknown_status_codes(history: DataFrame, codes: DataFrame) -> DataFrame:
    """History codes missing from the code table, with row and object counts."""
    known = codes.select("status_code").distinct()
    return (
        history.where(F.col("status_code").isNotNull())
        .join(known, "status_code", "left_anti")
        .groupBy("status_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("object_id").alias("objects"))
    )


def overlapping_status_periods(history: DataFrame) -> DataFrame:
    """Status periods overlapping another period of the same object."""
    return overlapping_periods(history, "object_id", "valid_from", "valid_to", "status_id").select(
        "status_id", "object_id"
    )


def multiple_open_statuses(history: DataFrame) -> DataFrame:
    """Objects with two or more open-ended status periods."""
    return (
        history.where(F.col("object_id").isNotNull() & F.col("valid_to").isNull())
        .groupBy("object_id")
        .agg(F.count(F.lit(1)).alias("open_rows"))
        .where(F.col("open_rows") >= 2)
    )


def inverted_periods(history: DataFrame, plans: DataFrame) -> DataFrame:
    """Status periods and plans that end before they start."""

    def inverted(df: DataFrame, table: str, row_id: str) -> DataFrame:
        return df.where(F.col("valid_to") < F.col("valid_from")).select(
            F.lit(table).alias("table_name"),
            F.col(row_id).alias("row_id"),
            "object_id",
            "valid_from",
            "valid_to",
        )

    return inverted(history, "status_history", "status_id").unionByName(
        inverted(plans, "plans", "plan_id")
    )


def integrity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and check, for checks that found any."""

    def per_table(df: DataFrame, check: str) -> DataFrame:
        return df.groupBy("table_name").agg(
            F.lit(check).alias("check_name"), F.count(F.lit(1)).alias("violations")
        )

    unknown = unknown_status_codes(tables["status_history"], tables["status_codes"]).agg(
        F.lit("status_history").alias("table_name"),
        F.lit("unknown_code").alias("check_name"),
        F.sum("rows").cast("bigint").alias("violations"),
    )
    parts = [
        per_table(duplicate_keys(tables), "duplicate_key"),
        per_table(orphan_rows(tables["objects"], tables["status_history"], tables["plans"]), "orphan"),
        per_table(invalid_rows(tables), "null_required"),
        per_table(inverted_periods(tables["status_history"], tables["plans"]), "inverted_period"),
        unknown,
    ]
    return _union(parts).where(F.col("violations") > 0).select(
        "table_name", "check_name", "violations"
    )


def clean_status_tables(
    tables: dict[str, DataFrame], materialize: bool = False
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split the status tables into clean rows and quarantined rows.

    Objects keep rows whose id and number each occur once; codes keep rows
    with a unique, non-NULL code and a text; periods and plans keep rows
    with their required columns and a known clean object (periods also need
    a unique id). Unknown codes, overlaps and inverted or future periods stay,
    as no declared constraint forbids them. The quarantine holds
    ``table_name``, ``reason`` and the row as JSON.

    With ``materialize`` the flagged objects, which four outputs read, are
    checkpointed once instead of being recomputed for each.
    """

    def flag_unique(df: DataFrame, cols: tuple[str, ...], reason: str) -> DataFrame:
        holders = F.count(F.lit(1)).over(Window.partitionBy(*cols))
        is_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        return df.withColumn(
            "_reason",
            F.coalesce(
                F.col("_reason"),
                F.when(is_null, F.lit(f"null_{reason}")).when(
                    holders > 1, F.lit(f"duplicate_{reason}")
                ),
            ),
        )

    def required(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
        reason = F.lit(None).cast("string")
        for c in reversed(cols):
            reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
        return df.withColumn("_reason", F.coalesce(F.col("_reason"), reason))

    def start(df: DataFrame) -> DataFrame:
        return df.withColumn("_reason", F.lit(None).cast("string"))

    objects = flag_unique(start(tables["objects"]), ("object_id",), "object_id")
    objects = flag_unique(objects, ("object_number",), "object_number")
    objects = required(objects, ("object_number",))
    if materialize:
        checkpoint_dir(objects.sparkSession)
        objects = objects.checkpoint(eager=True)
    codes = flag_unique(start(tables["status_codes"]), ("status_code",), "status_code")
    codes = required(codes, ("status_text",))

    clean_ids = objects.where(F.col("_reason").isNull()).select("object_id").withColumn(
        "_object_ok", F.lit(True)
    )

    def with_parent(df: DataFrame) -> DataFrame:
        joined = df.join(clean_ids, "object_id", "left")
        return joined.withColumn(
            "_reason",
            F.coalesce(F.col("_reason"), F.when(F.col("_object_ok").isNull(), F.lit("unknown_object"))),
        ).drop("_object_ok")

    history = flag_unique(start(tables["status_history"]), ("status_id",), "status_id")
    history = with_parent(required(history, REQUIRED_COLUMNS["status_history"]))
    plans = flag_unique(start(tables["plans"]), ("plan_id",), "plan_id")
    plans = with_parent(required(plans, REQUIRED_COLUMNS["plans"]))

    flagged = {"objects": objects, "status_codes": codes, "status_history": history, "plans": plans}
    clean = {
        name: df.where(F.col("_reason").isNull()).select(*SCHEMAS[name].fieldNames())
        for name, df in flagged.items()
    }
    quarantine = _union(
        [
            df.where(F.col("_reason").isNotNull()).select(
                F.lit(name).alias("table_name"),
                F.col("_reason").alias("reason"),
                F.to_json(F.struct(*SCHEMAS[name].fieldNames())).alias("row"),
            )
            for name, df in flagged.items()
        ]
    )
    return clean, quarantine


def load_status_tables(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Publish the clean status tables and their quarantine below ``out_root``.

    The four clean tables and the quarantine form one version of the table
    set, committed together, so readers never see clean tables from
    different loads. Returns the clean status history as published.
    """
    clean, quarantine = clean_status_tables(tables, materialize=True)
    versioned.publish_set(spark, {**clean, "quarantine": quarantine}, out_root)
    return versioned.read_set_table(spark, out_root, "status_history", SCHEMAS["status_history"])


# ---------------------------------------------------------------- table jobs


def _tables(spark: SparkSession, root: str, names=KEYED_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def duplicate_keys_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(_tables(spark, root))


def orphan_rows_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, STATUS_TABLES)
    return orphan_rows(t["objects"], t["status_history"], t["plans"])


def invalid_rows_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return invalid_rows(_tables(spark, root, STATUS_TABLES))


def unknown_status_codes_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return unknown_status_codes(
        read_table(spark, root, "status_history"), read_table(spark, root, "status_codes")
    )


def overlapping_status_periods_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return overlapping_status_periods(read_table(spark, root, "status_history"))


def multiple_open_statuses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return multiple_open_statuses(read_table(spark, root, "status_history"))


def inverted_periods_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return inverted_periods(read_table(spark, root, "status_history"), read_table(spark, root, "plans"))


def integrity_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return integrity_summary(_tables(spark, root))


def load_status_tables_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    from tidemark.session import work_dir

    target = out_root or work_dir(spark, "status_tables")
    return load_status_tables(spark, _tables(spark, root, STATUS_TABLES), target)


# ------------------------------------------------ reference SQL (DuckDB dialect)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{",".join(c)}' AS key_columns,
       CONCAT_WS(',', {", ".join(f"CAST({x} AS VARCHAR)" for x in c)}) AS key_value, COUNT(*) AS rows
FROM {t} WHERE {" AND ".join(f"{x} IS NOT NULL" for x in c)}
GROUP BY {", ".join(c)} HAVING COUNT(*) > 1"""
    for t, c in DECLARED_KEYS
)

ORPHAN_ROWS_SQL = """
SELECT 'status_history' AS table_name, status_id AS row_id, object_id FROM status_history h
WHERE object_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM objects o WHERE o.object_id = h.object_id)
UNION ALL
SELECT 'plans', plan_id, object_id FROM plans p
WHERE object_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM objects o WHERE o.object_id = p.object_id)
"""

INVALID_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {SCHEMAS[t].fieldNames()[0]} AS row_id, '{c}' AS column_name "
    f"FROM {t} WHERE {c} IS NULL"
    for t, cols in REQUIRED_COLUMNS.items()
    for c in cols
)

UNKNOWN_STATUS_CODES_SQL = """
SELECT status_code, COUNT(*) AS rows, COUNT(DISTINCT object_id) AS objects
FROM status_history h
WHERE status_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM status_codes c WHERE c.status_code = h.status_code)
GROUP BY status_code
"""

OVERLAPPING_STATUS_PERIODS_SQL = """
WITH p AS (
    SELECT status_id, object_id, valid_from AS s, COALESCE(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS e
    FROM status_history
    WHERE object_id IS NOT NULL AND valid_from IS NOT NULL
      AND (valid_to IS NULL OR valid_to > valid_from)
), ordered AS (
    SELECT *,
           MAX(e) OVER (PARTITION BY object_id ORDER BY s, status_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end,
           LEAD(s) OVER (PARTITION BY object_id ORDER BY s, status_id) AS next_start
    FROM p
)
SELECT status_id, object_id FROM ordered WHERE prev_end > s OR next_start < e
"""

MULTIPLE_OPEN_STATUSES_SQL = """
SELECT object_id, COUNT(*) AS open_rows FROM status_history
WHERE object_id IS NOT NULL AND valid_to IS NULL
GROUP BY object_id HAVING COUNT(*) >= 2
"""

INVERTED_PERIODS_SQL = """
SELECT 'status_history' AS table_name, status_id AS row_id, object_id, valid_from, valid_to
FROM status_history WHERE valid_to < valid_from
UNION ALL
SELECT 'plans', plan_id, object_id, valid_from, valid_to FROM plans WHERE valid_to < valid_from
"""

INTEGRITY_SUMMARY_SQL = f"""
SELECT table_name, check_name, violations FROM (
    SELECT table_name, 'duplicate_key' AS check_name, COUNT(*) AS violations
    FROM ({DUPLICATE_KEYS_SQL}) d GROUP BY table_name
    UNION ALL
    SELECT table_name, 'orphan', COUNT(*) FROM ({ORPHAN_ROWS_SQL}) o GROUP BY table_name
    UNION ALL
    SELECT table_name, 'null_required', COUNT(*) FROM ({INVALID_ROWS_SQL}) i GROUP BY table_name
    UNION ALL
    SELECT table_name, 'inverted_period', COUNT(*) FROM ({INVERTED_PERIODS_SQL}) v GROUP BY table_name
    UNION ALL
    SELECT 'status_history', 'unknown_code', SUM(rows) FROM ({UNKNOWN_STATUS_CODES_SQL}) u
) WHERE violations > 0
"""

LOAD_STATUS_TABLES_SQL = """
WITH clean_objects AS (
    SELECT object_id FROM objects o
    WHERE object_id IS NOT NULL AND object_number IS NOT NULL
      AND (SELECT COUNT(*) FROM objects x WHERE x.object_id = o.object_id) = 1
      AND (SELECT COUNT(*) FROM objects x WHERE x.object_number = o.object_number) = 1
)
SELECT h.* FROM status_history h
WHERE h.object_id IS NOT NULL AND h.status_code IS NOT NULL AND h.valid_from IS NOT NULL
  AND h.status_id IS NOT NULL
  AND h.object_id IN (SELECT object_id FROM clean_objects)
  AND (SELECT COUNT(*) FROM status_history x WHERE x.status_id = h.status_id) = 1
"""
