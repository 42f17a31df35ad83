"""Versioned tables: publish all or nothing, read the newest committed version.

A table is a folder of versions. Each publish writes a new version folder
(never the folder being read), whose ``data`` sub-folder is committed by
Spark's output committer with a ``_SUCCESS`` marker at job commit. Readers
take the newest version whose data is committed, so they see either the old
or the new table, never a half-written one.

A table set (several tables loaded together) is one version holding a folder
per table, with a small manifest as its ``data``, written last: the set
becomes visible all at once.

Folder names sort by creation time (``v<epoch millis>-<random>``). Listing
goes through the Hadoop file-system API, so the same code works on local
disks and on the shared cluster file systems.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def new_version_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/{_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    table_root: str,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new committed version of the table; returns the data path."""
    version = new_version_path(table_root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{version}/data")
    return f"{version}/data"


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Committed version folders, oldest first."""
    if not _exists(spark, table_root):
        return []
    fs, hpath = _fs(spark, table_root)
    names = sorted(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(_PREFIX)
    )
    root = table_root.rstrip("/")
    return [f"{root}/{n}" for n in names if _exists(spark, f"{root}/{n}/data/_SUCCESS")]


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    versions = committed_versions(spark, table_root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version of the table, or None when there is none."""
    version = latest_version(spark, table_root)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(f"{version}/data")


def publish_set(spark: SparkSession, tables: dict[str, DataFrame], set_root: str) -> str:
    """Publish several tables as one version: all become visible together or none does.

    Each table is written to ``<version>/<name>``; a one-row manifest naming
    them is written last as the version's ``data``, so the version counts as
    committed only once every table is complete. Returns the version folder.
    """
    version = new_version_path(set_root)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
    manifest = spark.createDataFrame([(",".join(tables),)], "tables string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{version}/data")
    return version


def read_set_table(spark: SparkSession, set_root: str, name: str, schema: T.StructType) -> DataFrame | None:
    """Table ``name`` of the newest committed table set, or None when there is none."""
    version = latest_version(spark, set_root)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(f"{version}/{name}")
