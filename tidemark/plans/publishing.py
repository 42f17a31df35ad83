"""Publishing loaded tables as new versions, all or nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_dir
from tidemark.sources import versioned
from tidemark.sources.tables import SCHEMAS, read_table


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Publish each table as a new committed version below ``out_root``.

    Returns one row per table: ``table_name``, ``version`` (the committed data
    path, as a reader resolves it) and ``rows`` read back from that version.
    """
    frames = []
    for name, df in tables.items():
        versioned.publish(df, f"{out_root}/{name}")
        latest = versioned.latest_version(spark, f"{out_root}/{name}")
        published = spark.read.schema(SCHEMAS[name]).parquet(f"{latest}/data")
        frames.append(
            published.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(f"{latest}/data").alias("version"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, frames)


def publish_table_version_from_tables(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Publish station_state and obs_history as new versions of their tables."""
    tables = {name: read_table(spark, root, name) for name in ("station_state", "obs_history")}
    return publish_tables(spark, tables, out_root or work_dir(spark, "published"))
