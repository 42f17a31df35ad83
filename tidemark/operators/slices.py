"""Ordered work on groups of any size, in slices of like size.

A group that holds a large share of all rows can't be sorted or numbered in one
task. Range partitions over (key, order) spread it; what a slice needs to know of
the others is a row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored


def range_slices(rows: DataFrame, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """The rows with ``_slice``, the range of ``columns`` that they fall in.

    They are stored, so that every reader sees the same bounds.
    """
    ranged = rows.repartitionByRange(partitions, *columns) if partitions else rows.repartitionByRange(*columns)
    return stored(rows.sparkSession, ranged.withColumn("_slice", F.spark_partition_id()), "slices")


def numbered(rows: DataFrame, key: str, order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's number within its key, from 1, by ``order`` (NULLs first)."""
    sliced = range_slices(rows, [key, *order], partitions)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced.groupBy("_slice", key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_slice", key, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy("_slice", key).orderBy(*order))
    return (
        sliced.withColumn("_within", within)
        .join(before, ["_slice", key])
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_slice", "_before", "_within")
    )
