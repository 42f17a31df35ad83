"""Overlap detection among half-open periods of the same key, without pairs.

A period ``[start, end)`` (open end = unbounded) overlaps another of its key
exactly when, in (start, row id) order, an earlier period ends after it starts
or the next period starts before it ends. Both tests are a prefix maximum and
a suffix minimum, computed in two levels so that no key's history, however
hot, is sorted in one task:

1. rows are range-partitioned on (key, start, row id); Spark samples the
   boundaries, so a key holding a large share of the rows (even identical
   copies, which differ in row id) is spread over many partitions. Each
   (partition, key) slice is then ranked on its own;
2. per slice the largest end and the smallest start are rolled up, and a
   window over the few slices of each key carries them across slices.

No pairs are emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.slices import range_slices

# Upper bound standing in for an open end.
_OPEN_END = "9999-12-31 23:59:59"


def overlapping_periods(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    row_id: str,
    partitions: int | None = None,
) -> DataFrame:
    """Rows of ``df`` (``row_id``, ``key``) overlapping another row of the same key.

    Rows with a NULL key or start, or ending before they start, are ignored;
    empty periods (end equal to start) overlap nothing. ``partitions`` sets
    the number of range partitions (default: the session's shuffle
    partitions).
    """
    end_or_open = F.coalesce(F.col(end), F.lit(_OPEN_END).cast("timestamp_ntz"))
    rows = df.where(
        F.col(key).isNotNull()
        & F.col(start).isNotNull()
        & (F.col(end).isNull() | (F.col(end) > F.col(start)))
    ).select(
        F.col(row_id).alias("_id"),
        F.col(key).alias("_key"),
        F.col(start).alias("_start"),
        end_or_open.alias("_end"),
    )
    sliced = range_slices(rows, ["_key", "_start", "_id"], partitions)

    local = Window.partitionBy("_slice", "_key").orderBy("_start", "_id")
    ranked = sliced.withColumn(
        "_prev_end", F.max("_end").over(local.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_next_start", F.lead("_start").over(local))

    across = Window.partitionBy("_key").orderBy("_slice")
    slices = (
        sliced.groupBy("_slice", "_key")
        .agg(F.max("_end").alias("_s_end"), F.min("_start").alias("_s_start"))
        .withColumn(
            "_before_end", F.max("_s_end").over(across.rowsBetween(Window.unboundedPreceding, -1))
        )
        .withColumn(
            "_after_start", F.min("_s_start").over(across.rowsBetween(1, Window.unboundedFollowing))
        )
        .select("_slice", "_key", "_before_end", "_after_start")
    )
    joined = ranked.join(slices, ["_slice", "_key"])
    overlaps = (F.greatest("_prev_end", "_before_end") > F.col("_start")) | (
        F.least("_next_start", "_after_start") < F.col("_end")
    )
    return joined.where(overlaps).select(F.col("_id").alias(row_id), F.col("_key").alias(key))
