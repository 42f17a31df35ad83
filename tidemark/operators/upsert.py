"""Keyed upsert (last arrival wins) and composite-key MERGE as set-based joins.

Both rewrite the target through one full outer join on the key, so each side
is shuffled once and no row goes through the driver. Source-side conflicts
are resolved (upsert) or detected (merge) with a partial aggregation first,
so a hot key costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(updates: DataFrame, keys: Sequence[str], order: Column, values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row that is last by ``order``."""
    last = F.max(F.struct(order.alias("_order"), *[F.col(v) for v in values])).alias("_last")
    return updates.groupBy(*keys).agg(last).select(*keys, *[f"_last.{v}" for v in values])


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Column | None = None,
) -> DataFrame:
    """Insert new keys and overwrite ``values`` of existing keys; nothing is deleted.

    With ``order``, several updates of one key are resolved to the last;
    without it ``updates`` must hold one row per key. NULL values overwrite,
    and there is no freshness test. A NULL update key fails the job.
    """
    winners = last_per_key(updates, keys, order, values) if order is not None else updates
    src = winners.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn(
        "_hit", F.lit(True)
    )
    joined = target.select(*keys, *values).join(src, list(keys), "full")
    # Checked in the output projection, after every filter upstream has run:
    # a raise inside a filter could be reordered ahead of those filters.
    checked_keys = [
        F.when(
            F.col(k).isNull() & F.col("_hit"),
            F.raise_error(F.lit("upsert keys must not be NULL")).cast(target.schema[k].dataType),
        )
        .otherwise(F.col(k))
        .alias(k)
        for k in keys
    ]
    return joined.select(
        *checked_keys,
        *[
            F.when(F.col("_hit"), F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v)
            for v in values
        ],
    )


def merge_into(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    insert_columns: Sequence[str] | None = None,
) -> DataFrame:
    """MERGE on a composite key: update listed columns when matched, insert otherwise.

    Keys match with ``=``, so a source row with a NULL key column never
    matches and is inserted. A matched row takes the listed columns from the
    source (NULLs included) and keeps its other columns. Unmatched target rows
    stay; nothing is deleted. Two source rows with one non-NULL key fail the
    job, as a MERGE would.
    """
    columns = list(target.columns)
    insert_columns = list(insert_columns or columns)
    has_null_key = F.lit(False)
    for k in keys:
        has_null_key = has_null_key | F.col(k).isNull()
    keyed = source.where(~has_null_key)
    unkeyed = source.where(has_null_key)

    counted = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct(*[F.col(c) for c in source.columns if c not in keys])).alias("_row"),
    )
    checked = counted.where(
        F.when(
            F.col("_n") > 1, F.raise_error(F.lit("merge source holds two rows for one key"))
        ).otherwise(F.lit(True))
    ).select(*keys, "_row.*")
    src = checked.select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in checked.columns if c not in keys]
    ).withColumn("_hit", F.lit(True))

    def pick(c: str) -> Column:
        if c in keys:
            return F.col(c)
        new = f"_new_{c}"
        if c in update_columns:
            return F.when(F.col("_hit"), F.col(new)).otherwise(F.col(c)).alias(c)
        inserted = F.col(new) if c in insert_columns and new in src.columns else F.lit(None)
        return F.when(F.col("_hit") & F.col("_t").isNull(), inserted).otherwise(F.col(c)).alias(c)

    joined = target.withColumn("_t", F.lit(True)).join(src, list(keys), "full")
    merged = joined.select(*[pick(c) for c in columns])
    inserts = unkeyed.select(
        *[F.col(c) if c in insert_columns and c in unkeyed.columns else F.lit(None).alias(c) for c in columns]
    )
    return merged.unionByName(inserts.select(*[F.col(c).cast(target.schema[c].dataType) for c in columns]))
