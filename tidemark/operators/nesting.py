"""Parents with ordered lists of their children, one row per parent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    fields: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add column ``name``: the children of each parent as ``array<struct<fields>>``.

    Children are ordered by ``order_by`` ascending, NULLs first; a parent
    without children gets an empty list; children without a parent appear
    nowhere. Lists are built with partial (map-side) collection, and ordered
    once per parent after the shuffle.
    """
    # Struct ordering compares fields left to right with NULLs first, so a flat
    # struct led by the ordering columns sorts as required.
    leading = list(order_by) + [f for f in fields if f not in order_by]
    lists = (
        children.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in leading]))).alias("_l"))
        .select(key, F.transform("_l", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name))
    )
    item = F.struct(*[F.col(f) for f in fields])
    item_type = children.select(item.alias("v")).schema["v"].dataType
    empty = F.array().cast(T.ArrayType(item_type, containsNull=False))
    return parents.join(lists, key, "left").withColumn(name, F.coalesce(F.col(name), empty))
