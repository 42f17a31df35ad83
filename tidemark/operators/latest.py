"""Top-1 per group, without funnelling a hot group into one task.

Both modes start from a partial (map-side) aggregation, so a key holding a
large share of the rows costs one row per task before the shuffle:

- one row per key: the maximum of a struct led by the ordering columns;
- all rows tied for first: the per-key maximum of the ordering columns,
  joined back to the rows. Spark broadcasts the maxima when they are small;
  otherwise the sort-merge join's hot keys are split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_ties: bool = False,
) -> DataFrame:
    """Rows of ``df`` ranking first within ``keys`` by ``order_by``, descending.

    With ``keep_ties`` every row whose ordering columns equal the key's
    maximum is kept (rows with a NULL ordering column never tie). Otherwise
    exactly one row per key is returned; remaining ties are broken by the
    other columns, highest first, and NULL ordering values rank lowest.
    """
    keys, order_by = list(keys), list(order_by)
    if keep_ties:
        if len(order_by) == 1:
            # A single fixed-width column keeps the aggregation hash-based.
            maxima = df.groupBy(*keys).agg(F.max(order_by[0]).alias(order_by[0]))
        else:
            best = F.max(F.struct(*[F.col(c) for c in order_by])).alias("_best")
            maxima = df.groupBy(*keys).agg(best).select(*keys, *[f"_best.{c}" for c in order_by])
        return df.join(maxima, keys + order_by).select(*df.columns)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[f"_best.{c}" for c in order_by + rest]).select(
        *df.columns
    )
