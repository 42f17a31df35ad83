"""Set difference of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def missing_keys(expected: DataFrame, observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` of ``expected`` that ``observed`` lacks.

    Like a set difference: duplicates collapse and NULL keys compare equal,
    so a NULL expected key is missing only when no observed key is NULL.
    Both sides are deduplicated map-side before the shuffle.
    """
    return expected.select(*keys).subtract(observed.select(*keys))
