"""Status-history reports over objects, status periods, status codes and plans.

Every report is a function of DataFrames so it fits any entity history with
the same columns; ``*_from_tables`` variants read the raw tables below a root
folder. ``as_of`` is a date read as the midnight that starts it (today when
None). Plans for the history side never funnel a hot object into one task:
per-object results come from partial (map-side) aggregations, joined back to
the rows where ties must be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.predicates import DateLike, as_of_midnight, not_expired
from tidemark.operators.latest import latest_per_key
from tidemark.sources.tables import read_table

# Status code that marks an inactive period.
INACTIVE_CODE = 2


def _known(history: DataFrame, codes: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``status_text`` (and ``_known``) by a lookup in the small code table."""
    lookup = codes.select("status_code", "status_text").withColumn("_known", F.lit(True))
    return history.join(lookup, "status_code", how)


def _numbers(objects: DataFrame) -> DataFrame:
    """The objects' numbers, to join status periods with.

    Only the objects are held in memory: a sort would hold the whole history of an object
    with very many periods.
    """
    return objects.select("object_id", "object_number").hint("shuffle_hash")


def inactive_periods(
    objects: DataFrame, history: DataFrame, as_of: DateLike = None, code: int = INACTIVE_CODE
) -> DataFrame:
    """Periods with ``code`` not yet expired at ``as_of``, one row per period.

    The start is not tested, so a period that begins later still counts.
    """
    periods = history.where(
        (F.col("status_code") == code) & not_expired(F.col("valid_to"), as_of)
    ).select("object_id", "valid_from", "valid_to")
    return periods.join(_numbers(objects), "object_id").select(
        "object_number", "valid_from", "valid_to"
    )


def latest_status(objects: DataFrame, history: DataFrame, codes: DataFrame) -> DataFrame:
    """Each object's rows starting at its latest start, decoded; ties all kept.

    The latest start is found over all codes before the lookup, so an object
    whose latest row has an unknown code gets no row.
    """
    starts = history.where(F.col("object_id").isNotNull() & F.col("valid_from").isNotNull())
    latest = latest_per_key(
        starts.select("object_id", "status_code", "valid_from"),
        ["object_id"],
        ["valid_from"],
        keep_ties=True,
    )
    decoded = _known(latest, codes)
    return decoded.join(_numbers(objects), "object_id").select(
        "object_number", "status_text", "valid_from"
    )


def status_rollup_structs(
    history: DataFrame, codes: DataFrame, as_of: DateLike = None, all_codes: bool = False
) -> DataFrame:
    """One row per object id with ``current`` and ``previous`` as comparable structs.

    ``current`` is the open row (NULL end) with the latest start, NULL start
    lowest, ties to the highest ``status_id``; ``previous`` the closed row
    with the latest end, ties likewise. Only rows with a known code take
    part. Both are maxima, so rollups of separate slices of the history merge
    by taking the maximum again. With ``all_codes`` the rollup also counts
    every row (``status_rows``) and flags an inactive period not expired at
    ``as_of`` (``inactive_now``). A single partially aggregated pass.
    """
    rows = history.where(F.col("object_id").isNotNull())
    rows = _known(rows, codes, "left" if all_codes else "inner")
    known = F.col("_known").isNotNull()
    is_open = F.col("valid_to").isNull()
    current = F.when(
        known & is_open,
        F.struct(
            F.col("valid_from").isNotNull().alias("has_start"),
            F.col("valid_from"),
            F.col("status_id"),
            F.col("status_text"),
        ),
    )
    previous = F.when(
        known & ~is_open, F.struct(F.col("valid_to"), F.col("status_id"), F.col("status_text"))
    )
    aggs = [F.max(current).alias("current"), F.max(previous).alias("previous")]
    if all_codes:
        inactive = (F.col("status_code") == INACTIVE_CODE) & not_expired(F.col("valid_to"), as_of)
        aggs += [
            F.count(F.lit(1)).alias("status_rows"),
            F.max(inactive).alias("inactive_now"),
        ]
    return rows.groupBy("object_id").agg(*aggs)


def status_rollup(
    history: DataFrame, codes: DataFrame, as_of: DateLike = None, all_codes: bool = False
) -> DataFrame:
    """``status_rollup_structs`` with the texts of current and previous status."""
    rolled = status_rollup_structs(history, codes, as_of, all_codes)
    extra = ["status_rows", "inactive_now"] if all_codes else []
    return rolled.select(
        "object_id",
        F.col("current.status_text").alias("current_status"),
        F.col("previous.status_text").alias("previous_status"),
        *extra,
    )


def current_and_previous_status(
    objects: DataFrame, history: DataFrame, codes: DataFrame
) -> DataFrame:
    """Every object with the text of its current and previous status (either may be NULL)."""
    rollup = status_rollup(history, codes)
    return objects.join(rollup, "object_id", "left").select(
        "object_number", "current_status", "previous_status"
    )


def current_status_counts(objects: DataFrame, history: DataFrame, codes: DataFrame) -> DataFrame:
    """Number of objects per current status text; NULL is its own group."""
    return (
        current_and_previous_status(objects, history, codes)
        .groupBy("current_status")
        .agg(F.count(F.lit(1)).alias("objects"))
    )


def valid_plan_objects(plans: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Distinct object ids holding a plan not expired at ``as_of`` (start ignored).

    Deduplicated map-side before the shuffle, so an object with many plans
    costs one row per task.
    """
    return (
        plans.where(F.col("object_id").isNotNull() & not_expired(F.col("valid_to"), as_of))
        .select("object_id")
        .distinct()
    )


def objects_without_valid_plan(
    objects: DataFrame, plans: DataFrame, as_of: DateLike = None
) -> DataFrame:
    """Numbers of objects without a plan valid at ``as_of``."""
    return objects.join(valid_plan_objects(plans, as_of), "object_id", "left_anti").select(
        "object_number"
    )


def inactive_without_valid_plan(
    objects: DataFrame, history: DataFrame, plans: DataFrame, as_of: DateLike = None
) -> DataFrame:
    """Objects with an inactive period at ``as_of`` and no valid plan, with the period count."""
    counts = (
        history.where(
            F.col("object_id").isNotNull()
            & (F.col("status_code") == INACTIVE_CODE)
            & not_expired(F.col("valid_to"), as_of)
        )
        .groupBy("object_id")
        .agg(F.count(F.lit(1)).alias("inactive_periods"))
    )
    return (
        objects.join(counts, "object_id")
        .join(valid_plan_objects(plans, as_of), "object_id", "left_anti")
        .select("object_id", "object_number", "inactive_periods")
    )


def object_status_overview(
    objects: DataFrame,
    history: DataFrame,
    codes: DataFrame,
    plans: DataFrame,
    as_of: DateLike = None,
) -> DataFrame:
    """One row per object: current/previous status, history size, inactive now, valid plan."""
    rollup = status_rollup(history, codes, as_of, all_codes=True)
    valid = valid_plan_objects(plans, as_of).withColumn("_has_plan", F.lit(True))
    return (
        objects.join(rollup, "object_id", "left")
        .join(valid, "object_id", "left")
        .select(
            "object_id",
            "object_number",
            "current_status",
            "previous_status",
            F.coalesce(F.col("status_rows"), F.lit(0)).cast("bigint").alias("status_rows"),
            F.coalesce(F.col("inactive_now"), F.lit(False)).alias("inactive_now"),
            F.coalesce(F.col("_has_plan"), F.lit(False)).alias("has_valid_plan"),
        )
    )


def latest_status_start(history: DataFrame) -> DataFrame:
    """Per object id (orphans included), the latest non-NULL start."""
    return (
        history.where(F.col("object_id").isNotNull())
        .groupBy("object_id")
        .agg(F.max("valid_from").alias("max_from"))
    )


def decoded_status_history(
    history: DataFrame, objects: DataFrame, codes: DataFrame
) -> DataFrame:
    """Status periods with the object's number and the status text; unmatched rows drop."""
    decoded = _known(history.where(F.col("object_id").isNotNull()), codes)
    return decoded.join(_numbers(objects), "object_id").select(
        "status_id", "object_number", "status_text", "valid_from", "valid_to"
    )


def latest_plan_per_object(plans: DataFrame) -> DataFrame:
    """Per object id, the plan with the latest start (NULL lowest), ties to the highest id."""
    best = F.max(
        F.struct(
            F.col("valid_from").isNotNull().alias("has_start"),
            F.col("valid_from"),
            F.col("plan_id"),
            F.col("valid_to"),
        )
    )
    return (
        plans.where(F.col("object_id").isNotNull())
        .groupBy("object_id")
        .agg(best.alias("p"))
        .select("object_id", "p.plan_id", "p.valid_from", "p.valid_to")
    )


# ---------------------------------------------------------------- table jobs


def _status_tables(spark: SparkSession, root: str, *names: str):
    """The named status tables (all four by default), in the order asked."""
    names = names or ("objects", "status_history", "status_codes", "plans")
    return tuple(read_table(spark, root, n) for n in names)


def inactive_objects_from_tables(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    objects, history = _status_tables(spark, root, "objects", "status_history")
    return inactive_periods(objects, history, as_of)


def latest_status_from_tables(spark: SparkSession, root: str) -> DataFrame:
    objects, history, codes = _status_tables(spark, root, "objects", "status_history", "status_codes")
    return latest_status(objects, history, codes)


def current_and_previous_status_from_tables(spark: SparkSession, root: str) -> DataFrame:
    objects, history, codes = _status_tables(spark, root, "objects", "status_history", "status_codes")
    return current_and_previous_status(objects, history, codes)


def current_status_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    objects, history, codes = _status_tables(spark, root, "objects", "status_history", "status_codes")
    return current_status_counts(objects, history, codes)


def objects_without_valid_plan_from_tables(
    spark: SparkSession, root: str, as_of: DateLike = None
) -> DataFrame:
    objects, plans = _status_tables(spark, root, "objects", "plans")
    return objects_without_valid_plan(objects, plans, as_of)


def inactive_without_valid_plan_from_tables(
    spark: SparkSession, root: str, as_of: DateLike = None
) -> DataFrame:
    objects, history, plans = _status_tables(spark, root, "objects", "status_history", "plans")
    return inactive_without_valid_plan(objects, history, plans, as_of)


def object_status_overview_from_tables(
    spark: SparkSession, root: str, as_of: DateLike = None
) -> DataFrame:
    objects, history, codes, plans = _status_tables(spark, root)
    return object_status_overview(objects, history, codes, plans, as_of)


def latest_status_start_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return latest_status_start(read_table(spark, root, "status_history"))


def decoded_status_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    objects, history, codes = _status_tables(spark, root, "objects", "status_history", "status_codes")
    return decoded_status_history(history, objects, codes)


def latest_plan_per_object_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return latest_plan_per_object(read_table(spark, root, "plans"))


# ------------------------------------------------ reference SQL (DuckDB dialect)
# Independent statements of what each report returns, over views named like the
# tables. ``{as_of}`` is a 'YYYY-MM-DD' date.

INACTIVE_OBJECTS_SQL = """
SELECT o.object_number, h.valid_from, h.valid_to
FROM status_history h JOIN objects o ON h.object_id = o.object_id
WHERE h.status_code = 2 AND (h.valid_to IS NULL OR h.valid_to >= DATE '{as_of}')
"""

INACTIVE_WITHOUT_VALID_PLAN_SQL = """
SELECT o.object_id, o.object_number, COUNT(*) AS inactive_periods
FROM objects o JOIN status_history h ON h.object_id = o.object_id
WHERE h.status_code = 2 AND (h.valid_to IS NULL OR h.valid_to >= DATE '{as_of}')
  AND NOT EXISTS (SELECT 1 FROM plans p WHERE p.object_id = o.object_id
                  AND (p.valid_to IS NULL OR p.valid_to >= DATE '{as_of}'))
GROUP BY o.object_id, o.object_number
"""

LATEST_STATUS_START_SQL = """
SELECT object_id, MAX(valid_from) AS max_from
FROM status_history WHERE object_id IS NOT NULL GROUP BY object_id
"""

DECODED_STATUS_HISTORY_SQL = """
SELECT h.status_id, o.object_number, c.status_text, h.valid_from, h.valid_to
FROM status_history h
JOIN objects o ON h.object_id = o.object_id
JOIN status_codes c ON h.status_code = c.status_code
"""

LATEST_PLAN_PER_OBJECT_SQL = """
SELECT object_id, plan_id, valid_from, valid_to FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY object_id
                                 ORDER BY valid_from DESC NULLS LAST, plan_id DESC) AS rn
    FROM plans WHERE object_id IS NOT NULL
) WHERE rn = 1
"""


def objects_with_children(objects: DataFrame, history: DataFrame, plans: DataFrame) -> DataFrame:
    """Each object with the ordered lists of its status periods and plans (empty when none).

    Lists are ordered by ``valid_from`` (NULL first) then id. An object's
    whole history is one row by definition, so that row's size grows with
    its history; the lists are built with map-side partial collection.
    """
    from tidemark.operators.nesting import nest_children

    out = nest_children(
        objects.select("object_id", "object_number"),
        history,
        "object_id",
        "statuses",
        ["status_id", "status_code", "valid_from", "valid_to"],
        ["valid_from", "status_id"],
    )
    return nest_children(
        out, plans, "object_id", "plans", ["plan_id", "valid_from", "valid_to"], ["valid_from", "plan_id"]
    )


def objects_with_children_from_tables(spark: SparkSession, root: str) -> DataFrame:
    objects, history, plans = _status_tables(spark, root, "objects", "status_history", "plans")
    return objects_with_children(objects, history, plans)


OBJECTS_WITH_CHILDREN_SQL = """
WITH s AS (
    SELECT object_id,
           LIST({'status_id': status_id, 'status_code': status_code,
                 'valid_from': valid_from, 'valid_to': valid_to}
                ORDER BY valid_from NULLS FIRST, status_id) AS statuses
    FROM status_history GROUP BY object_id
), p AS (
    SELECT object_id,
           LIST({'plan_id': plan_id, 'valid_from': valid_from, 'valid_to': valid_to}
                ORDER BY valid_from NULLS FIRST, plan_id) AS plans
    FROM plans GROUP BY object_id
)
SELECT o.object_id, o.object_number,
       COALESCE(s.statuses, []) AS statuses, COALESCE(p.plans, []) AS plans
FROM objects o LEFT JOIN s ON o.object_id = s.object_id LEFT JOIN p ON o.object_id = p.object_id
"""


def status_in_force(
    objects: DataFrame, history: DataFrame, codes: DataFrame, as_of: DateLike = None
) -> DataFrame:
    """Decoded status periods in force at ``as_of``: started at or before it, not yet ended.

    A period ``[valid_from, valid_to)`` is in force at the midnight starting
    ``as_of`` when it started at or before that moment and ends after it (or
    is open). Overlapping periods all appear; unknown codes and orphans drop.
    """
    moment = as_of_midnight(as_of)
    in_force = history.where(
        F.col("object_id").isNotNull()
        & (F.col("valid_from") <= moment)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    )
    decoded = _known(in_force, codes)
    return decoded.join(_numbers(objects), "object_id").select(
        "object_number", "status_text", "valid_from", "valid_to"
    )


def status_in_force_from_tables(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    objects, history, codes = _status_tables(spark, root, "objects", "status_history", "status_codes")
    return status_in_force(objects, history, codes, as_of)


STATUS_IN_FORCE_SQL = """
SELECT o.object_number, c.status_text, h.valid_from, h.valid_to
FROM status_history h
JOIN objects o ON h.object_id = o.object_id
JOIN status_codes c ON h.status_code = c.status_code
WHERE h.valid_from <= DATE '{as_of}' AND (h.valid_to IS NULL OR h.valid_to > DATE '{as_of}')
"""
