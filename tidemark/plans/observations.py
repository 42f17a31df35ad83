"""Merging staged daily observation loads into the observation history.

The history is keyed by (station_id, obs_day). A merge updates matched keys,
inserts new ones and never deletes. Within staging, exact duplicate rows count
once, the row with the latest ``loaded_at`` wins per key, and two different
rows of one key at that same ``loaded_at`` fail the job. Staged rows with a
NULL key column never match and are inserted as they are.

The history is stored by day, and a load reads, joins and writes only the days that
staging touches. Its version shares the folders of all other days with the one before.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.predicates import DateLike, day_range
from tidemark.operators.upsert import upsert
from tidemark.session import work_dir
from tidemark.sources.part_versions import PartVersions
from tidemark.sources.tables import SCHEMAS, read_table

OBS_KEYS = ["station_id", "obs_day"]
OBS_VALUES = ["temp_min_c", "temp_max_c", "precip_mm", "readings", "last_updated"]
OBS_COLUMNS = OBS_KEYS + OBS_VALUES


def key_present():
    return F.col("station_id").isNotNull() & F.col("obs_day").isNotNull()


def _distinct_keyed(staging: DataFrame) -> DataFrame:
    """Distinct staged rows with a full key.

    Copies are dropped map-side before any shuffle, so a pile of re-landed
    copies of one key costs one row per task; the groupings that follow are
    partially aggregated as well.
    """
    return staging.where(key_present()).distinct()


def merge_source_conflicts(staging: DataFrame) -> DataFrame:
    """Keys staged as two or more distinct rows, and whether they would fail a merge."""
    per_load = _distinct_keyed(staging).groupBy(*OBS_KEYS, "loaded_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_load.groupBy(*OBS_KEYS)
        .agg(
            F.sum("n").alias("distinct_rows"),
            F.count(F.lit(1)).alias("loads"),
            (F.max(F.struct("loaded_at", "n")).n >= 2).alias("conflict"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def staged_winners(staging: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """One row per staged key: the latest load's row. Fails on a conflict.

    With ``keep_loaded_at`` the winning ``loaded_at`` is kept as a column.
    """
    per_load = _distinct_keyed(staging).groupBy(*OBS_KEYS, "loaded_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.struct(*OBS_VALUES)).alias("row"),
    )
    latest = per_load.groupBy(*OBS_KEYS).agg(F.max(F.struct("loaded_at", "n", "row")).alias("w"))
    checked = latest.where(
        F.when(
            F.col("w.n") > 1,
            F.raise_error(F.lit("staged observations hold two different rows for one key and load")),
        ).otherwise(F.lit(True))
    )
    extra = [F.col("w.loaded_at").alias("loaded_at")] if keep_loaded_at else []
    return checked.select(*OBS_KEYS, *[F.col(f"w.row.{c}").alias(c) for c in OBS_VALUES], *extra)


def unkeyed_rows(staging: DataFrame) -> DataFrame:
    """Distinct staged rows with a NULL key column, as history rows (always inserted)."""
    return staging.where(~key_present()).distinct().select(*OBS_COLUMNS)


def merge_staged(history: DataFrame, winners: DataFrame, unkeyed: DataFrame, staging: DataFrame) -> DataFrame:
    """History after applying one winner row per key and inserting ``unkeyed`` rows.

    Only the days present in ``staging`` go through the keyed join.
    """
    days = staging.where(key_present()).select("obs_day").distinct()
    touched = history.join(days, "obs_day", "left_semi")
    untouched = history.join(days, "obs_day", "left_anti")
    merged = upsert(touched.select(*OBS_COLUMNS), winners.select(*OBS_COLUMNS), OBS_KEYS, OBS_VALUES)
    return merged.unionByName(untouched.select(*OBS_COLUMNS)).unionByName(unkeyed)


def merge_observations(history: DataFrame, staging: DataFrame) -> DataFrame:
    """History after merging ``staging`` (both with the observation columns)."""
    return merge_staged(history, staged_winners(staging), unkeyed_rows(staging), staging)


def reload_days(history: DataFrame, staging: DataFrame, start_day: DateLike, end_day: DateLike) -> DataFrame:
    """History after merging only staged rows with ``obs_day`` in the inclusive range."""
    return merge_observations(history, staging.where(day_range(F.col("obs_day"), start_day, end_day)))


def history_versions(spark: SparkSession, out_root: str) -> PartVersions:
    """The versions of the observation history below ``out_root``, stored by day."""
    return PartVersions(spark, f"{out_root}/obs_history", SCHEMAS["obs_history"], F.col("obs_day"))


def opened_history(spark: SparkSession, root: str, out_root: str) -> PartVersions:
    """The history's versions; when there is none yet, the raw table below ``root`` becomes the first."""
    history = history_versions(spark, out_root)
    if not history.versions():
        history.publish(read_table(spark, root, "obs_history"))
    return history


def touched_days(staging: DataFrame) -> list[_dt.date]:
    """The days on which staged rows may change rows of the history; there are no more than the calendar has."""
    return [day for (day,) in staging.where(key_present()).select("obs_day").distinct().collect()]


def publish_merged(history: PartVersions, staging: DataFrame) -> DataFrame:
    """Merge ``staging`` into the newest version; reads and writes the touched days only."""
    days = touched_days(staging)
    history.publish(merge_observations(history.read(parts=days), staging), replaced=days)
    return history.read()


# ---------------------------------------------------------------- table jobs


def merge_source_conflicts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return merge_source_conflicts(read_table(spark, root, "obs_staging"))


def merge_observations_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    history = opened_history(spark, root, out_root or work_dir(spark, "observations"))
    return publish_merged(history, read_table(spark, root, "obs_staging"))


def reload_observation_days_from_tables(
    spark: SparkSession, root: str, start_day: DateLike, end_day: DateLike, out_root: str | None = None
) -> DataFrame:
    """Merge the staged rows of a range of days into the history below ``out_root``."""
    history = opened_history(spark, root, out_root or work_dir(spark, "observations"))
    staging = read_table(spark, root, "obs_staging")
    return publish_merged(history, staging.where(day_range(F.col("obs_day"), start_day, end_day)))


def load_previous_day_from_tables(
    spark: SparkSession, root: str, run_day: DateLike = None, out_root: str | None = None
) -> DataFrame:
    """The daily load: merge staged observations of the day before ``run_day`` (default today)."""
    day = _dt.date.fromisoformat(str(run_day)) if run_day is not None else _dt.date.today()
    previous = day - _dt.timedelta(days=1)
    return reload_observation_days_from_tables(spark, root, previous, previous, out_root)


# ------------------------------------------------ reference SQL (DuckDB dialect)

MERGE_SOURCE_CONFLICTS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM obs_staging WHERE station_id IS NOT NULL AND obs_day IS NOT NULL),
latest AS (SELECT station_id, obs_day, MAX(loaded_at) AS m FROM rows GROUP BY ALL)
SELECT r.station_id, r.obs_day, COUNT(*) AS distinct_rows, COUNT(DISTINCT r.loaded_at) AS loads,
       SUM(CASE WHEN r.loaded_at = l.m THEN 1 ELSE 0 END) >= 2 AS conflict
FROM rows r JOIN latest l USING (station_id, obs_day)
GROUP BY r.station_id, r.obs_day HAVING COUNT(*) >= 2
"""

_MERGE_SQL = """
WITH staged AS (SELECT DISTINCT * FROM obs_staging WHERE {filter}),
keyed AS (
    SELECT *, MAX(loaded_at) OVER (PARTITION BY station_id, obs_day) AS m
    FROM staged WHERE station_id IS NOT NULL AND obs_day IS NOT NULL
),
winners AS (SELECT * FROM keyed WHERE loaded_at = m)
SELECT COALESCE(h.station_id, w.station_id) AS station_id,
       COALESCE(h.obs_day, w.obs_day) AS obs_day,
       CASE WHEN w.station_id IS NULL THEN h.temp_min_c ELSE w.temp_min_c END AS temp_min_c,
       CASE WHEN w.station_id IS NULL THEN h.temp_max_c ELSE w.temp_max_c END AS temp_max_c,
       CASE WHEN w.station_id IS NULL THEN h.precip_mm ELSE w.precip_mm END AS precip_mm,
       CASE WHEN w.station_id IS NULL THEN h.readings ELSE w.readings END AS readings,
       CASE WHEN w.station_id IS NULL THEN h.last_updated ELSE w.last_updated END AS last_updated
FROM obs_history h FULL JOIN winners w ON h.station_id = w.station_id AND h.obs_day = w.obs_day
UNION ALL
SELECT station_id, obs_day, temp_min_c, temp_max_c, precip_mm, readings, last_updated
FROM staged WHERE station_id IS NULL OR obs_day IS NULL
"""

MERGE_OBSERVATIONS_SQL = _MERGE_SQL.format(filter="TRUE")

# ``{start_day}`` and ``{end_day}`` are 'YYYY-MM-DD' dates.
RELOAD_OBSERVATION_DAYS_SQL = _MERGE_SQL.format(
    filter="obs_day BETWEEN DATE '{start_day}' AND DATE '{end_day}'"
)
