"""Merging staged observation loads into the history as they land.

Landed rows are kept in a log by observation day. A run looks up which days have got new
rows and merges all rows of these days into the initial history's, as the batch merge
does it; other days are neither read nor written. A load may therefore be spread over any
files, in any order, and files taken twice change nothing: equal rows count once. Two
different rows of one key in its latest load fail the job, unless a later load has
replaced them by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.observations import history_versions, merge_observations
from tidemark.session import work_dir
from tidemark.sources.tables import read_table
from tidemark.streaming.incremental import LandedLog, on_days


def obs_staging_stream_merge(
    spark: SparkSession, root: str, initial_history: DataFrame, out_root: str, checkpoint: str
) -> DataFrame:
    """Drain the ``obs_staging`` landing stream below ``root``; return the merged history."""
    log = LandedLog(spark, "obs_staging", f"{out_root}/landed_staging", "obs_day")
    log.take(root, checkpoint)
    history = history_versions(spark, out_root)
    if not history.versions():
        history.publish(initial_history)
    days, run = log.days_since(history.note().get("merged_through", ""))
    if days:
        merged = merge_observations(initial_history.where(on_days("obs_day", days)), log.rows(days))
        history.publish(merged, replaced=days, note={"merged_through": run})
    return history.read()


def obs_staging_stream_merge_from_tables(
    spark: SparkSession, root: str, work: str | None = None
) -> DataFrame:
    base = work or work_dir(spark, "staging_stream")
    return obs_staging_stream_merge(
        spark, root, read_table(spark, root, "obs_history"), f"{base}/out", f"{base}/checkpoint"
    )
