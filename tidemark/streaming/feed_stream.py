"""The gap-filling load as an incremental stream over the landed feed.

Landed pages are kept in a log by run day. Only days with new pages are parsed and
fetched for: their last update per station and what they reject are stored by day, in
place of what was known of the day before. Updates of later days are then applied to the
last station state; if a page of an earlier day has come late, the stored updates of all
days are applied to the initial state in date order. So the pages of a day may land over
any files and runs: a late page counts as if it had been there from the start, and one
taken twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import gap_fill
from tidemark.session import work_dir
from tidemark.sources.part_versions import PartVersions
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming.incremental import LandedLog, on_days


def _last_of_day(updates: DataFrame) -> DataFrame:
    """Each run day's last update of every station; none of the earlier ones can outlive it."""
    last = F.max(F.struct("_order", "data", "last_updated")).alias("last")
    days = updates.groupBy("station_id", F.col("_order.run_day").alias("run_day")).agg(last)
    return days.select("station_id", "last.data", "last.last_updated", "last._order")


def station_feed_stream(
    spark: SparkSession,
    root: str,
    attempts: DataFrame,
    initial_state: DataFrame,
    out_root: str,
    checkpoint: str,
) -> DataFrame:
    """Drain the ``feed_responses`` landing stream below ``root``; return the station state."""
    log = LandedLog(spark, "feed_responses", f"{out_root}/landed_feed", "run_day")
    log.take(root, checkpoint)
    state = PartVersions(spark, f"{out_root}/station_state", SCHEMAS["station_state"], F.lit("all"))
    if not state.versions():
        state.publish(initial_state)
    known = state.note()
    days, run = log.days_since(known.get("applied_through", ""))
    if not days:
        return state.read()

    pages = log.rows(days).distinct()
    inputs = gap_fill.DayInputs(pages, attempts.where(on_days("run_day", days)), materialize=True)
    last = _last_of_day(inputs.updates())
    updates = PartVersions(spark, f"{out_root}/updates", last.schema, F.col("_order.run_day"))
    updates.publish(last, replaced=days)
    rejects = inputs.quarantine()
    PartVersions(spark, f"{out_root}/quarantine", rejects.schema, F.col("run_day")).publish(rejects, replaced=days)

    last_day = known.get("last_day", "")
    in_order = "last_day" in known and str(min(days)) > last_day
    base, new = (state.read(), updates.read(parts=days)) if in_order else (initial_state, updates.read())
    note = {"applied_through": run, "last_day": max(last_day, str(max(days)))}
    state.publish(gap_fill.apply_updates(base, new), note=note)
    return state.read()


def station_feed_stream_from_tables(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    base = work or work_dir(spark, "feed_stream")
    return station_feed_stream(
        spark,
        root,
        read_table(spark, root, "station_responses"),
        read_table(spark, root, "station_state"),
        f"{base}/out",
        f"{base}/checkpoint",
    )
