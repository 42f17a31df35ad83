"""Streaming jobs: landing in pieces, stopping, restarting and replaying give the batch result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import bag
from tidemark.plans import observations, status
from tidemark.sources.part_versions import PartVersions
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming import feed_stream, staging_stream, status_stream


def land(df, landing_root, name, condition):
    """Append the rows matching ``condition`` as new files of the landing table."""
    df.where(condition).coalesce(1).write.mode("append").parquet(f"{landing_root}/{name}.parquet")


def test_status_stream_restart_and_replay(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    history = read_table(spark, root, "status_history")
    objects, codes = read_table(spark, root, "objects"), read_table(spark, root, "status_codes")
    land(history, landing, "status_history", F.col("status_id") % 3 == 0)
    status_stream.current_status_stream(spark, landing, objects, codes, f"{work}/state", f"{work}/cp")
    land(history, landing, "status_history", (F.col("status_id") % 3 != 0) | F.col("status_id").isNull())
    got = status_stream.current_status_stream(spark, landing, objects, codes, f"{work}/state", f"{work}/cp")
    want = status.current_and_previous_status(objects, history, codes)
    assert bag(got.collect()) == bag(want.collect())
    versions = status_stream.status_state(spark, codes, f"{work}/state").versions()
    replayed = status_stream.current_status_stream(
        spark, landing, objects, codes, f"{work}/state", f"{work}/cp-fresh"
    )
    assert bag(replayed.collect()) == bag(want.collect())
    assert status_stream.status_state(spark, codes, f"{work}/state").versions() == versions


def test_a_status_batch_rewrites_its_buckets_only(spark, tmp_path):
    codes = spark.createDataFrame([(1, "active")], SCHEMAS["status_codes"])
    state = status_stream.status_state(spark, codes, str(tmp_path / "state"))

    def periods(*rows):
        start = dt.datetime(2024, 1, 1)
        data = [(i, obj, 1, start + dt.timedelta(days=i), None) for i, obj in rows]
        return spark.createDataFrame(data, SCHEMAS["status_history"])

    status_stream.apply_status_batch(periods(*((i, i) for i in range(1, 90))), codes, state)
    status_stream.apply_status_batch(periods((100, 7), (1, 8)), codes, state)  # the second is older than what is known
    before, after = (state.folders(v) for v in state.versions())
    assert len(before) == status_stream.BUCKETS and sum(before[b] != after[b] for b in before) == 1
    assert {r.object_id: r.current.status_id for r in state.read().collect()} == {i: i for i in range(1, 90)} | {7: 100}


def test_a_new_run_day_touches_no_other(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    feed = read_table(spark, root, "feed_responses")
    attempts, state = read_table(spark, root, "station_responses"), read_table(spark, root, "station_state")
    days = sorted(r.run_day for r in feed.select("run_day").distinct().collect())[:3]
    for day in days:
        land(feed, landing, "feed_responses", F.col("run_day") == F.lit(day))
        feed_stream.station_feed_stream(spark, landing, attempts, state, f"{work}/out", f"{work}/cp")
    updates = PartVersions(spark, f"{work}/out/updates", SCHEMAS["station_state"], F.lit("unused"))
    first, second, third = (updates.folders(v) for v in updates.versions())
    assert {**first, **second} == second and {**second, **third} == third
    assert set(third) == {str(day) for day in days}


def test_feed_stream_applies_each_day_once(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    feed = read_table(spark, root, "feed_responses")
    attempts, state = read_table(spark, root, "station_responses"), read_table(spark, root, "station_state")
    days = sorted(r.run_day for r in feed.select("run_day").distinct().collect())[:6]
    # The first day lands in two pieces (roster, then bulk pages) in separate micro-batches.
    land(feed, landing, "feed_responses", (F.col("run_day") == F.lit(days[0])) & (F.col("endpoint") == "station_ids"))
    land(feed, landing, "feed_responses", (F.col("run_day") == F.lit(days[0])) & (F.col("endpoint") != "station_ids"))
    for day in days[1:3]:
        land(feed, landing, "feed_responses", F.col("run_day") == F.lit(day))
    feed_stream.station_feed_stream(spark, landing, attempts, state, f"{work}/out", f"{work}/cp")
    for day in days[3:]:
        land(feed, landing, "feed_responses", F.col("run_day") == F.lit(day))
    got = feed_stream.station_feed_stream(spark, landing, attempts, state, f"{work}/out", f"{work}/cp")
    want = bf.gap_fill(
        bf.rows(f"{root}/feed_responses.parquet"), bf.rows(f"{root}/station_responses.parquet"),
        bf.rows(f"{root}/station_state.parquet"), days,
    )
    expected = bag([(k, d, t) for k, (d, t) in want.items()], [1])
    assert bag(got.collect(), [1]) == expected
    replayed = feed_stream.station_feed_stream(spark, landing, attempts, state, f"{work}/out", f"{work}/cp2")
    assert bag(replayed.collect(), [1]) == expected


def test_staging_stream_equals_batch_merge(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    staging, history = read_table(spark, root, "obs_staging"), read_table(spark, root, "obs_history")
    loads = sorted(r.batch_id for r in staging.select("batch_id").distinct().collect())
    half = len(loads) // 2
    for batch_id in loads[:half]:
        land(staging, landing, "obs_staging", F.col("batch_id") == batch_id)
    staging_stream.obs_staging_stream_merge(spark, landing, history, f"{work}/out", f"{work}/cp")
    for batch_id in loads[half:]:
        land(staging, landing, "obs_staging", F.col("batch_id") == batch_id)
    got = staging_stream.obs_staging_stream_merge(spark, landing, history, f"{work}/out", f"{work}/cp")
    want = observations.merge_observations(history, staging)
    assert bag(got.collect()) == bag(want.collect())
    replayed = staging_stream.obs_staging_stream_merge(spark, landing, history, f"{work}/out", f"{work}/cp2")
    assert bag(replayed.collect()) == bag(want.collect())


def test_staging_stream_is_independent_of_landing_order(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    staging, history = read_table(spark, root, "obs_staging"), read_table(spark, root, "obs_history")
    loads = sorted(r.batch_id for r in staging.select("batch_id").distinct().collect())
    # Newest loads land first, the oldest last.
    for batch_id in reversed(loads):
        land(staging, landing, "obs_staging", F.col("batch_id") == batch_id)
    got = staging_stream.obs_staging_stream_merge(spark, landing, history, f"{work}/out", f"{work}/cp")
    want = observations.merge_observations(history, staging)
    assert bag(got.collect()) == bag(want.collect())


def test_a_load_may_be_spread_over_files_and_runs(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    staging, history = read_table(spark, root, "obs_staging"), read_table(spark, root, "obs_history")
    piece = F.pmod(F.xxhash64(*staging.columns), F.lit(3))
    for i in (2, 0, 1):
        land(staging, landing, "obs_staging", piece == i)
        got = staging_stream.obs_staging_stream_merge(spark, landing, history, f"{work}/out", f"{work}/cp")
    assert bag(got.collect()) == bag(observations.merge_observations(history, staging).collect())


def test_late_pages_of_a_day_count(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    feed = read_table(spark, root, "feed_responses")
    attempts, state = read_table(spark, root, "station_responses"), read_table(spark, root, "station_state")
    days = sorted(r.run_day for r in feed.select("run_day").distinct().collect())[:4]
    some = F.col("run_day").isin(days)
    for i in (1, 0):
        land(feed, landing, "feed_responses", some & (F.pmod(F.xxhash64("response_id"), F.lit(2)) == i))
        got = feed_stream.station_feed_stream(spark, landing, attempts, state, f"{work}/out", f"{work}/cp")
    want = bf.gap_fill(
        bf.rows(f"{root}/feed_responses.parquet"), bf.rows(f"{root}/station_responses.parquet"),
        bf.rows(f"{root}/station_state.parquet"), days,
    )
    assert bag(got.collect(), [1]) == bag([(k, d, t) for k, (d, t) in want.items()], [1])


def test_status_stream_with_a_new_checkpoint_takes_new_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    history = read_table(spark, root, "status_history")
    objects, codes = read_table(spark, root, "objects"), read_table(spark, root, "status_codes")
    even = F.coalesce(F.col("status_id") % 2 == 0, F.lit(False))
    for name, rows in (("first", even), ("second", ~even)):
        land(history, landing, "status_history", rows)
        got = status_stream.current_status_stream(spark, landing, objects, codes, f"{work}/state", f"{work}/{name}")
    assert bag(got.collect()) == bag(status.current_and_previous_status(objects, history, codes).collect())
