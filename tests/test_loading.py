"""Upsert, composite-key merge, observation merges, versioned publishing and fetching."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import bag
from tidemark.operators.upsert import merge_into, upsert
from tidemark.plans import observations
from tidemark.sources import versioned
from tidemark.sources.station_endpoint import fetch_attempts, fetch_outcomes
from tidemark.sources.tables import SCHEMAS

D = dt.datetime


def test_upsert_last_arrival_wins_even_when_older(spark):
    target = spark.createDataFrame([(1, "a", D(2024, 1, 10))], SCHEMAS["station_state"])
    batch = spark.createDataFrame(
        [(1, "b", D(2024, 1, 12), 1), (1, "c", D(2024, 1, 5), 2), (2, None, None, 3)],
        "station_id bigint, data string, last_updated timestamp_ntz, seq int",
    )
    got = upsert(target, batch, ["station_id"], ["data", "last_updated"], order=F.col("seq"))
    assert bag(got.collect()) == bag([(1, "c", D(2024, 1, 5)), (2, None, None)])


def test_upsert_null_overwrites_and_repeat_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", D(2024, 1, 10)), (3, "x", None)], SCHEMAS["station_state"])
    batch = spark.createDataFrame([(1, None, D(2024, 1, 11))], SCHEMAS["station_state"])
    once = upsert(target, batch, ["station_id"], ["data", "last_updated"])
    twice = upsert(once, batch, ["station_id"], ["data", "last_updated"])
    assert bag(once.collect()) == bag([(1, None, D(2024, 1, 11)), (3, "x", None)])
    assert bag(twice.collect()) == bag(once.collect())
    empty = spark.createDataFrame([], SCHEMAS["station_state"])
    assert bag(upsert(target, empty, ["station_id"], ["data", "last_updated"]).collect()) == bag(target.collect())


def test_merge_into_updates_listed_columns_and_inserts_null_keys(spark):
    schema = "k1 bigint, k2 date, a bigint, b string"
    target = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10, "keep"), (2, dt.date(2024, 1, 1), 20, "t")], schema)
    source = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), None, "ignored"), (None, dt.date(2024, 1, 1), 5, "n"), (3, dt.date(2024, 1, 2), 7, "new")],
        schema,
    )
    got = merge_into(target, source, ["k1", "k2"], update_columns=["a"])
    assert bag(got.collect()) == bag([
        (1, dt.date(2024, 1, 1), None, "keep"),
        (2, dt.date(2024, 1, 1), 20, "t"),
        (None, dt.date(2024, 1, 1), 5, "n"),
        (3, dt.date(2024, 1, 2), 7, "new"),
    ])


def test_merge_into_rejects_duplicate_source_keys(spark):
    schema = "k bigint, a bigint"
    target = spark.createDataFrame([(1, 1)], schema)
    source = spark.createDataFrame([(1, 2), (1, 3)], schema)
    with pytest.raises(Exception, match="two rows for one key"):
        merge_into(target, source, ["k"], ["a"]).collect()


def _obs_rows(root):
    return bf.rows(f"{root}/obs_history.parquet"), bf.rows(f"{root}/obs_staging.parquet")


def test_merge_observations_matches_row_by_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    history, staging = _obs_rows(root)
    got = observations.merge_observations_from_tables(spark, root).collect()
    assert bag(got) == bag(bf.merge_observations(history, staging))


def test_reload_range_is_idempotent_except_null_station_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    history, staging = _obs_rows(root)
    start, end = dt.date(2024, 3, 28), dt.date(2024, 4, 2)
    once = observations.reload_observation_days_from_tables(spark, root, start, end, str(tmp_path / "a"))
    assert bag(once.collect()) == bag(bf.merge_observations(history, staging, start, end))
    staged = spark.read.schema(SCHEMAS["obs_staging"]).parquet(f"{root}/obs_staging.parquet")
    twice = observations.reload_days(once, staged, start, end)
    extra = staged.where(F.col("station_id").isNull() & F.col("obs_day").between(start, end)).distinct()
    assert twice.count() == once.count() + extra.count()
    keyed = F.col("station_id").isNotNull()
    assert bag(twice.where(keyed).collect()) == bag(once.where(keyed).collect())


def test_merge_fails_on_conflicting_rows(spark):
    hist = spark.createDataFrame([], SCHEMAS["obs_history"])
    loaded = D(2024, 4, 2, 3)
    staging = spark.createDataFrame(
        [(1, loaded, 7, dt.date(2024, 4, 1), 1.0, 2.0, None, 10, D(2024, 4, 2)),
         (1, loaded, 7, dt.date(2024, 4, 1), 1.0, 2.0, 0.0, 10, D(2024, 4, 2))],
        SCHEMAS["obs_staging"],
    )
    with pytest.raises(Exception, match="two different rows"):
        observations.merge_observations(hist, staging).collect()
    conflicts = observations.merge_source_conflicts(staging).collect()
    assert [(r.distinct_rows, r.loads, r.conflict) for r in conflicts] == [(2, 1, True)]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_merge_source_conflicts_against_sql(spark, small_dirs, root_name):
    root = [d for d in small_dirs if d.endswith(root_name)][0]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW obs_staging AS SELECT * FROM read_parquet('{root}/obs_staging.parquet')")
    got = observations.merge_source_conflicts_from_tables(spark, root).collect()
    assert bag(got) == bag(con.execute(observations.MERGE_SOURCE_CONFLICTS_SQL).fetchall())


def test_publish_is_all_or_nothing(spark, tmp_path):
    root = str(tmp_path / "table")
    first = spark.createDataFrame([(1, "a", None)], SCHEMAS["station_state"])
    versioned.publish(first, root)
    failing = first.select(
        F.col("station_id"), F.raise_error(F.lit("write fails")).cast("string").alias("data"), "last_updated"
    )
    with pytest.raises(Exception):
        versioned.publish(failing, root)
    current = versioned.read_latest(spark, root, SCHEMAS["station_state"])
    assert bag(current.collect()) == bag([(1, "a", None)])
    assert len(versioned.committed_versions(spark, root)) == 1


def test_live_fetch_retries_and_reports_failures(spark):
    # A made-up endpoint for the test: station 1 answers on the third try,
    # station 2 always fails, station 3 answers with another station's record.
    def fake_fetch(run_day, station_id, attempt):
        if station_id == 1 and attempt >= 3:
            return 200, '{"station_id": 1, "data": {"t": 1}, "last_updated": "2024-04-01T01:00:00"}'
        if station_id == 3:
            return 200, '{"station_id": 30, "data": null, "last_updated": null}'
        if station_id == 2:
            raise ConnectionError("refused")
        return 503, None

    keys = spark.createDataFrame(
        [(dt.date(2024, 4, 1), 1), (dt.date(2024, 4, 1), 2), (dt.date(2024, 4, 1), 3)],
        "run_day date, station_id bigint",
    )
    attempts = fetch_attempts(keys, fake_fetch, max_attempts=6, backoff_seconds=0, sleep=lambda s: None)
    attempts = attempts.withColumn("response_id", F.monotonically_increasing_id()).checkpoint()
    outcomes = {r.station_id: r for r in fetch_outcomes(keys, attempts).collect()}
    assert (outcomes[1].ok, outcomes[1].attempts) == (True, 3)
    assert (outcomes[2].ok, outcomes[2].attempts, outcomes[2].error) == (False, 6, "http_error")
    assert (outcomes[3].ok, outcomes[3].record_station_id, outcomes[3].data) == (True, 30, None)


def test_a_fetch_goes_on_after_a_lost_task(spark, tmp_path):
    calls, journal = tmp_path / "calls", str(tmp_path / "journal")
    keys = spark.createDataFrame([(dt.date(2024, 4, 1), i) for i in range(40)], "run_day date, station_id bigint")

    # A made-up endpoint for the test: every third station needs two tries, and the first call for station 7 ends its task.
    def fake_fetch(run_day, station_id, attempt):
        with open(calls, "a") as file:
            file.write(f"{station_id} {attempt}\n")
        if station_id == 7 and calls.read_text().splitlines().count("7 1") == 1:
            raise SystemExit("lost")
        if station_id % 3 == 0 and attempt == 1:
            return 503, None
        return 200, f'{{"station_id": {station_id}, "data": null, "last_updated": null}}'

    def run():
        return fetch_attempts(keys, fake_fetch, backoff_seconds=0, journal=journal, group_keys=5, parallelism=1).collect()

    with pytest.raises(Exception):
        run()
    recorded = {(r.requested_station_id, r.attempt) for r in spark.read.parquet(journal).collect()}
    before = len(calls.read_text().splitlines())
    got = {(r.requested_station_id, r.attempt) for r in run()}
    later = {tuple(map(int, line.split())) for line in calls.read_text().splitlines()[before:]}
    assert recorded and not recorded & later
    assert got == {(i, 1) for i in range(40)} | {(i, 2) for i in range(0, 40, 3)} == recorded | later
    assert {(r.requested_station_id, r.attempt) for r in run()} == got
    assert len(calls.read_text().splitlines()) == before + len(later)


def test_missing_keys_is_a_distinct_null_safe_difference(spark):
    from tidemark.operators.setops import missing_keys

    expected = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "k bigint")
    observed = spark.createDataFrame([(1,), (4,)], "k bigint")
    assert bag(missing_keys(expected, observed, ["k"]).collect()) == bag([(2,), (3,), (None,)])
    observed_null = spark.createDataFrame([(None,)], "k bigint")
    assert bag(missing_keys(expected, observed_null, ["k"]).collect()) == bag([(1,), (2,), (3,)])


def test_station_url_template():
    from tidemark.sources.station_endpoint import station_url

    url = station_url("https://example.invalid/get_station?station_id={station_id}", dt.date(2024, 4, 1), 7)
    assert url == "https://example.invalid/get_station?station_id=7"


def test_landed_payload_files_parse_like_the_feed(spark, tmp_path):
    from tidemark.plans import station_feed
    from tidemark.sources.landing import read_landed_payloads

    day = tmp_path / "2024-04-01"
    (day / "station_ids").mkdir(parents=True)
    (day / "station_data").mkdir(parents=True)
    # Made-up payloads for the test.
    (day / "station_ids" / "1-1.json").write_text('[{"station_id": 1}, {"station_id": 2}, {"station_id": 2}]')
    (day / "station_data" / "1-1.err").write_text("503")
    (day / "station_data" / "1-2.json").write_text(
        '[{"station_id": 1, "data": {"t": 1}, "last_updated": "2024-04-01 01:00:00"}, {"station_id": 1}]'
    )
    os.utime(day / "station_data" / "1-1.err", (1_711_933_200, 1_711_933_200))
    os.utime(day / "station_data" / "1-2.json", (1_711_933_260, 1_711_933_260))
    feed = read_landed_payloads(spark, str(tmp_path))
    assert feed.count() == 3
    parsed = station_feed.parse_feed(feed)
    assert bag(station_feed.parse_roster(None, parsed).collect()) == bag(
        [(dt.date(2024, 4, 1), 1), (dt.date(2024, 4, 1), 2)]
    )
    records = station_feed.parse_bulk_records(None, parsed).collect()
    assert [(r.station_id, r.position) for r in records] == [(1, 0)]
    assert [r.reason for r in station_feed.rejected_records(None, parsed).collect()] == ["missing_data"]


def test_live_gap_fill_records_attempts_before_use(spark, tmp_path):
    from tidemark.plans import gap_fill

    day = dt.date(2024, 4, 1)
    feed = spark.createDataFrame(
        [
            (1, day, "station_ids", 1, D(2024, 4, 1, 2), 200, '[{"station_id": 1}, {"station_id": 2}]'),
            (2, day, "station_data", 1, D(2024, 4, 1, 2), 200,
             '[{"station_id": 1, "data": {"t": 1}, "last_updated": "2024-04-01T01:00:00"}]'),
        ],
        SCHEMAS["feed_responses"],
    )
    state = spark.createDataFrame([(2, '{"t": 0}', D(2024, 3, 1))], SCHEMAS["station_state"])

    # A made-up endpoint for the test: station 2 answers on the second try.
    def fake_fetch(run_day, station_id, attempt):
        if attempt < 2:
            return 500, None
        return 200, '{"station_id": 2, "data": {"t": 2}, "last_updated": "2024-04-01T03:00:00"}'

    got = gap_fill.station_gap_fill_run_live(
        spark, feed, fake_fetch, state, [day], str(tmp_path), backoff_seconds=0
    )
    assert bag(got.collect(), [1]) == bag(
        [(1, '{"t": 1}', D(2024, 4, 1, 1)), (2, '{"t": 2}', D(2024, 4, 1, 3))], [1]
    )
    attempts = spark.read.schema(SCHEMAS["station_responses"]).parquet(str(tmp_path / "attempts"))
    assert sorted((r.requested_station_id, r.attempt, r.http_status) for r in attempts.collect()) == [
        (2, 1, 500), (2, 2, 200)
    ]


def test_upsert_rejects_null_keys(spark):
    target = spark.createDataFrame([(1, "a", None)], SCHEMAS["station_state"])
    batch = spark.createDataFrame([(None, "b", None)], SCHEMAS["station_state"])
    with pytest.raises(Exception, match="must not be NULL"):
        upsert(target, batch, ["station_id"], ["data", "last_updated"]).collect()


def test_reload_of_one_day_updates_keeps_and_leaves_other_days(spark):
    day, other = dt.date(2024, 4, 1), dt.date(2024, 3, 31)
    history = spark.createDataFrame(
        [
            (1, day, 1.0, 2.0, 0.0, 10, D(2024, 4, 2)),
            (2, day, 3.0, 4.0, 0.0, 10, D(2024, 4, 2)),
            (1, other, 5.0, 6.0, 0.0, 10, D(2024, 4, 1)),
        ],
        SCHEMAS["obs_history"],
    )
    loaded = D(2024, 4, 2, 3)
    staging = spark.createDataFrame(
        [
            (202404020300, loaded, 1, day, 1.5, 2.5, None, 12, D(2024, 4, 2, 1)),  # changed row
            (202404020300, loaded, 1, other, 9.0, 9.0, 9.0, 9, D(2024, 4, 2, 1)),  # outside the range
        ],
        SCHEMAS["obs_staging"],
    )
    got = observations.reload_days(history, staging, day, day).collect()
    assert bag(got) == bag([
        (1, day, 1.5, 2.5, None, 12, D(2024, 4, 2, 1)),
        (2, day, 3.0, 4.0, 0.0, 10, D(2024, 4, 2)),
        (1, other, 5.0, 6.0, 0.0, 10, D(2024, 4, 1)),
    ])


def test_table_set_is_all_or_nothing(spark, tmp_path):
    root = str(tmp_path / "set")
    good = spark.createDataFrame([(1, 101)], SCHEMAS["objects"])
    versioned.publish_set(spark, {"objects": good, "plans": spark.createDataFrame([], SCHEMAS["plans"])}, root)
    failing = good.select(F.raise_error(F.lit("write fails")).cast("bigint").alias("object_id"), "object_number")
    with pytest.raises(Exception):
        versioned.publish_set(spark, {"plans": spark.createDataFrame([], SCHEMAS["plans"]), "objects": failing}, root)
    assert len(versioned.committed_versions(spark, root)) == 1
    assert bag(versioned.read_set_table(spark, root, "objects", SCHEMAS["objects"]).collect()) == bag([(1, 101)])
