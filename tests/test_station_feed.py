"""Feed parsing, gap detection and fetch outcomes against a row-by-row statement."""

from __future__ import annotations

import pytest

from tests import brute_force as bf
from tests.conftest import bag
from tidemark.plans import gap_fill, station_feed
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, small_dirs):
    root = [d for d in small_dirs if d.endswith(request.param)][0]
    feed_rows = bf.rows(f"{root}/feed_responses.parquet")
    resp_rows = bf.rows(f"{root}/station_responses.parquet")
    state_rows = bf.rows(f"{root}/station_state.parquet")
    return root, feed_rows, resp_rows, state_rows


def test_rejected_pages(spark, tables):
    root, feed, _, _ = tables
    got = station_feed.rejected_pages_from_tables(spark, root).collect()
    assert bag(got) == bag(bf.rejected_pages(feed))


def test_parse_roster(spark, tables):
    root, feed, _, _ = tables
    got = station_feed.parse_roster_from_tables(spark, root).collect()
    assert bag(got) == bag(bf.parse_roster(feed))


def test_parse_bulk_records(spark, tables):
    root, feed, _, _ = tables
    got = station_feed.parse_bulk_records_from_tables(spark, root).collect()
    assert bag(got, [5]) == bag(bf.parse_bulk_records(feed), [5])


def test_rejected_records(spark, tables):
    root, feed, _, _ = tables
    got = station_feed.rejected_records_from_tables(spark, root).collect()
    assert bag(got, [4]) == bag(bf.rejected_records(feed), [4])


def test_missing_and_off_roster(spark, tables):
    root, feed, _, _ = tables
    assert bag(station_feed.missing_stations_from_tables(spark, root).collect()) == bag(
        bf.missing_stations(feed)
    )
    assert bag(station_feed.off_roster_stations_from_tables(spark, root).collect()) == bag(
        bf.off_roster_stations(feed)
    )


def test_duplicate_feed_records(spark, tables):
    root, feed, _, _ = tables
    got = station_feed.duplicate_feed_records_from_tables(spark, root).collect()
    assert bag(got) == bag(bf.duplicate_feed_records(feed))


def test_approx_coverage_within_bounds(spark, tables):
    root, feed, _, _ = tables
    got = {r.run_day: r for r in station_feed.approx_daily_feed_coverage_from_tables(spark, root).collect()}
    roster = bf.parse_roster(feed)
    bulk = {(b[0], b[4]) for b in bf.parse_bulk_records(feed)}
    days = {r["run_day"] for r in feed}
    assert set(got) == days
    for day in days:
        exact_roster = sum(1 for d, _ in roster if d == day)
        exact_bulk = sum(1 for d, _ in bulk if d == day)
        assert abs(got[day].roster_stations - exact_roster) <= 0.05 * exact_roster
        assert abs(got[day].bulk_stations - exact_bulk) <= 0.05 * exact_bulk


def test_fetch_outcomes(spark, tables):
    root, feed, responses, _ = tables
    got = gap_fill.fetch_missing_stations_from_tables(spark, root).collect()
    assert bag(got, [5]) == bag(bf.fetch_outcomes(feed, responses), [5])


def test_gap_fill_run_matches_sequential_application(spark, tables, tmp_path):
    root, feed, responses, state = tables
    feed_df = read_table(spark, root, "feed_responses")
    days = sorted({r["run_day"] for r in feed})[:3]
    for n in (1, 3):
        got = gap_fill.station_gap_fill_run(
            spark, feed_df, read_table(spark, root, "station_responses"),
            read_table(spark, root, "station_state"), days[:n], str(tmp_path / f"run{n}"),
        ).collect()
        want = bf.gap_fill(feed, responses, state, days[:n])
        assert bag(got, [1]) == bag([(k, d, t) for k, (d, t) in want.items()], [1])


def test_gap_fill_rerun_is_stable(spark, tables, tmp_path):
    root, feed, _, _ = tables
    day = min(r["run_day"] for r in feed)
    first = gap_fill.station_gap_fill_run_from_tables(spark, root, day, str(tmp_path / "a"))
    second = gap_fill.station_gap_fill_run(
        spark, read_table(spark, root, "feed_responses"), read_table(spark, root, "station_responses"),
        first, [day], str(tmp_path / "b"),
    )
    assert bag(first.collect(), [1]) == bag(second.collect(), [1])


def test_run_summary_counts(spark, tables):
    root, feed, responses, _ = tables
    got = {r.run_day: r for r in gap_fill.gap_fill_run_summary_from_tables(spark, root).collect()}
    roster = bf.parse_roster(feed)
    bulk = bf.parse_bulk_records(feed)
    outcomes = bf.fetch_outcomes(feed, responses)
    pages = bf.rejected_pages(feed)
    off = bf.off_roster_stations(feed)
    rejected = bf.rejected_records(feed)
    for day in {r["run_day"] for r in feed}:
        want = (
            sum(1 for p in pages if p[0] == day and p[1] == "station_ids"),
            sum(1 for p in pages if p[0] == day and p[1] == "station_data"),
            sum(1 for d, _ in roster if d == day),
            sum(1 for b in bulk if b[0] == day),
            sum(1 for r in rejected if r[0] == day),
            len({b[4] for b in bulk if b[0] == day}),
            sum(1 for o in outcomes if o[0] == day),
            sum(1 for o in outcomes if o[0] == day and o[3]),
            sum(1 for o in outcomes if o[0] == day and not o[3]),
            sum(1 for o in off if o[0] == day),
        )
        assert tuple(got[day])[1:] == want, day


def test_every_roster_station_is_stored_or_reported(spark, tables, tmp_path):
    root, feed, _, _ = tables
    day = min(r["run_day"] for r in feed)
    state = {r.station_id for r in gap_fill.station_gap_fill_run_from_tables(spark, root, day, str(tmp_path)).collect()}
    outcomes = gap_fill.fetch_missing_stations_from_tables(spark, root).where(f"run_day = '{day}'")
    reported = {r.station_id for r in outcomes.where("NOT ok OR record_station_id <> station_id").collect()}
    roster = {s for d, s in bf.parse_roster(feed) if d == day}
    assert roster <= state | reported


def test_quarantine_holds_every_reject(spark, tables, tmp_path):
    from tidemark.sources import versioned

    root, feed, responses, _ = tables
    day = min(r["run_day"] for r in feed)
    gap_fill.station_gap_fill_run_from_tables(spark, root, day, str(tmp_path))
    held = spark.read.parquet(versioned.latest_version(spark, str(tmp_path / "quarantine")) + "/data")
    kinds = {r.kind: r["count"] for r in held.groupBy("kind").count().collect()}
    day_feed = [r for r in feed if r["run_day"] == day]
    assert kinds.get("rejected_page", 0) == len(bf.rejected_pages(day_feed))
    assert kinds.get("rejected_record", 0) == len(bf.rejected_records(day_feed))
    failed = [o for o in bf.fetch_outcomes(day_feed, [r for r in responses if r["run_day"] == day]) if not o[3]]
    assert kinds.get("failed_fetch", 0) == len(failed)
