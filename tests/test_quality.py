"""Integrity checks: planted violations, overlap against brute force, reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import bag
from tidemark.operators.intervals import overlapping_periods
from tidemark.plans import quality
from tidemark.sources.tables import SCHEMAS

D = dt.datetime


@pytest.fixture(scope="module")
def planted(spark):
    objects = spark.createDataFrame([(1, 101), (2, 102), (3, 102), (3, 103), (4, None)], SCHEMAS["objects"])
    codes = spark.createDataFrame([(1, "active"), (2, None)], SCHEMAS["status_codes"])
    history = spark.createDataFrame(
        [
            (10, 1, 1, D(2024, 1, 1), D(2024, 2, 1)),
            (11, 1, 7, D(2024, 1, 15), None),      # overlaps 10, unknown code
            (12, 1, 1, D(2024, 3, 1), D(2024, 2, 1)),  # inverted
            (13, 9, 1, D(2024, 1, 1), None),       # orphan
            (13, 2, None, None, None),             # duplicate id, missing code and start
            (14, None, 1, D(2024, 1, 1), None),    # missing object
        ],
        SCHEMAS["status_history"],
    )
    plans = spark.createDataFrame(
        [(1, 1, D(2024, 1, 1), None), (2, 8, D(2024, 1, 1), None), (2, 1, None, D(2023, 1, 1))],
        SCHEMAS["plans"],
    )
    state = spark.createDataFrame([(1, "{}", None), (1, None, None)], SCHEMAS["station_state"])
    obs = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1.0, 2.0, 0.0, 1, D(2024, 1, 2))] * 2, SCHEMAS["obs_history"]
    )
    return {
        "objects": objects, "status_codes": codes, "status_history": history,
        "plans": plans, "station_state": state, "obs_history": obs,
    }


def test_duplicate_keys(planted):
    got = quality.duplicate_keys(planted).collect()
    assert bag(got) == bag([
        ("objects", "object_id", "3", 2),
        ("objects", "object_number", "102", 2),
        ("status_history", "status_id", "13", 2),
        ("plans", "plan_id", "2", 2),
        ("station_state", "station_id", "1", 2),
        ("obs_history", "station_id,obs_day", "1,2024-01-01", 2),
    ])


def test_orphans_invalid_inverted_unknown(planted):
    t = planted
    assert bag(quality.orphan_rows(t["objects"], t["status_history"], t["plans"]).collect()) == bag(
        [("status_history", 13, 9), ("plans", 2, 8)]
    )
    assert bag(quality.invalid_rows(t).collect()) == bag([
        ("objects", 4, "object_number"), ("status_codes", 2, "status_text"),
        ("status_history", 13, "status_code"), ("status_history", 13, "valid_from"),
        ("status_history", 14, "object_id"), ("plans", 2, "valid_from"),
    ])
    # plan 2 has no start, so it cannot be inverted
    assert bag(quality.inverted_periods(t["status_history"], t["plans"]).collect()) == bag(
        [("status_history", 12, 1, D(2024, 3, 1), D(2024, 2, 1))]
    )
    assert bag(quality.unknown_status_codes(t["status_history"], t["status_codes"]).collect()) == bag([(7, 1, 1)])
    assert bag(quality.overlapping_status_periods(t["status_history"]).collect()) == bag([(10, 1), (11, 1)])


def test_integrity_summary_counts_each_check(planted):
    got = {(r.table_name, r.check_name): r.violations for r in quality.integrity_summary(planted).collect()}
    assert got[("objects", "duplicate_key")] == 2
    assert got[("status_history", "orphan")] == 1
    assert got[("status_history", "null_required")] == 3
    assert got[("status_history", "unknown_code")] == 1
    assert got[("status_history", "inverted_period")] == 1
    assert ("status_codes", "orphan") not in got


def test_clean_tables_quarantine_every_broken_row(spark, planted, tmp_path):
    clean, quarantine = quality.clean_status_tables(planted)
    assert sorted(r.object_id for r in clean["objects"].collect()) == [1]
    assert sorted(r.status_id for r in clean["status_history"].collect()) == [10, 11, 12]
    assert sorted(r.plan_id for r in clean["plans"].collect()) == [1]
    reasons = bag((r.table_name, r.reason) for r in quarantine.collect())
    assert reasons[("objects", "duplicate_object_id")] == 2
    assert reasons[("status_history", "duplicate_status_id")] == 2
    published = quality.load_status_tables(spark, planted, str(tmp_path))
    assert sorted(r.status_id for r in published.collect()) == [10, 11, 12]
    from tidemark.sources import versioned

    objects = versioned.read_set_table(spark, str(tmp_path), "objects", SCHEMAS["objects"])
    assert [r.object_id for r in objects.collect()] == [1]
    held = spark.read.parquet(versioned.latest_version(spark, str(tmp_path)) + "/quarantine")
    assert held.count() == quarantine.count()


def brute_overlaps(rows):
    out = []
    considered = [r for r in rows if r[1] is not None and r[2] is not None and (r[3] is None or r[3] > r[2])]
    far = D(9999, 12, 31)
    for a in considered:
        for b in considered:
            if a is not b and a[1] == b[1] and a[2] < (b[3] or far) and b[2] < (a[3] or far):
                out.append((a[0], a[1]))
                break
    return out


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_overlap_matches_all_pairs_on_random_periods(spark, partitions):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        start = D(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 90))
        kind = rnd.random()
        end = None if kind < 0.1 else start if kind < 0.15 else start - dt.timedelta(hours=1) if kind < 0.2 \
            else start + dt.timedelta(hours=rnd.randint(1, 24 * 20))
        rows.append((i, rnd.choice([1, 1, 1, 2, 3, None]), start if rnd.random() > 0.03 else None, end))
    df = spark.createDataFrame(rows, "id bigint, k bigint, s timestamp_ntz, e timestamp_ntz")
    got = overlapping_periods(df, "k", "s", "e", "id", partitions).collect()
    assert bag((r.id, r.k) for r in got) == bag(brute_overlaps(rows))


def test_overlap_splits_a_hot_key_with_copies(spark):
    # One key holds most rows, many of them copies of one period.
    rows = [(i, 1, D(2024, 1, 1), D(2024, 1, 2)) for i in range(300)]
    rows += [(300 + i, 1, D(2024, 1, 3) + dt.timedelta(hours=i), D(2024, 1, 3) + dt.timedelta(hours=i, minutes=30))
             for i in range(200)]
    rows += [(900, 1, D(2024, 2, 1), None), (901, 1, D(2024, 3, 1), D(2024, 3, 2)), (902, 2, D(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, s timestamp_ntz, e timestamp_ntz")
    got = overlapping_periods(df, "k", "s", "e", "id", 16)
    assert bag((r.id, r.k) for r in got.collect()) == bag(brute_overlaps(rows))
    slices = df.repartitionByRange(16, "k", "s", "id").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in slices) < 200


CASES = [
    ("duplicate_keys", quality.duplicate_keys_from_tables, quality.DUPLICATE_KEYS_SQL),
    ("orphan_rows", quality.orphan_rows_from_tables, quality.ORPHAN_ROWS_SQL),
    ("invalid_rows", quality.invalid_rows_from_tables, quality.INVALID_ROWS_SQL),
    ("unknown_status_codes", quality.unknown_status_codes_from_tables, quality.UNKNOWN_STATUS_CODES_SQL),
    ("overlapping_status_periods", quality.overlapping_status_periods_from_tables,
     quality.OVERLAPPING_STATUS_PERIODS_SQL),
    ("multiple_open_statuses", quality.multiple_open_statuses_from_tables, quality.MULTIPLE_OPEN_STATUSES_SQL),
    ("inverted_periods", quality.inverted_periods_from_tables, quality.INVERTED_PERIODS_SQL),
    ("integrity_summary", quality.integrity_summary_from_tables, quality.INTEGRITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, small_dirs, name, query, sql):
    for root in small_dirs:
        con = duckdb.connect()
        for t in quality.KEYED_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        assert bag(query(spark, root).collect()) == bag(con.execute(sql).fetchall()), root


def test_overlap_without_exchange_reuse(spark):
    rows = [(i, i % 3, D(2024, 1, 1) + dt.timedelta(hours=i % 50), D(2024, 1, 1) + dt.timedelta(hours=i % 50 + 5))
            for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, s timestamp_ntz, e timestamp_ntz")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = overlapping_periods(df, "k", "s", "e", "id", 8).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert bag((r.id, r.k) for r in got) == bag(brute_overlaps(rows))
