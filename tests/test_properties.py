"""Properties that must hold for any input: idempotence, key uniqueness, partition independence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import bag
from tidemark.operators.upsert import upsert
from tidemark.plans import status
from tidemark.sources.tables import SCHEMAS

FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.integers(min_value=1, max_value=6)
texts = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
moments = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 1, 10)).map(
        lambda d: d.replace(microsecond=0)
    ),
)


@FAST
@given(
    target=st.lists(st.tuples(keys, texts, moments), max_size=8, unique_by=lambda r: r[0]),
    batch=st.lists(st.tuples(keys, texts, moments), max_size=10),
)
def test_upsert_keeps_keys_unique_and_is_idempotent(spark, target, batch):
    t = spark.createDataFrame(target, SCHEMAS["station_state"])
    b = spark.createDataFrame(
        [(k, d, u, i) for i, (k, d, u) in enumerate(batch)],
        "station_id bigint, data string, last_updated timestamp_ntz, seq int",
    )
    once = upsert(t, b, ["station_id"], ["data", "last_updated"], order=F.col("seq"))
    rows = once.collect()
    assert len({r.station_id for r in rows}) == len(rows)
    expected = {k: (d, u) for k, d, u in target}
    for k, d, u in batch:
        expected[k] = (d, u)
    assert bag(rows) == bag([(k, d, u) for k, (d, u) in expected.items()])
    twice = upsert(once, b, ["station_id"], ["data", "last_updated"], order=F.col("seq"))
    assert bag(twice.collect()) == bag(rows)


periods = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=1, max_value=5)),
        st.one_of(st.none(), st.sampled_from([1, 2, 3, 9])),
        moments,
        moments,
    ),
    max_size=25,
)


@FAST
@given(rows=periods)
def test_current_and_previous_one_row_per_object_and_partition_independent(spark, rows):
    objects = spark.createDataFrame([(i, 100 + i) for i in range(1, 6)], SCHEMAS["objects"])
    codes = spark.createDataFrame([(1, "active"), (2, "inactive"), (3, "suspended")], SCHEMAS["status_codes"])
    history = spark.createDataFrame(
        [(i, o, c, s, e) for i, (o, c, s, e) in enumerate(rows)], SCHEMAS["status_history"]
    )
    result = status.current_and_previous_status(objects, history, codes).collect()
    assert sorted(r.object_number for r in result) == [101, 102, 103, 104, 105]
    spread = status.current_and_previous_status(objects, history.repartition(7), codes).collect()
    assert bag(spread) == bag(result)
    latest = status.latest_status(objects, history.repartition(3), codes).collect()
    assert bag(latest) == bag(status.latest_status(objects, history.coalesce(1), codes).collect())


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from tidemark.plans import quality, station_feed

    root = f"{data_dir}/sf0.001"
    queries = [
        lambda: status.inactive_objects_from_tables(spark, root, "2025-01-01"),
        lambda: quality.overlapping_status_periods_from_tables(spark, root),
        lambda: station_feed.parse_bulk_records_from_tables(spark, root),
    ]
    before = [bag(q().collect()) for q in queries]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [bag(q().collect()) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


@FAST
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 3)), max_size=30))
def test_latest_per_key_matches_ranking(spark, rows):
    from tidemark.operators.latest import latest_per_key

    df = spark.createDataFrame(rows, "k bigint, o bigint, v bigint")
    ties = latest_per_key(df, ["k"], ["o"], keep_ties=True).collect()
    best = {}
    for k, o, _ in rows:
        if o is not None:
            best[k] = max(best.get(k, o), o)
    assert bag(ties) == bag([r for r in rows if r[1] is not None and r[1] == best.get(r[0])])
    one = {r.k: (r.o, r.v) for r in latest_per_key(df, ["k"], ["o"]).collect()}
    for k in {r[0] for r in rows}:
        candidates = [(o is not None, o if o is not None else 0, v) for kk, o, v in rows if kk == k]
        top = max(candidates)
        assert one[k] == ((top[1] if top[0] else None), top[2])
