"""Timelines, coverage gaps, history pages and weather series."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import duckdb
import pytest

from tests.conftest import bag
from tidemark.operators.slices import numbered
from tidemark.operators.timeline import in_force
from tidemark.plans import timelines, weather
from tidemark.sources.tables import SCHEMAS

DAY0 = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (timelines.status_timeline_from_tables, timelines.STATUS_TIMELINE_SQL),
        (timelines.open_periods_at_day_end_from_tables, timelines.OPEN_PERIODS_AT_DAY_END_SQL),
        (timelines.plan_coverage_gaps_from_tables, timelines.PLAN_COVERAGE_GAPS_SQL),
        (weather.monthly_station_weather_from_tables, weather.MONTHLY_STATION_WEATHER_SQL),
        (weather.observation_gaps_from_tables, weather.OBSERVATION_GAPS_SQL),
    ],
)
def test_equals_reference_sql(spark, small_dirs, job, sql):
    for root in small_dirs:
        con = duckdb.connect()
        for table in ("objects", "status_codes", "status_history", "plans", "obs_history", "obs_staging"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
        got = job(spark, root)
        assert bag(got.collect()) == bag(con.execute(sql).fetchall()), root


def expected_stretches(periods):
    """Looks at every hour on its own."""
    out = []
    for key in {p[1] for p in periods}:
        own = [p for p in periods if p[1] == key]
        for hour in range(60):
            covering = [(s, i, v) for i, _, s, e, v in own if s <= hour and (e is None or e > hour)]
            if not covering:
                continue
            value = max(covering)[2]
            if out and out[-1][0] == key and out[-1][1] == value and out[-1][3] == hour:
                out[-1][3] = hour + 1
            else:
                out.append([key, value, hour, hour + 1])
    return {(k, v, a, None if b == 60 else b) for k, v, a, b in out}


@pytest.mark.parametrize("seed", range(4))
def test_stretches_of_cut_histories(spark, seed):
    """One key holds most periods, and its history is cut into many slices."""
    draw = random.Random(seed)
    periods = []
    for i in range(150):
        start = draw.randrange(50)
        end = None if draw.random() < 0.03 else start + draw.choice([0, 1, 1, 2, 3, 5, 9])
        periods.append((i, 1 if draw.random() < 0.8 else draw.randrange(2, 5), start, end, draw.randrange(3)))

    def at(hour):
        return None if hour is None else DAY0 + dt.timedelta(hours=hour)

    rows = [(i, k, at(s), at(e), v) for i, k, s, e, v in periods]
    df = spark.createDataFrame(rows, "id long, k long, s timestamp_ntz, e timestamp_ntz, v long")
    got = in_force(df, "k", "s", "e", "id", "v", partitions=12).collect()
    hours = {(r.k, r.v, *[None if t is None else int((t - DAY0).total_seconds() // 3600) for t in (r.s, r.e)]) for r in got}
    assert len(hours) == len(got)
    assert hours == expected_stretches(periods)


def test_numbers_of_a_cut_group(spark):
    df = spark.createDataFrame([(i % 7 == 0, None if i < 3 else i) for i in range(500)], "k boolean, v long")
    got = numbered(df.dropDuplicates(), "k", ["v"], "n", partitions=9).collect()
    for key in (True, False):
        own = sorted((r.n, -1 if r.v is None else r.v) for r in got if r.k == key)
        assert [n for n, _ in own] == list(range(1, len(own) + 1))
        assert [v for _, v in own] == sorted(v for _, v in own)


def test_history_pages(spark):
    objects = spark.createDataFrame([(1, 101), (2, 102), (3, 103)], SCHEMAS["objects"])
    rows = [(i, 1, 7, DAY0 - dt.timedelta(days=i), None) for i in range(1, 6)] + [(9, 1, 2, None, None), (10, 99, 1, DAY0, None)]
    history = spark.createDataFrame(rows, SCHEMAS["status_history"])
    plans = spark.createDataFrame([(1, 1, DAY0, None), (2, 2, DAY0, None)], SCHEMAS["plans"])
    got = {
        (r.object_id, r.page): ([s.status_id for s in r.statuses], [p.plan_id for p in r.plans])
        for r in timelines.object_history_pages(objects, history, plans, page_size=4).collect()
    }
    assert got == {(1, 1): ([9, 5, 4, 3], [1]), (1, 2): ([2, 1], []), (2, 1): ([], [2]), (3, 1): ([], [])}


def test_readings_are_typed(spark):
    body = """[{"station_id": 1, "last_updated": null, "data": {"temp_c": 1, "rh_pct": "50", "wind": {"speed_ms": 2.5},
      "remarks": "Ünder", "sensors": [1, 2.5]}},
      {"station_id": 2, "last_updated": null, "data": null}]"""
    day = dt.date(2024, 4, 1)
    feed = spark.createDataFrame([(1, day, "station_data", 1, DAY0, 200, body)], "response_id long, run_day date, endpoint string, page int, fetched_at timestamp_ntz, http_status int, body string")
    answers = spark.createDataFrame([], SCHEMAS["station_responses"])
    got = {r.station_id: tuple(r)[2:] for r in weather.station_readings(weather.DayInputs(feed, answers)).collect()}
    assert got == {1: (None, 1.0, None, 2.5, None, None, None, "Ünder", [1.0, 2.5]), 2: (None,) * 9}


def test_status_and_plans_on_one_timeline(spark):
    day = dt.timedelta(days=1)
    objects = spark.createDataFrame([(1, 101), (2, 102)], SCHEMAS["objects"])
    codes = spark.createDataFrame([(1, "active "), (2, "inactive")], SCHEMAS["status_codes"])
    rows = [(1, 1, 1, DAY0, DAY0 + 10 * day), (2, 1, 2, DAY0 + 10 * day, None), (3, 2, 1, DAY0 + day / 2, DAY0 + 2 * day)]
    history = spark.createDataFrame(rows, SCHEMAS["status_history"])
    planned = [
        (1, 1, DAY0 + 2 * day, DAY0 + 3 * day),  # valid until the end of day 3
        (2, 1, DAY0 + 4 * day + day / 3, DAY0 + 5 * day),  # touches it
        (3, 1, DAY0 + 2 * day, DAY0 + 2 * day),
        (4, 1, DAY0 + 12 * day, None),
        (5, 1, DAY0 + 9 * day, DAY0 + 8 * day),  # ends before it starts
        (6, 1, None, None),
    ]
    plans = spark.createDataFrame(planned, SCHEMAS["plans"])
    got = timelines.status_plan_timeline(history, objects, codes, plans).collect()

    def at(moment):
        return None if moment is None else (moment - DAY0) / day

    assert {(r.object_id, r.status_code, r.plan_valid, at(r.valid_from), at(r.valid_to)) for r in got} == {
        (1, 1, False, 0, 2), (1, 1, True, 2, 6), (1, 1, False, 6, 10),
        (1, 2, False, 10, 12), (1, 2, True, 12, None), (2, 1, False, 0.5, 2),
    }
    assert len(got) == 6 and {r.status_text for r in got} == {"active ", "inactive"}


def test_survival(spark):
    hour = dt.timedelta(hours=1)
    lengths = [(30, 1), (47, 1), (49, 1), (100, 1), (240, 1), (None, 1), (500, 2), (10, 2)]  # hours, code
    objects = spark.createDataFrame([(i, 100 + i) for i in range(8)], SCHEMAS["objects"])
    codes = spark.createDataFrame([(1, "active"), (2, "inactive")], SCHEMAS["status_codes"])
    rows = [(i, i, code, DAY0, n and DAY0 + n * hour) for i, (n, code) in enumerate(lengths)]
    rows.append((9, 7, 1, DAY0 + 300 * hour, None))  # starts later
    history = spark.createDataFrame(rows, SCHEMAS["status_history"])
    as_of = (DAY0 + 120 * hour).date()
    got = {tuple(r) for r in timelines.status_survival(history, objects, codes, as_of).collect()}
    want = {(1, "active", 1, 6, 2, 4 / 6), (1, "active", 2, 4, 1, 4 / 6 * 3 / 4), (1, "active", 4, 3, 1, 4 / 6 * 3 / 4 * 2 / 3)}
    assert bag(got) == bag(want | {(2, "inactive", 0, 2, 1, 0.5)})


def test_suspect_observations(spark):
    draw, rows = random.Random(8), []
    for station in range(4):
        for n in range(70):
            if draw.random() < (0.8 if station else 0.3):
                low = None if draw.random() < 0.1 else round(draw.gauss(5, 1) + 30 * (draw.random() < 0.05), 1)
                rows.append((station, (DAY0 + dt.timedelta(days=n)).date(), low, 20.0 + (n == 30), 0.0, 1, DAY0))
    want = set()
    for column, name in ((2, "temp_min_c"), (3, "temp_max_c")):
        for row in rows:
            near = [
                r[column] for r in rows
                if r[0] == row[0] and r[1] != row[1] and abs((r[1] - row[1]).days) <= 15 and r[column] is not None
            ]
            if row[column] is not None and len(near) >= 10:
                median = statistics.median(near)
                spread = statistics.median(abs(v - median) for v in near)
                if abs(row[column] - median) - 5 * spread > 1e-9:
                    want.add((row[0], row[1], name, row[column], median, spread))
    got = weather.suspect_observations(spark.createDataFrame(rows, SCHEMAS["obs_history"])).collect()
    assert bag(got) == bag(want) and {m for _, _, m, *_ in want} == {"temp_min_c", "temp_max_c"}
