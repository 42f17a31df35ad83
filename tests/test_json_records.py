"""Rules for JSON pages and records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tidemark.functions.json_records import canonical_json
from tidemark.plans import station_feed
from tidemark.sources.station_endpoint import fetch_attempts, fetch_outcomes, is_record

DAY = dt.date(2024, 4, 1)


@pytest.mark.parametrize(
    ("a", "b", "same"),
    [
        ('{"x": 100, "y": [1.50]}', '{"y":[1.5],"x":1e2}', True),
        ('{"x": "1e2"}', '{"x": "100"}', False),
        ('{"x": "a\\\\"}', '{"x": "a"}', False),
        ('{"x": -0.0}', '{"x": 0}', True),
        ("12345678901234567", "12345678901234568", False),
        ("not json", "nor this", False),
        (None, None, True),
    ],
)
def test_canonical_json(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        canonical_json(F.col("a")).eqNullSafe(canonical_json(F.col("b"))).alias("same")
    )
    assert row.first().same is same


def test_a_repeated_key_keeps_the_page(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = """[{"station_id": 1, "data": 1, "data": 2, "last_updated": null},
               {"station_id": 2, "data": 3, "last_updated": null}]"""
    feed = spark.createDataFrame(
        [(1, DAY, "station_data", 1, dt.datetime(2024, 4, 1), 200, body)],
        "response_id long, run_day date, endpoint string, page int, fetched_at timestamp_ntz, http_status int, body string",
    )
    got = station_feed.parse_bulk_records(feed).collect()
    assert sorted((r.station_id, r.data) for r in got) == [(1, "2"), (2, "3")]


def test_an_invalid_answer_is_tried_again(spark):
    # A made-up endpoint for the test: the first answer has an unusable date.
    def fetch(run_day, station_id, attempt):
        updated = '"n/a"' if attempt == 1 else "null"
        task = TaskContext.get().partitionId()
        return 200, f'{{"station_id": {station_id}, "data": {task}, "last_updated": {updated}}}'

    keys = spark.range(1, 40).select(F.lit(DAY).alias("run_day"), F.col("id").alias("station_id"))
    attempts = fetch_attempts(keys, fetch, backoff_seconds=0, sleep=lambda s: None)
    outcomes = fetch_outcomes(keys, attempts).collect()
    assert {(r.ok, r.attempts) for r in outcomes} == {(True, 2)}
    assert len({r.data for r in outcomes}) == spark.sparkContext.defaultParallelism  # all cores make calls


@pytest.mark.parametrize(
    "body", [None, "", "[]", '{"station_id": true, "data": 1, "last_updated": null}', '{"station_id": 1, "data": 1}',
             '{"station_id": 1, "data": 1, "last_updated": "2024-02-30 00:00:00"}']
)
def test_not_a_record(body):
    assert not is_record(body)
