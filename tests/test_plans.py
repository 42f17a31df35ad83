"""Shapes of physical plans that the jobs rely on to scale."""

from __future__ import annotations

from tidemark.operators.slices import range_slices
from tidemark.plans import station_feed, status


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_status_has_no_ranking_window(spark, data_dir):
    text = plan(status.latest_status_from_tables(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in text
    assert "HashAggregate(keys=[object_id" in text and "partial_max(valid_from" in text


def test_status_rollup_aggregates_map_side(spark, data_dir):
    text = plan(status.current_and_previous_status_from_tables(spark, f"{data_dir}/sf0.001"))
    assert "partial_max" in text
    assert "Window" not in text


def test_periods_meet_their_objects_without_a_sort(spark, data_dir):
    for job in (status.decoded_status_history_from_tables, status.inactive_objects_from_tables):
        text = plan(job(spark, f"{data_dir}/sf0.001"))
        assert "ShuffledHashJoin [object_id" in text and "BuildRight" in text
        assert "Sort " not in text


def test_valid_plans_are_deduplicated_before_the_anti_join(spark, data_dir):
    text = plan(status.objects_without_valid_plan_from_tables(spark, f"{data_dir}/sf0.001", "2025-01-01"))
    assert "LeftAnti" in text
    assert text.count("HashAggregate(keys=[object_id") >= 2  # partial and final


def test_a_hot_key_is_spread_over_slices(spark):
    rows = spark.range(2000).selectExpr("if(id % 2 = 0, 0, id) as k", "id")
    sliced = range_slices(rows, ["k", "id"], 8)
    assert sliced.where("k = 0").select("_slice").distinct().count() >= 3


def test_each_page_body_is_parsed_once(spark, data_dir):
    text = plan(station_feed.parse_bulk_records_from_tables(spark, f"{data_dir}/sf0.001"))
    assert text.count("parseJson") == 1


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    text = plan(status.inactive_objects_from_tables(spark, f"{data_dir}/sf0.001", "2025-01-01"))
    assert "PushedFilters: [IsNotNull(status_code), EqualTo(status_code,2)" in text
    assert "ReadSchema: struct<object_id:bigint,status_code:bigint,valid_from:timestamp_ntz,valid_to:timestamp_ntz>" in text
