"""Command line: run one job over a folder of tables.

    python -m tidemark JOB ROOT [--as-of DATE] [--run-day DATE]
                                [--start-day DATE --end-day DATE]
                                [--out PATH] [--show N] [--master URL]

With ``--out`` the result is written as Parquet to PATH (which must not
exist); otherwise the first ``--show`` rows are printed. ``python -m tidemark
--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.plans import gap_fill, observations, publishing, quality, saved_reports, station_feed, status, timelines, weather
from tidemark.session import create_session
from tidemark.streaming import feed_stream, staging_stream, status_stream


# Loads that overwrite the station state: a forgotten day must not fall back to some default.
NEED_RUN_DAY = {"station_gap_fill_run", "upsert_bulk_records", "station_state_diff", "last_updated_regressions"}


def _jobs(args: argparse.Namespace) -> dict:
    as_of, run_day = args.as_of, args.run_day
    return {
        "inactive_objects": lambda s, r: status.inactive_objects_from_tables(s, r, as_of),
        "latest_status": status.latest_status_from_tables,
        "current_and_previous_status": status.current_and_previous_status_from_tables,
        "current_status_counts": status.current_status_counts_from_tables,
        "objects_without_valid_plan": lambda s, r: status.objects_without_valid_plan_from_tables(s, r, as_of),
        "inactive_without_valid_plan": lambda s, r: status.inactive_without_valid_plan_from_tables(s, r, as_of),
        "object_status_overview": lambda s, r: status.object_status_overview_from_tables(s, r, as_of),
        "status_in_force": lambda s, r: status.status_in_force_from_tables(s, r, as_of),
        "latest_status_start": status.latest_status_start_from_tables,
        "decoded_status_history": status.decoded_status_history_from_tables,
        "latest_plan_per_object": status.latest_plan_per_object_from_tables,
        "objects_with_children": status.objects_with_children_from_tables,
        "duplicate_keys": quality.duplicate_keys_from_tables,
        "orphan_rows": quality.orphan_rows_from_tables,
        "invalid_rows": quality.invalid_rows_from_tables,
        "unknown_status_codes": quality.unknown_status_codes_from_tables,
        "overlapping_status_periods": quality.overlapping_status_periods_from_tables,
        "multiple_open_statuses": quality.multiple_open_statuses_from_tables,
        "inverted_periods": quality.inverted_periods_from_tables,
        "integrity_summary": quality.integrity_summary_from_tables,
        "load_status_tables": lambda s, r: quality.load_status_tables_from_tables(s, r, args.out_root),
        "parse_roster": station_feed.parse_roster_from_tables,
        "parse_bulk_records": station_feed.parse_bulk_records_from_tables,
        "rejected_pages": station_feed.rejected_pages_from_tables,
        "rejected_records": station_feed.rejected_records_from_tables,
        "missing_stations": station_feed.missing_stations_from_tables,
        "off_roster_stations": station_feed.off_roster_stations_from_tables,
        "duplicate_feed_records": station_feed.duplicate_feed_records_from_tables,
        "approx_daily_feed_coverage": station_feed.approx_daily_feed_coverage_from_tables,
        "fetch_missing_stations": gap_fill.fetch_missing_stations_from_tables,
        "failed_station_fetches": gap_fill.failed_station_fetches_from_tables,
        "mismatched_station_responses": gap_fill.mismatched_station_responses_from_tables,
        "station_fetch_attempt_stats": gap_fill.station_fetch_attempt_stats_from_tables,
        "gap_fill_run_summary": gap_fill.gap_fill_run_summary_from_tables,
        "station_gap_fill_run": lambda s, r: gap_fill.station_gap_fill_run_from_tables(s, r, run_day, args.out_root),
        "upsert_bulk_records": lambda s, r: gap_fill.upsert_bulk_records_from_tables(s, r, run_day, args.out_root),
        "station_state_diff": lambda s, r: gap_fill.station_state_diff_from_tables(s, r, run_day),
        "last_updated_regressions": lambda s, r: gap_fill.last_updated_regressions_from_tables(s, r, run_day),
        "merge_source_conflicts": observations.merge_source_conflicts_from_tables,
        "merge_observations": lambda s, r: observations.merge_observations_from_tables(s, r, args.out_root),
        "reload_observation_days": lambda s, r: observations.reload_observation_days_from_tables(
            s, r, args.start_day, args.end_day, args.out_root
        ),
        "load_previous_day": lambda s, r: observations.load_previous_day_from_tables(s, r, run_day, args.out_root),
        "publish_table_version": lambda s, r: publishing.publish_table_version_from_tables(s, r, args.out_root),
        "inactive_objects_formatted": lambda s, r: saved_reports.inactive_objects_formatted_from_tables(s, r, as_of),
        "latest_status_formatted": saved_reports.latest_status_formatted_from_tables,
        "current_status_stream": lambda s, r: status_stream.current_status_stream_from_tables(s, r, args.out_root),
        "station_feed_stream": lambda s, r: feed_stream.station_feed_stream_from_tables(s, r, args.out_root),
        "obs_staging_stream_merge": lambda s, r: staging_stream.obs_staging_stream_merge_from_tables(
            s, r, args.out_root
        ),
        "status_timeline": timelines.status_timeline_from_tables,
        "open_periods_at_day_end": timelines.open_periods_at_day_end_from_tables,
        "plan_coverage_gaps": timelines.plan_coverage_gaps_from_tables,
        "object_history_pages": timelines.object_history_pages_from_tables,
        "monthly_station_weather": weather.monthly_station_weather_from_tables,
        "observation_gaps": weather.observation_gaps_from_tables,
        "station_readings": weather.station_readings_from_tables,
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, or a saved report name with --report")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="print the job and report names")
    parser.add_argument("--report", action="store_true", help="run JOB as a saved SQL report")
    parser.add_argument("--as-of", dest="as_of", help="date for validity tests (default today)")
    parser.add_argument("--run-day", dest="run_day", help="run day of a daily load")
    parser.add_argument("--start-day", dest="start_day", help="first day of a reload")
    parser.add_argument("--end-day", dest="end_day", help="last day of a reload")
    parser.add_argument("--out-root", dest="out_root", help="folder for versions and checkpoints of loads")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    jobs = _jobs(args)
    if args.list:
        print("\n".join(sorted(jobs)))
        print("\n".join(f"report: {name}" for name in saved_reports.list_reports()))
        return 0
    if not args.job or not args.root:
        parser.error("JOB and ROOT are required")
    if not args.report and args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.report and args.job in NEED_RUN_DAY and not args.run_day:
        parser.error(f"{args.job} needs --run-day")

    spark = create_session(args.master)
    if args.report:
        result = saved_reports.run_report_from_tables(spark, args.root, args.job, args.as_of)
    else:
        result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
