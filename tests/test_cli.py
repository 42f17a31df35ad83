"""The command-line runner."""

from __future__ import annotations

import pytest

from tidemark.__main__ import main


def test_list_names_jobs_and_reports(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "current_and_previous_status" in out and "station_gap_fill_run" in out
    assert "latest_status" in out


def test_runs_a_job_into_parquet(spark, data_dir, tmp_path):
    target = str(tmp_path / "counts")
    assert main(["current_status_counts", f"{data_dir}/sf0.001", "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_loads_need_a_run_day(data_dir):
    with pytest.raises(SystemExit):
        main(["station_gap_fill_run", f"{data_dir}/sf0.001"])
