"""Loads applied in order: their report, the versions of rows, and published versions that expire."""

from __future__ import annotations

import os

import pytest

from tests import brute_force as bf
from tests.conftest import bag
from tidemark.plans import observation_loads as loads
from tidemark.plans.observations import history_versions


@pytest.fixture(scope="module")
def tables(small_dirs):
    root = small_dirs[-1]
    history, staging = (bf.rows(f"{root}/{name}.parquet") for name in ("obs_history", "obs_staging"))
    return root, history, staging, *bf.apply_loads(history, staging)


def in_force(versions, load=None):
    return bag(
        tuple(row.values())
        for row, start, end in versions
        if load is None and end is None or load and (start is None or start <= load) and (end is None or end > load)
    )


def test_changes_and_history_of_all_loads(spark, tables, tmp_path):
    root, _, staging, report, versions = tables
    got = loads.observation_load_changes_from_tables(spark, root, str(tmp_path)).collect()
    assert bag(got) == bag((*key, *counts.values()) for key, counts in report.items())
    assert sum(sum(r[2:]) for r in got) == len({tuple(r.values()) for r in staging})
    history = history_versions(spark, str(tmp_path))
    assert bag(history.read().collect()) == in_force(versions)

    changed = {str(day) for (_, day), n in report.items() if day and n["inserted"] + n["updated"]}
    before, after = (history.folders(v) for v in history.versions())
    assert {day for day in after if day != "none" and after[day] != before.get(day)} == changed
    again = loads.observation_load_changes_from_tables(spark, root, str(tmp_path)).collect()
    assert sum(r.conflicting for r in again) == sum(r.conflicting for r in got)


def test_revisions(spark, tables):
    root, *_, versions = tables
    got = loads.observation_revisions_from_tables(spark, root).collect()
    assert bag(got) == bag((*row.values(), start, end) for row, start, end in versions)


def test_a_return_to_earlier_values_is_a_new_version(spark):
    from tests.test_loading import D
    from tidemark.sources.tables import SCHEMAS

    day = D(2024, 4, 1).date()

    def row(value):
        return (1, day, value, 1.0, None, 3, D(2024, 4, 2))

    history = spark.createDataFrame([row(1.0), (None, day, *row(7.0)[2:])], SCHEMAS["obs_history"])
    staged = [(i, D(2024, 4, i), *row(v)) for i, v in ((3, 2.0), (4, 2.0), (5, None), (6, 1.0))]
    staged += [(7, D(2024, 4, 7), *row(5.0)), (8, D(2024, 4, 7), *row(5.0)), (9, D(2024, 4, 8), *row(1.0)), staged[0]]
    got = loads.observation_revisions(history, spark.createDataFrame(staged, SCHEMAS["obs_staging"]))
    assert bag((r.temp_min_c, r.known_from, r.known_to) for r in got.collect()) == bag([
        (7.0, None, None), (1.0, None, D(2024, 4, 3)), (2.0, D(2024, 4, 3), D(2024, 4, 5)),
        (None, D(2024, 4, 5), D(2024, 4, 6)), (1.0, D(2024, 4, 6), None),
    ])


def test_expired_versions(spark, tables, tmp_path):
    root, _, staging, _, versions = tables
    got = loads.expire_history_versions_from_tables(spark, root, 2, str(tmp_path))
    latest = sorted({r["loaded_at"] for r in staging})[-2:]
    for load in latest:
        own = [tuple(r)[1:] for r in got.collect() if r.version_loaded_at == load]
        assert bag(own) == in_force(versions, load)
    assert got.select("version_loaded_at").distinct().count() == 2
    history = history_versions(spark, str(tmp_path))
    named = {f for v in history.versions() for folders in history.folders(v).values() for f in folders}
    there = {
        os.path.relpath(path, history.root)
        for path, _, files in os.walk(f"{history.root}/data")
        if any(f.endswith(".parquet") for f in files)
    }
    assert there == named
