"""Versions that share parts: what a publish writes, what readers see, and what expires."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import bag
from tidemark.sources.part_versions import PartVersions


@pytest.fixture
def table(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "kind string, n int")
    made = PartVersions(spark, str(tmp_path / "t"), rows.schema, F.col("kind"))
    assert made.read().count() == 0 and made.note() == {}
    made.publish(rows, note={"loads": 1})
    return made


def test_untouched_parts_are_shared(spark, table):
    first = table.versions()[0]
    table.publish(spark.createDataFrame([("a", 9), (None, 5), ("c", 6)], table.schema), replaced=["a"])
    before, after = (table.folders(v) for v in table.versions())
    assert after["b"] == before["b"] and not set(after["a"]) & set(before["a"])
    assert after["none"][0] == before["none"][0]  # added to, not rewritten
    assert bag(table.read().collect()) == bag([("a", 9), ("b", 3), (None, 4), (None, 5), ("c", 6)])
    assert bag(table.read(first).collect()) == bag([("a", 1), ("a", 2), ("b", 3), (None, 4)])
    assert bag(table.read(parts=["c", None, "unknown"]).collect()) == bag([(None, 4), (None, 5), ("c", 6)])
    assert table.note(first) == {"loads": 1} and table.note() == {}


def test_a_failed_publish_leaves_the_last_version(spark, table):
    broken = spark.range(9).select(F.lit("a").alias("kind"), F.raise_error(F.lit("broken")).cast("int").alias("n"))
    with pytest.raises(Exception, match="broken"):
        table.publish(broken, replaced=["a"])
    assert len(table.versions()) == 1 and table.read().count() == 4


def test_expired_versions_leave_what_others_use(spark, table, tmp_path):
    for n in range(3):
        table.publish(spark.createDataFrame([("a", n)], table.schema), replaced=["a"])
    under_way = tmp_path / "t" / "data" / "0-being-written"
    os.makedirs(under_way)
    kept = {v: bag(table.read(v).collect()) for v in table.versions()[-2:]}
    other = PartVersions(spark, table.root, table.schema, F.col("kind"))
    assert other.expire(2) == [] and len(other.unused(2)[0]) == 2  # not its own
    gone = [f"{table.root}/{f}" for f in table.unused(2)[1]]
    assert len(gone) == 2 and len(table.expire(2)) == 2 and not any(map(os.path.exists, gone))
    assert {v: bag(table.read(v).collect()) for v in table.versions()} == kept
    assert table.expire(2) == [] and table.expire(9) == [] and under_way.exists()
    with pytest.raises(ValueError):
        table.expire(0)
