"""Results that must not depend on how many cores there are, and texts that are hard for patterns or hashes.

All texts and addresses here are made up for the tests.
"""

from __future__ import annotations

import time

import numpy as np
import pytest

from tests.conftest import bag
from tidemark.llm import jaccard_join, line_dedup, suffix_dedup, surrogates
from tidemark.llm.hashing import SpanHashes


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("files") / "docs")
    passage = " ".join(f"passage{i}" for i in range(40))
    rows = [(i, f"Mail ann{i}@example.com about number {i}.\nRepeated line of {i % 7} words\n{passage if i % 5 == 0 else i}") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(23).write.parquet(path)
    return path


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, docs: surrogates.replace_personal_data(spark, docs, "key"),
        suffix_dedup.remove_repeats,
        line_dedup.remove_lines,
        lambda spark, docs: jaccard_join.keep_one_of_each(spark, docs, ""),
    ],
)
def test_cores_may_change_between_jobs(spark, many_files, job):
    want = bag(job(spark, spark.read.parquet(many_files)).collect())
    result = job(spark, spark.read.parquet(many_files))
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    try:
        assert bag(result.collect()) == want
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_long_texts_with_personal_data(spark):
    names = " ".join(f"Name{chr(97 + i % 26)}" for i in range(50_000))
    texts = [f"Mr {names}", "x" * 1_000_000, "a@b" + ".c" * 100_000, "ann@one.orgbob@two.org", "(bob@one.org,eve@two.org)"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark, docs, "key").collect()}
    assert time.monotonic() - start < 100
    assert got[1].text == texts[1] and "Namea" not in got[0].text
    assert got[2].n_replaced == 1 and got[4].n_replaced == 2
    assert not any(f"{name}@" in got[i].text for i in (3, 4) for name in ("ann", "bob", "eve"))


def test_hashes_tell_apart_what_a_power_of_two_does_not():
    text = "a"
    swap = str.maketrans("ab", "ba")
    for _ in range(10):
        text += text.translate(swap)
    data = np.frombuffer((text + text.translate(swap) + text).encode(), np.uint8)
    first, other, again = SpanHashes(data).of(np.array([0, 1024, 2048]), np.array([1024, 2048, 3072]))
    assert first == again != other
