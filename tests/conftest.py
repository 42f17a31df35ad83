"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import collections
import json
import os
import tempfile

import pytest

from tidemark.session import create_session


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[4]", app_name="tidemark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dirs(data_dir) -> list[str]:
    """Small table folders: the smallest scale and the copy with odd rows."""
    dirs = [f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    for candidate in (f"{data_dir}/odd", odd):
        if os.path.isdir(candidate):
            dirs.append(candidate)
            break
    return dirs


def canon(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "asDict"):
        return canon(tuple(value))
    return value


def json_canon(text):
    """Parsed JSON with every number read as a float, so spelling does not matter."""
    if text is None:
        return None
    def number(s):
        return float(s) + 0.0  # -0.0 and 0.0 are the same number

    return json.dumps(json.loads(text, parse_int=number, parse_float=number), sort_keys=True)


def bag(rows, json_positions=()):
    """Multiset of rows, with JSON text at the given positions compared as parsed JSON."""
    out = collections.Counter()
    for r in rows:
        r = list(r)
        for i in json_positions:
            r[i] = json_canon(r[i])
        out[canon(tuple(r))] += 1
    return out
