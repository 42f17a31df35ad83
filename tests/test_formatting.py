"""Display formatting rules."""

from __future__ import annotations

import datetime as dt

from tidemark.functions.formatting import format_for_display


def test_numbers_and_dates(spark):
    df = spark.createDataFrame(
        [(2.5, 123456789, dt.datetime(2024, 3, 1, 10, 0), "2024-03-01 10:00:00", "active"),
         (3.5, None, None, None, "2024-01-01"),
         (1234567.0, 7, dt.datetime(2024, 3, 1, 23, 59, 59), "2024-03-02", None),
         (None, 8, None, None, "x")],
        "x double, n bigint, t timestamp_ntz, s string, mixed string",
    )
    got = [tuple(r) for r in format_for_display(df).collect()]
    assert got == [
        ("2", "123456789", "2024-03-01", "2024-03-01", "active"),
        ("4", None, None, None, "2024-01-01"),
        ("1234567", "7", "2024-03-01", "2024-03-02", None),
        (None, "8", None, None, "x"),
    ]
