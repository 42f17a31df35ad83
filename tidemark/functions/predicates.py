"""Validity predicates over period columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = _dt.date | str | None


def as_of_midnight(as_of: DateLike) -> Column:
    """``as_of`` as the timestamp of midnight starting that day; today when None."""
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return day.cast("timestamp_ntz")


def not_expired(end: Column, as_of: DateLike) -> Column:
    """An open end, or an end at or after midnight starting ``as_of``."""
    return end.isNull() | (end >= as_of_midnight(as_of))


def day_range(day: Column, start_day: DateLike, end_day: DateLike) -> Column:
    """``day`` within the inclusive range; NULL days never qualify."""
    return day.between(F.lit(str(start_day)).cast("date"), F.lit(str(end_day)).cast("date"))
