"""Display formatting of report results.

Numbers become plain digits (no separators, no decimals; halves round to
even); timestamp and date columns become ``YYYY-MM-DD`` text of their
calendar date (time of day dropped). A string column is treated as dates only
when every non-NULL value parses as an ISO date or timestamp; that test is
one aggregation returning a single row of flags. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"


def plain_number(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("string")
    if isinstance(dtype, T.DecimalType):
        return F.bround(c, 0).cast(T.DecimalType(min(dtype.precision, 38), 0)).cast("string")
    return F.when(c.isNotNull(), F.format_string("%.0f", F.rint(c)))


def date_text(c: Column) -> Column:
    return F.date_format(c, DATE_FORMAT)


def _string_date_columns(df: DataFrame, names: list[str]) -> set[str]:
    if not names:
        return set()
    flags = df.agg(
        *[
            (F.count(F.col(n)) == F.count(F.col(n).try_cast("timestamp_ntz"))).alias(n)
            for n in names
        ]
    ).first()
    return {n for n in names if flags[n]}


def format_for_display(df: DataFrame) -> DataFrame:
    """Every column as display text, following the rules above."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    string_dates = _string_date_columns(df, strings)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            c = date_text(c)
        elif isinstance(f.dataType, T.NumericType):
            c = plain_number(c, f.dataType)
        elif f.name in string_dates:
            c = date_text(c.try_cast("timestamp_ntz"))
        out.append(c.alias(f.name))
    return df.select(*out)
