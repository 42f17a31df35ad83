"""JSON page and station-record rules as column expressions.

A page body is parsed once into Spark's binary variant form; elements and
fields are then read without re-parsing text and without Python.

A station record is a JSON object whose ``station_id`` is a non-NULL integer,
that has a ``data`` key (JSON null allowed) and a ``last_updated`` key that is
JSON null or text ``YYYY-MM-DD HH:MM:SS`` with ``T`` or a space between date
and time. Other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text form of a record's last_updated: date, 'T' or space, time to the second.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A JSON string, a number, or what lies between them.
_TOKEN = r'"(?:[^"\\]|\\.)*+"|-?\d[\d.eE+-]*|[^"\d-]+'

# Variant type names of JSON integers.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reasons an element is not a valid record, in the order they are tested.
NOT_OBJECT = "not_object"
BAD_STATION_ID = "bad_station_id"
MISSING_DATA = "missing_data"
MISSING_LAST_UPDATED = "missing_last_updated"
BAD_LAST_UPDATED = "bad_last_updated"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects that repeat a key parse, the last value counting, as JSON readers commonly do.

    Spark reads this setting when a query runs, so it is made on the caller's session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def array_elements(body: Column) -> Column:
    """The elements of a JSON array text as ``array<variant>``; NULL if not an array."""
    return F.try_variant_get(F.try_parse_json(body), "$", "array<variant>")


def parse_element(body: Column) -> Column:
    """A single JSON value text as variant; NULL if unparseable."""
    return F.try_parse_json(body)


# The fields a station record is judged by, read in one conversion per element.
# An absent key reads as SQL NULL, a JSON null as a variant null.
RECORD_FIELDS = "struct<station_id:variant,data:variant,last_updated:variant>"


def integer_value(value: Column) -> Column:
    """A variant holding a JSON integer as bigint, else NULL."""
    return F.when(
        F.schema_of_variant(value).isin(*_INTEGER_TYPES),
        F.try_variant_get(value, "$", "bigint"),
    )


def integer_station_id(element: Column) -> Column:
    """``station_id`` of an object element when it is a JSON integer, else NULL."""
    return integer_value(F.try_variant_get(element, "$.station_id", "variant"))


def record_fields(element: Column) -> Column:
    """The record fields of an element as a struct of variants; NULL if not an object.

    Select it as its own column and pass that column to ``record_from_fields``:
    the conversion then runs once per element.
    """
    return F.try_variant_get(element, "$", RECORD_FIELDS)


def record_from_fields(fields: Column) -> Column:
    """Validation of one element, given its ``record_fields``.

    Returns ``struct<reason, station_id, data, last_updated>``: ``reason`` is
    NULL for a valid record, else the first failed rule. ``data`` is the JSON
    text of the data value (NULL for JSON null).
    """
    station_id = integer_value(fields["station_id"])
    data = fields["data"]
    updated = fields["last_updated"]
    updated_text = F.when(
        F.schema_of_variant(updated) == "STRING", F.try_variant_get(updated, "$", "string")
    )
    updated_ts = F.when(
        updated_text.rlike(TIMESTAMP_TEXT), updated_text.try_cast("timestamp_ntz")
    )
    updated_null = F.is_variant_null(updated)
    reason = (
        F.when(fields.isNull(), F.lit(NOT_OBJECT))
        .when(station_id.isNull(), F.lit(BAD_STATION_ID))
        .when(data.isNull(), F.lit(MISSING_DATA))
        .when(updated.isNull(), F.lit(MISSING_LAST_UPDATED))
        .when(~updated_null & updated_ts.isNull(), F.lit(BAD_LAST_UPDATED))
    )
    return F.struct(
        reason.alias("reason"),
        station_id.alias("station_id"),
        F.when(~F.is_variant_null(data), F.to_json(data)).alias("data"),
        F.when(~updated_null, updated_ts).alias("last_updated"),
    )


def canonical_json(text: Column) -> Column:
    """JSON text in a canonical form (sorted keys, one spelling per number) for comparison.

    Whole numbers of more than 15 digits keep theirs, since a double can't tell them
    apart. Text that isn't JSON stands for itself.
    """

    def spelled(token: Column) -> Column:
        return F.when(token.rlike(r"^-?\d") & ~token.rlike(r"^-?\d{16,}$"), (token.try_cast("double") + 0.0).cast("string")).otherwise(token)

    tokens = F.regexp_extract_all(F.to_json(F.try_parse_json(text)), F.lit(_TOKEN), F.lit(0))
    return F.coalesce(F.array_join(F.transform(tokens, spelled), ""), text)
