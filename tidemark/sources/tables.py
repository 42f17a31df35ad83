"""Declared schemas of the raw tables and a reader that applies them.

Tables live as Parquet below a root folder, one ``<name>.parquet`` path
(file or folder) per table. Reading with the declared schema skips schema
inference and lets column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "objects": _schema(("object_id", _L), ("object_number", _L)),
    "status_codes": _schema(("status_code", _L), ("status_text", _S)),
    "status_history": _schema(
        ("status_id", _L), ("object_id", _L), ("status_code", _L),
        ("valid_from", _TS), ("valid_to", _TS),
    ),
    "plans": _schema(("plan_id", _L), ("object_id", _L), ("valid_from", _TS), ("valid_to", _TS)),
    "feed_responses": _schema(
        ("response_id", _L), ("run_day", _DATE), ("endpoint", _S), ("page", _I),
        ("fetched_at", _TS), ("http_status", _I), ("body", _S),
    ),
    "station_responses": _schema(
        ("response_id", _L), ("run_day", _DATE), ("requested_station_id", _L), ("attempt", _I),
        ("fetched_at", _TS), ("http_status", _I), ("body", _S),
    ),
    "station_state": _schema(("station_id", _L), ("data", _S), ("last_updated", _TS)),
    "obs_history": _schema(
        ("station_id", _L), ("obs_day", _DATE), ("temp_min_c", _D), ("temp_max_c", _D),
        ("precip_mm", _D), ("readings", _I), ("last_updated", _TS),
    ),
    "obs_staging": _schema(
        ("batch_id", _L), ("loaded_at", _TS), ("station_id", _L), ("obs_day", _DATE),
        ("temp_min_c", _D), ("temp_max_c", _D), ("precip_mm", _D), ("readings", _I),
        ("last_updated", _TS),
    ),
}

# Declared keys: (table, key columns). Primary keys and the unique business number.
DECLARED_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("objects", ("object_id",)),
    ("objects", ("object_number",)),
    ("status_codes", ("status_code",)),
    ("status_history", ("status_id",)),
    ("plans", ("plan_id",)),
    ("station_state", ("station_id",)),
    ("obs_history", ("station_id", "obs_day")),
]

# Required (NOT NULL) columns beyond the key, per table; row id is the first column.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "objects": ("object_number",),
    "status_codes": ("status_text",),
    "status_history": ("object_id", "status_code", "valid_from"),
    "plans": ("object_id", "valid_from"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
