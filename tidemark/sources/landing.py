"""Landed HTTP payload files as feed rows.

A landing folder holds one file per answer of a paged endpoint, written as
``<run_day>/<endpoint>/<page>-<attempt>.json`` (status in the file name is not
needed: an answer that could not be read lands as an error file with the
``.err`` suffix and its status as content). Reading them yields rows in the
shape of the feed table, so the same parsing applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import SCHEMAS

_NAME = r"^.*/([0-9]{4}-[0-9]{2}-[0-9]{2})/([A-Za-z_]+)/([0-9]+)-([0-9]+)\.(json|err)$"


def read_landed_payloads(spark: SparkSession, landing: str) -> DataFrame:
    """All landed answers below ``landing`` in the feed-table shape.

    ``response_id`` is a 64-bit hash of the file path; ``fetched_at`` is the
    file's modification time; ``http_status`` is 200 for ``.json`` files and
    the number written in an ``.err`` file otherwise (body NULL).
    """
    files = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(landing)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("mtime"),
        )
    )
    is_json = F.regexp_extract("path", _NAME, 5) == "json"
    rows = files.select(
        F.xxhash64("path").alias("response_id"),
        F.regexp_extract("path", _NAME, 1).cast("date").alias("run_day"),
        F.regexp_extract("path", _NAME, 2).alias("endpoint"),
        F.regexp_extract("path", _NAME, 3).cast("int").alias("page"),
        F.col("mtime").cast("timestamp_ntz").alias("fetched_at"),
        F.when(is_json, F.lit(200)).otherwise(F.trim("value").try_cast("int")).alias("http_status"),
        F.when(is_json, F.col("value")).alias("body"),
    )
    return rows.where(F.col("run_day").isNotNull()).select(*SCHEMAS["feed_responses"].fieldNames())
