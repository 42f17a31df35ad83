"""Helpers shared by the streaming jobs: landing sources, drain runs and logs of landed rows."""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import versioned
from tidemark.sources.tables import SCHEMAS, table_path


def landing_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = 1_000) -> DataFrame:
    """A file stream over table ``name`` below ``root`` (a single file or a folder of files)."""
    path = table_path(root, name)
    fs, hpath = versioned._fs(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def drain(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def on_days(column: str, days: list[_dt.date | None]) -> Column:
    """Whether the column holds one of the days; None stands for NULL."""
    known = F.col(column).isin([day for day in days if day is not None])
    return known | F.col(column).isNull() if None in days else known


class LandedLog:
    """All rows of a table that have landed so far, stored by day and by the run that took them.

    A job asks which days have got rows since the run it last dealt with, and works on
    these days only. A restart may append rows again, so readers treat equal rows as one.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, day: str):
        self.spark, self.name, self.path, self.day = spark, name, path, day

    def take(self, root: str, checkpoint: str) -> None:
        """Append what has newly landed in the table below ``root``."""
        run = f"{time.time_ns() // 1_000_000:013d}-{uuid.uuid4().hex[:8]}"

        def append(batch: DataFrame, _: int) -> None:
            parts = {"landed_day": F.col(self.day), "run": F.lit(run)}
            batch.withColumns(parts).write.mode("append").partitionBy(*parts).parquet(self.path)

        append(self.spark.createDataFrame([], SCHEMAS[self.name]), 0)
        drain(landing_stream(self.spark, root, self.name), append, checkpoint)

    def _all(self) -> DataFrame:
        schema = T.StructType(list(SCHEMAS[self.name])).add("landed_day", "date").add("run", "string")
        return self.spark.read.schema(schema).parquet(self.path)

    def days_since(self, run: str) -> tuple[list[_dt.date | None], str]:
        """The days with rows of runs later than ``run`` (all if empty), and the latest run."""
        found = self._all().where(F.col("run") > run).groupBy("landed_day").agg(F.max("run").alias("run")).collect()
        return [r.landed_day for r in found], max([run, *(r.run for r in found)])

    def rows(self, days: list[_dt.date | None]) -> DataFrame:
        """All landed rows of the given days; only their folders are read."""
        return self._all().where(on_days("landed_day", days)).select(*SCHEMAS[self.name].fieldNames())
