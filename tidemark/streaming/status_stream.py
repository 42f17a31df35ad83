"""Current and previous status per object, kept up to date from a stream of status periods.

Each micro-batch is rolled up per object (latest open and latest closed
decoded status, as comparable structs) and merged into the state table by
taking the maximum. The maximum is idempotent and order-free, so a replayed
batch cannot change the result, and the final table equals the rollup of
the whole history. The state is stored in buckets of objects; a batch rewrites
only those in which a status changes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.status import status_rollup_structs
from tidemark.session import stored, work_dir
from tidemark.sources.part_versions import PartVersions
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming.incremental import drain, landing_stream

BUCKETS = 16


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("object_id").agg(F.max("current").alias("current"), F.max("previous").alias("previous"))


def status_state(spark: SparkSession, codes: DataFrame, state_root: str, buckets: int = BUCKETS) -> PartVersions:
    """The state table: a rollup per object, in parts by a hash of the object."""
    no_rows = spark.createDataFrame([], SCHEMAS["status_history"])
    bucket = F.pmod(F.xxhash64("object_id"), F.lit(buckets))
    return PartVersions(spark, state_root, _merged(status_rollup_structs(no_rows, codes)).schema, bucket)


def apply_status_batch(batch: DataFrame, codes: DataFrame, state: PartVersions) -> None:
    """Merge a micro-batch into the state; only buckets in which an object's status changes are written."""
    spark = state.spark
    new = stored(spark, _merged(status_rollup_structs(batch, codes)).withColumn("bucket", state.part), "status_batch")
    touched = [bucket for (bucket,) in new.select("bucket").distinct().collect()]
    old = state.read(parts=touched)
    before = old.select("object_id", *(F.col(c).alias(f"old_{c}") for c in ("current", "previous")))
    joined = new.join(before, "object_id", "left")
    changes = [F.col(c) > F.col(f"old_{c}") for c in ("current", "previous")]
    changes += [F.col(c).isNotNull() & F.col(f"old_{c}").isNull() for c in ("current", "previous")]
    changed = [bucket for (bucket,) in joined.where(reduce(or_, changes)).select("bucket").distinct().collect()]
    if changed:
        rows = _merged(new.drop("bucket").unionByName(old))
        state.publish(rows.where(state.part.isin(changed)), replaced=changed)


def current_status_stream(
    spark: SparkSession,
    root: str,
    objects: DataFrame,
    codes: DataFrame,
    state_root: str,
    checkpoint: str,
) -> DataFrame:
    """Drain the ``status_history`` landing stream below ``root``; return the status per object."""
    state = status_state(spark, codes, state_root)
    drain(landing_stream(spark, root, "status_history"), lambda batch, _: apply_status_batch(batch, codes, state), checkpoint)
    return current_statuses(objects, state)


def current_statuses(objects: DataFrame, state: PartVersions) -> DataFrame:
    """Every object with the texts of its current and previous status, from the state table."""
    rollup = state.read().select(
        "object_id",
        F.col("current.status_text").alias("current_status"),
        F.col("previous.status_text").alias("previous_status"),
    )
    return objects.join(rollup, "object_id", "left").select("object_number", "current_status", "previous_status")


def current_status_stream_from_tables(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    base = work or work_dir(spark, "status_stream")
    return current_status_stream(
        spark,
        root,
        read_table(spark, root, "objects"),
        read_table(spark, root, "status_codes"),
        f"{base}/state",
        f"{base}/checkpoint",
    )
