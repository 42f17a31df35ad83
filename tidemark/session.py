"""Session settings and shared working folders.

Jobs never pick a machine-local scratch folder on a cluster: anything written
between stages goes below the shared folder that the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution (runtime broadcast
# conversion, partition coalescing, skew-join splitting), UTC session time,
# and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing page bodies is CPU-heavy per byte: keep small post-shuffle
    # stages spread over the cores instead of coalescing them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def create_session(
    master: str | None = None,
    app_name: str = "tidemark",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder;
    on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark)}/tidemark/{purpose}/{uuid.uuid4().hex}"


def stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written to the shared folder and read back, so that no later loss repeats their work."""
    path = work_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keep_row_numbers(spark: SparkSession) -> None:
    """Make monotonically_increasing_id number a stored table alike in all jobs of this session.

    Files are split by the cores that are registered when a job starts, unless the session
    sets the least number of partitions; executors may come and go between two jobs.
    """
    name = "spark.sql.files.minPartitionNum"
    if not spark.conf.get(name, None):
        spark.conf.set(name, str(spark.sparkContext.defaultParallelism))
