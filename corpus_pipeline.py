"""From raw documents to training sequences.

Quality rules drop bad documents, repeated lines go, one document of every group of
near copies stays, secrets are redacted, and what is left is packed into sequences.
Each stage works on all that the one before has kept, stored as a table in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.components import stored
from tidemark.llm.jaccard_join import keep_one_of_each
from tidemark.llm.line_dedup import keep_first_lines
from tidemark.llm.packing import pack_kept
from tidemark.llm.quality_rules import keep_good
from tidemark.llm.secret_scan import redact_secrets
from tidemark.sources.tables import table_path

STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", keep_first_lines),
    ("ngram_jaccard_join", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the packed pieces."""
    rows = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        rows = stored(spark, stage(spark, rows, sf_dir), name)
    return rows
