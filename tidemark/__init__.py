"""tidemark: status-history analytics and gap-filling station ingestion on Spark.

The package is a set of DataFrame-to-DataFrame functions plus thin jobs that
read the raw tables from a folder of Parquet files. Sub-packages:

- ``sources``: declared table schemas, readers, feed-page parsing, the
  per-station endpoint (recorded answers or a live fetcher) and versioned
  table publishing.
- ``functions``: column expressions (validity predicates, JSON record checks,
  display formatting, bounded broadcast).
- ``operators``: reusable relational building blocks (latest row per key,
  upsert, composite-key merge, nesting children, interval overlap).
- ``plans``: the reports and pipelines built from them.
- ``streaming``: incremental versions of the pipelines on Structured Streaming.
"""

__all__ = ["session"]
