"""Exact top-k search by inner product over sparse integer vectors.

Queries meet the vectors in blocks of bounded size. Within a pair of blocks the
search goes term by term: the postings of a term (the vectors that have it, with
their weights) are scattered, times the queries' weights, into a dense array of
scores. Each block keeps its k best per query, and the blocks' lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import table_path

K = 20
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024
# Vectors and queries whose scores are held at once; the array stays in the processor's cache.
TILE = (128, 512)

MATCHES = "query_id long, vec_id long, score long"


def scaled_components(embedding: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if any component is null or not finite."""
    parts = F.transform(embedding, lambda x: x.cast("double"))
    odd = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(parts, lambda x: F.floor(x * scale)))


def _dense(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of weights, filled up with zeros to one width."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    rows = np.repeat(np.arange(len(lists)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return out


def term_at_a_time(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores of all vectors (rows) for all queries (columns)."""
    terms = vectors.shape[1]
    bound = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * terms
    kind = np.int32 if bound < 2**31 else np.int64
    by_term = np.ascontiguousarray(queries.T, kind)
    scores = np.zeros((len(vectors), len(queries)), kind)
    for top in range(0, len(vectors), TILE[0]):
        tile = vectors[top : top + TILE[0]].astype(kind)
        postings = [(t, rows, tile[rows, t, None]) for t in range(terms) if len(rows := np.flatnonzero(tile[:, t]))]
        for left in range(0, len(queries), TILE[1]):
            part = np.zeros((len(tile), len(queries[left : left + TILE[1]])), kind)
            for term, rows, weights in postings:
                products = weights * by_term[term, left : left + TILE[1]]
                if len(rows) == len(tile):
                    part += products
                else:
                    part[rows] += products
            scores[top : top + TILE[0], left : left + TILE[1]] = part
    return scores


def best_of_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best vectors of the block for each query, ties to the smaller id, never the query itself."""
    vectors = vectors.sort_by("vec_id")
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    width = max([0, *(int(np.max(t["weights"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), initial=0)) for t in (vectors, queries))])
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(ids) and len(query_ids):
        scores = term_at_a_time(_dense(vectors["weights"], width), _dense(queries["weights"], width))
        for column, query in enumerate(query_ids):
            own = np.ascontiguousarray(scores[:, column]).astype(np.int64)
            places = np.arange(len(own))
            if len(own) > k + 1:
                least = np.partition(own, len(own) - k - 1)[len(own) - k - 1]
                above = np.flatnonzero(own > least)
                places = np.concatenate([above, np.flatnonzero(own == least)[: k + 1 - len(above)]])
            places = places[ids[places] != query]
            places = places[np.lexsort((ids[places], -own[places]))][:k]
            found.append((np.full(len(places), query), ids[places], own[places]))
    columns = [np.concatenate([f[i] for f in found]) if found else np.array([], np.int64) for i in range(3)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The k best other vectors of every query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and ``weights`` (array<long>, one integer per term). Rows
    where either is null take no part. Of rows that repeat a vec_id, the one with the
    smallest weights counts. A table without queries or vectors gives no rows.
    """
    known = vectors.where("vec_id is not null and weights is not null").groupBy("vec_id").agg(
        F.min("weights").alias("weights")
    )
    counts = known.agg(F.count("*").alias("vectors"), F.count(F.when(is_query, 1)).alias("queries")).first()
    vector_blocks = -(-counts["vectors"] // BLOCK_VECTORS) or 1
    query_blocks = -(-counts["queries"] // BLOCK_QUERIES) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = known.withColumn("vector_block", block(vector_blocks)).withColumn("query_block", every(query_blocks))
    right = (
        known.where(is_query)
        .withColumn("query_block", block(query_blocks))
        .withColumn("vector_block", every(vector_blocks))
    )
    keys = ["vector_block", "query_block"]
    found = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(lambda a, b: best_of_block(a, b, k), MATCHES)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product of scaled components."""
    table = spark.read.parquet(table_path(root, "embeddings"))
    vectors = table.select(F.col("vec_id").cast("long"), scaled_components(F.col("embedding")).alias("weights"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
