"""Ranked search of a document collection by the terms of given items.

Of a document only the counts of the items' terms and its length matter, so documents
that agree in both are one class. Classes are found by a hash of the counts and verified
by the counts themselves, scored once, and expanded to their documents at the end.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.terms import word_counts
from tidemark.session import stored
from tidemark.sources.tables import table_path

K = 50
# Items are searched for in blocks with about this many bytes of text.
BLOCK_BYTES = 1 << 20
# Scores (items times classes) held at once by a task.
CELLS = 1 << 22
# The best of a large collection are found within slices first.
SLICES = 64

# Letters and digits of ASCII and everything beyond it, as UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _bags(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document its number of terms, and (term, count) of those in the vocabulary as packed 32-bit numbers."""
    for batch in batches:
        sizes, bags = [], []
        for text in batch["text"].cast(pa.binary()):
            counts = word_counts(TERM, text.as_py())
            known = sorted((vocabulary[t], counts[t]) for t in counts.keys() & vocabulary.keys())
            sizes.append(counts.total())
            bags.append(np.array(known, "<i4").tobytes())
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()), "bag": pa.array(bags, pa.binary())}
        )


def _postings(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every entry of the bags."""
    packed = bags.to_pylist()
    entries = np.frombuffer(b"".join(packed), "<i4").reshape(-1, 2)
    return np.repeat(np.arange(len(packed)), [len(b) // 8 for b in packed]), entries[:, 0], entries[:, 1]


def _document_frequencies(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    found = np.zeros(terms, np.int64)
    for batch in batches:
        found += np.bincount(_postings(batch["bag"])[1], minlength=terms)
    held = np.flatnonzero(found)
    yield pa.RecordBatch.from_pydict({"term": held, "df": found[held]})


def _score_classes(
    batches: Iterator[pa.RecordBatch], items: list[tuple[int, list[int]]], weights: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """The k best classes of each part of a batch for every item."""
    having: dict[int, list[int]] = {}
    for place, (_, terms) in enumerate(items):
        for term in terms:
            having.setdefault(term, []).append(place)
    step = max(1, CELLS // max(1, len(items)))
    for batch in batches:
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            rows, terms, counts = _postings(part["bag"])
            tf, m = counts.astype(np.int64), part["m"].to_numpy()[rows]
            gains = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            scores = np.zeros((len(items), len(part)), np.int64)
            order = np.argsort(terms, kind="stable")
            bounds = np.flatnonzero(np.diff(terms[order], prepend=-1))
            for own in np.split(order, bounds[1:]) if len(order) else []:
                scores[np.ix_(having[int(terms[own[0]])], rows[own])] += gains[own]
            first = part["first"].to_numpy()
            for (item, _), score in zip(items, scores, strict=True):
                places = np.flatnonzero(score)
                if len(places) > k:
                    least = np.partition(score[places], len(places) - k)[len(places) - k]
                    places = places[score[places] >= least]
                    places = places[np.lexsort((first[places], -score[places]))][:k]
                taken = part.take(pa.array(places))
                yield pa.RecordBatch.from_pydict(
                    {
                        "item_id": np.full(len(places), item, np.int64),
                        "score": score[places],
                        "first": taken["first"],
                        "members": taken["members"],
                    }
                )


def _best(rows: DataFrame, k: int, doc: str, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), doc)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, texts: dict[int, list[str]], k: int) -> DataFrame:
    found = {i: set().union(*(word_counts(TERM, t.encode()) for t in own)) for i, own in texts.items()}
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*found.values())))}
    items = [(i, sorted(vocabulary[t] for t in terms)) for i, terms in sorted(found.items())]

    bags = docs.mapInArrow(partial(_bags, vocabulary=vocabulary), "doc_id long, n long, bag binary")
    bags = stored(docs.sparkSession, bags.where("n > 0"), "bags")
    total = bags.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    frequencies = bags.select("bag").mapInArrow(
        partial(_document_frequencies, terms=len(vocabulary)), "term long, df long"
    )
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in frequencies.groupBy("term").agg(F.sum("df")).collect():
        weights[term] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * df + 1)))

    same = ["hash", "m", "bag"]
    classes = (
        bags.where("length(bag) > 0")
        .withColumn("hash", F.xxhash64("bag"))
        .withColumn("m", F.expr(f"50 + (50 * n * {total['docs']}L) div {total['terms']}L"))
        .withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("doc_id")))
        .where(F.col("place") <= k)  # no item can return more documents of one class
        .groupBy(*same)
        .agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
        .select("m", "bag", F.col("members")[0].alias("first"), "members")
    )
    scored = classes.mapInArrow(
        partial(_score_classes, items=items, weights=weights, k=k),
        "item_id long, score long, first long, members array<long>",
    )
    slices = scored.withColumn("slice", F.pmod(F.xxhash64("first"), F.lit(SLICES)))
    best = _best(_best(slices, k, "first", "item_id", "slice"), k, "first", "item_id")
    expanded = best.select("item_id", "score", F.explode("members").alias("doc_id"))
    return _best(expanded, k, "doc_id", "item_id").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The k best documents of every item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of ASCII
    letters and digits and of all characters beyond ASCII, over whole texts. Rarer
    terms weigh more; more occurrences in a short document score higher. Equal scores
    are ordered by doc_id, and documents without a term of the item aren't returned.

    Rows with a null id or text take no part. Documents that repeat a doc_id are ranked
    each on its own; items that repeat an item_id count as one with the terms of all.
    Empty tables give no rows. An item's text must fit into memory, as one document must.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0]
    blocks = -(-(size or 0) // BLOCK_BYTES) or 1
    found = []
    for block in range(blocks):
        texts: dict[int, list[str]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts.setdefault(item, []).append(text)
        found.append(_search_block(docs, texts, k))
    return reduce(DataFrame.union, found)


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(*(spark.read.parquet(table_path(root, name)) for name in ("documents", "benchmark")))
