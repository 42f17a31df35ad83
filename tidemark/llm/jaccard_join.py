"""Near-duplicate documents by the Jaccard similarity of their word shingles: a grouped prefix join.

Two documents are linked if their sets of shingles are similar enough. Ordered by
how many documents have a shingle, rarest first, similar sets share one of their
first few (the prefix). Shingles of a single document can't be shared, so a
document takes part only if its prefix reaches beyond them, and only shingles of
two documents or more are kept to compare sets.

Documents with the same size and prefix form a group. Groups that share a shingle
of their prefix are candidates, are filtered by size, and their members' sets are
compared. A shingle with many groups doesn't yield all their pairs: its first few
groups meet all others, and later rounds pair only groups that aren't connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, stored
from tidemark.llm.hashing import mix, ranges
from tidemark.llm.parcels import Arrays, Parcels, part_count
from tidemark.llm.shingles import shingle_sets
from tidemark.session import keep_row_numbers
from tidemark.sources.tables import table_path

WORDS = 5
PERCENT = 80
# A shingle in more than one of so many documents is common: it comes last in every order.
COMMON_SHARE = 1_000
# Texts looked at together; their number must fit two bytes.
ROWS = 2_000
TOKEN_BITS = np.uint64(40)
COMMON = 255

RECORDS = Parcels(
    # a shingle seen in a text, on its way to the part that counts it
    seen_row="<i8", low="<u4", high="u1",
    # a shingle of several texts, back on its way to the text's part, with its place in the order
    row="<i8", token="<i8", rank="u1",
    # a text itself
    text_row="<i8", doc_id="<i8", known="u1", size="<i8", signature="<i8",
)
# Of a set's shared shingles, ``parity`` holds for each of 256 buckets whether their number is odd.
PARITY_WORDS = 4
SETS = (
    "row_id long, doc_id long, size long, signature long, prefix array<long>, tokens array<long>, parity array<long>"
)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            yield batch.slice(k, ROWS)


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles of more than one in ``COMMON_SHARE`` documents, ascending.

    All documents count. There can be no more of them than ``COMMON_SHARE`` times the
    mean number of shingles of a document, however many documents there are. One that
    is twice as frequent is sure to be found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _ = shingle_sets(batch.column("text"), words)
            hashes = np.sort(hashes)
            starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
            counts = np.diff(np.append(starts, len(hashes)))
            often = counts > max(1, len(batch) / COMMON_SHARE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[starts[often]].view(np.int64)), pa.array(counts[often])], names=["hash", "n"]
            )

    counted = docs.select("text").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    least = docs.count() / COMMON_SHARE
    found = counted.where(F.col("n") > max(least, 100)).select("hash").toPandas()["hash"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _part_of(rows: np.ndarray, parts: int) -> np.ndarray:
    return (mix(rows.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _sum_by(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def shared_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row for each document: its number of shingles and a hash of their set.

    Documents that may be similar to another one also have ``tokens``, the shingles
    that other documents have too, and ``prefix``, the part of them that a similar
    document must touch.
    """
    parts = part_count(docs)
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in _slices(batches):
            hashes, sizes = shingle_sets(batch.column("text"), words)
            rows = np.arange(first, first + len(batch))
            first += len(batch)
            ids = batch.column("doc_id")
            text = {"text_row": rows, "doc_id": ids.fill_null(0).to_numpy(), "known": ids.is_valid().to_numpy(False)}
            text |= {"size": sizes, "signature": _sum_by(mix(hashes), sizes).view(np.int64)}
            yield RECORDS.pack(_part_of(rows, parts), text)
            owner = np.repeat(rows, sizes)
            often = np.zeros(len(hashes), bool)
            if len(common.value):
                at = np.minimum(np.searchsorted(common.value, hashes), len(common.value) - 1)
                often = common.value[at] == hashes
            token = hashes[often].view(np.int64)
            held = {"row": owner[often], "token": token, "rank": np.full(len(token), COMMON)}
            yield RECORDS.pack(_part_of(owner[often], parts), held)
            hashes, owner = hashes[~often], owner[~often]
            seen = {"seen_row": owner, "low": hashes & np.uint64(2**32 - 1), "high": hashes >> np.uint64(32)}
            seen["high"] &= np.uint64(255)
            yield RECORDS.pack(((hashes >> TOKEN_BITS) % np.uint64(parts)).astype(np.int64), seen)

    def count(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        records = RECORDS.unpack(rows)
        token = records["low"].astype(np.int64) | records["high"].astype(np.int64) << 32
        order = np.argsort(token, kind="stable")
        token, owner = token[order], records["seen_row"][order]
        starts = np.flatnonzero(np.append(True, token[1:] != token[:-1])[: len(token)])
        counts = np.diff(np.append(starts, len(token)))
        counts = np.repeat(counts, counts)
        shared = counts > 1
        rank = np.minimum(8 * np.log2(counts[shared]), COMMON - 1)
        token = token[shared] | part << int(TOKEN_BITS)
        back = {"row": owner[shared], "token": token, "rank": rank}
        passing = rows.filter(pc.or_(rows["text_row"].is_valid(), rows["row"].is_valid()))
        return pa.concat_tables([passing, pa.Table.from_batches([RECORDS.pack(_part_of(owner[shared], parts), back)])])

    def gather(rows: pa.Table) -> pa.Table:
        r = RECORDS.unpack(rows)
        by_row = np.argsort(r["text_row"])
        text_row, size = r["text_row"][by_row], r["size"][by_row]
        order = np.lexsort((r["token"], r["rank"], r["row"]))
        row, token = r["row"][order], r["token"][order]
        starts = np.searchsorted(row, text_row)
        shared = np.searchsorted(row, text_row, "right") - starts
        prefix = size - -(-percent * size // 100) + 1 - (size - shared)
        prefix = np.where((size > 0) & (prefix > 0), np.minimum(prefix, shared), 0)
        whole = np.where(prefix > 0, shared, 0)

        def lists(lengths: np.ndarray) -> pa.Array:
            ends = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
            return pa.ListArray.from_arrays(ends, pa.array(token[ranges(starts, lengths)]))

        ids = pa.array(r["doc_id"][by_row], mask=r["known"][by_row] == 0)
        taken = ranges(starts, whole)
        spread = mix(token[taken].view(np.uint64))
        parity = np.zeros(len(text_row) * PARITY_WORDS, np.uint64)
        word = np.repeat(np.arange(len(text_row)), whole) * PARITY_WORDS + (spread >> np.uint64(6)) % np.uint64(PARITY_WORDS)
        np.bitwise_xor.at(parity, word.astype(np.int64), np.uint64(1) << (spread & np.uint64(63)))
        words_at = pa.array(np.arange(0, len(parity) + 1, PARITY_WORDS, dtype=np.int32))
        parities = pa.ListArray.from_arrays(words_at, pa.array(parity.view(np.int64)))
        columns = [text_row, ids, size, r["signature"][by_row], lists(prefix), lists(whole), parities]
        names = ["row_id", "doc_id", "size", "signature", "prefix", "tokens", "parity"]
        return pa.Table.from_arrays([pa.array(c) for c in columns], names=names)

    seen = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, RECORDS.schema)
    counted = seen.groupBy("part").applyInArrow(count, RECORDS.schema)
    return counted.groupBy("part").applyInArrow(gather, SETS)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; sizes are compared before the sets travel."""
    left = sets.select(F.col("row_id").alias("a"), F.col("size").alias("size_a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("row_id").alias("b"), F.col("size").alias("size_b"), F.col("tokens").alias("tokens_b"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .where(100 * both >= percent * (F.col("size_a") + F.col("size_b") - both))
        .select("a", "b")
    )


def _may_be_similar(percent: int) -> Column:
    """False only if the two sets surely differ in too many shingles.

    Each bucket of different parity stands for a shingle that only one of them has, and
    so does each shingle of a single document.
    """
    odd = sum((F.bit_count(F.get("parity_a", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(PARITY_WORDS)), F.lit(0))
    differing = odd + F.col("own_a") + F.col("own_b")
    return (100 + percent) * differing <= (100 - percent) * (F.col("size_a") + F.col("size_b"))


def near_duplicates(
    spark: SparkSession, docs: DataFrame, words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Class of every document: row_id, doc_id, n_shingles, component_id, component (its smallest row_id).

    Documents are linked if 100 * |A and B| >= ``percent`` * |A or B| for their sets of
    distinct ``words``-word shingles; component_id is the smallest doc_id that links
    reach. A text without words is linked with nothing. Every row is a document of its
    own, also where a doc_id repeats or is null. ``row_id`` numbers the rows of ``docs``
    as monotonically_increasing_id does; ``docs`` is to be a stored table.
    """
    keep_row_numbers(spark)
    sets = stored(spark, shared_shingles(docs, words, percent), "shingles")
    able = sets.where(F.size("prefix") > 0)
    # Documents with one and the same set are one from here on.
    same = able.groupBy("size", "signature").agg(F.min("row_id").alias("a"))
    copies = able.join(same, ["size", "signature"]).where("row_id <> a").select("a", F.col("row_id").alias("b"))
    distinct = stored(spark, able.join(same.select(F.col("a").alias("row_id")), "row_id"), "shingles")
    grouped = distinct.groupBy("size", "prefix").agg(F.min("row_id").alias("group"))
    members = stored(
        spark,
        distinct.join(grouped, ["size", "prefix"]).select(
            "group", "row_id", "size", (F.col("size") - F.size("tokens")).alias("own"), "parity"
        ),
        "shingles",
    )
    postings = stored(
        spark, grouped.select("group", "size", F.explode("prefix").alias("token")), "shingles"
    )
    leaders = postings.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")

    # First, each shingle's first and last group meet the members of all its groups.
    met = (
        postings.join(leaders, "token")
        .select("group", F.explode(F.array("low", "high")).alias("a"))
        .union(grouped.select("group", F.col("group").alias("a")))
        .distinct()
        .join(members, "group")
        .select("a", F.col("row_id").alias("b"))
        .where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    links = stored(spark, _similar(met, distinct, percent), "links")
    found = connected_components(spark, links)

    # Then whatever of a shingle's groups isn't connected with its first group meets the others.
    placed = stored(
        spark,
        members.join(found.withColumnRenamed("node", "row_id"), "row_id", "left")
        .withColumn("component", F.coalesce("component", "row_id"))
        .join(grouped.select("group", F.explode("prefix").alias("token")), "group"),
        "shingles",
    )
    main = placed.groupBy("token").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main < last")
    open_ = placed.join(main, "token")

    def side(name: str) -> list[Column]:
        return [F.col("row_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("size", "own", "parity", "component"))]

    apart = open_.where("component <> main").select("token", *side("a"))
    rest = (
        apart.join(open_.select("token", *side("b")), "token")
        .where((F.col("component_a") != F.col("component_b")) & _may_be_similar(percent))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(met, ["a", "b"], "left_anti")
    )
    links = links.union(_similar(rest, distinct, percent)).union(copies)
    classes = connected_components(spark, links)
    named = sets.select("row_id", "doc_id", F.col("size").alias("n_shingles")).join(
        classes.withColumnRenamed("node", "row_id"), "row_id", "left"
    ).withColumn("component", F.coalesce("component", "row_id"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component").select("row_id", "doc_id", "n_shingles", "component_id", "component")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return near_duplicates(spark, docs, words=3, percent=90).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without near copies: of every class, the row with the smallest doc_id stays."""
    classes = stored(spark, near_duplicates(spark, docs), "classes")
    best = classes.groupBy("component").agg(F.min_by("row_id", F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("row_id"))
    # Stored, so that the join below knows how few rows these are, and needn't shuffle the texts.
    dropped = stored(spark, classes.join(best, "row_id", "left_anti").select(F.col("row_id").alias("dropped_row")), "dropped")
    rows = docs.select(F.struct("*").alias("kept"), F.monotonically_increasing_id().alias("row"))
    return rows.join(dropped, F.col("row") == F.col("dropped_row"), "left_anti").select("kept.*")
