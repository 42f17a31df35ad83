"""Packing token pieces into sequences of a fixed length.

Hierarchical best fit: every partition packs its own pieces, longest first, each
into the fullest sequence that still has room. Full sequences are done. All others
give their pieces back, and these are packed in the same way over all partitions.
For that, only the number of pieces of each length is needed in one place; the
pieces then find their sequences by their rank among those of their length.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.byte_bpe import PATTERN, BytePairEncoder, read_rank_file
from tidemark.llm.chunk_cache import ChunkCache
from tidemark.session import stored, work_dir
from tidemark.sources.tables import table_path

CAPACITY = 1024
END_ID = 2
RANK_FILE = "byte_bpe_50k.tiktoken"
# Texts tokenised together.
ROWS = 1_000


@lru_cache(maxsize=2)
def token_cache(rank_file: bytes) -> ChunkCache:
    """Token ids by chunk of text, for each vocabulary and Python worker."""
    ranks = BytePairEncoder.read_ranks(rank_file)
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return ChunkCache(lambda chunks: [array("I", encoding.encode_ordinary(c)).tobytes() for c in chunks])


def token_pieces(docs: DataFrame, rank_file: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``.

    A document's ids end with ``end_id``; a null or empty text has that id alone.
    Longer documents are cut so that all pieces but the first are full. Returns
    doc_id, piece (from 0), start (the document's ids before it), length, and
    ``ids``, packed as little-endian 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)  # a fixed vocabulary, under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = token_cache(shared.value)
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, len(b), ROWS)):
            ids, counts = cache.encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = counts[row] - (pieces[row] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            places = pa.array(np.append(0, np.cumsum(stop - start) * 4).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(row), [None, places.buffers()[1], pa.py_buffer(ids)])
            columns = [batch.column("doc_id").take(pa.array(row)), piece.astype(np.int32), start, stop - start, packed]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=schema.names)

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence and offset of every piece, and each sequence's free room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a sequence has room r
    for i, n in zip((order := np.argsort(-lengths, kind="stable")).tolist(), lengths[order].tolist(), strict=True):
        fitting = open_rooms >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            s = by_room[r].pop()
            if not by_room[r]:
                open_rooms ^= 1 << r
        else:
            s, r = len(room), capacity
            room.append(capacity)
        sequence[i], offset[i] = s, capacity - r
        room[s] = r - n
        if room[s]:
            by_room[room[s]].append(s)
            open_rooms |= 1 << room[s]
    return sequence, offset, room


def best_fit_counts(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit for any number of pieces, given how many there are of each length.

    Pieces are numbered from the longest to the shortest. A row (first, sequence,
    each, offset) says that from piece ``first`` on, ``each`` pieces at a time go to
    one sequence, from ``offset`` on, and the next ones to the sequence after it.
    """
    plan: list[tuple[int, int, int, int]] = []
    by_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # first sequence and number of alike ones
    open_rooms = piece = sequences = 0

    def keep(room: int, first: int, n: int) -> None:
        nonlocal open_rooms
        if room and n:
            by_room[room].append((first, n))
            open_rooms |= 1 << room

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fitting = open_rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, n = by_room[room].pop()
                if not by_room[room]:
                    open_rooms ^= 1 << room
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = room // length
            plan.append((piece, first, each, capacity - room))
            whole = min(n, left // each)
            keep(room - each * length, first, whole)
            placed = whole * each
            if whole < n:
                rest = left - placed
                keep(room - rest * length, first + whole, 1)
                keep(room, first + whole + 1, n - whole - 1)
                placed = left
            piece += placed
            left -= placed
    return np.array(plan, np.int64).reshape(-1, 4)


def _pack_partition(capacity: int):
    """Packs a partition; pieces of sequences with room left get no sequence, but a rank among those of their length."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        sequence, offset, room = best_fit(rows["length"].to_numpy(), capacity)
        first = np.zeros(len(room), np.int64)
        first[sequence[::-1]] = rows["packed_row"].to_numpy()[::-1]
        waiting = np.array(room)[sequence] > 0
        rows["sequence_id"] = pd.array(2 * first[sequence], "Int64")
        rows.loc[waiting, "sequence_id"] = None
        rows["offset"] = offset
        rows["packed_part"] = rows["packed_row"].iloc[0]
        rows["packed_rank"] = rows.groupby(["length", waiting]).cumcount()
        yield rows

    return run


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` from 1 to ``capacity``.

    Pieces lie in a sequence without gaps from offset 0. Columns of these names
    that were there before are replaced. Without pieces there are no sequences.
    Sequences of one partition have even ids, those over several have odd ones.
    """
    path = work_dir(spark, "packing")
    own = pieces.drop("sequence_id", "offset", "packed_row", "packed_part", "packed_rank")
    own.withColumn("packed_row", F.monotonically_increasing_id()).write.parquet(f"{path}/pieces")
    numbered = spark.read.parquet(f"{path}/pieces")
    placed = T.StructType(
        [*numbered.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    schema = T.StructType(
        [*placed, T.StructField("packed_part", T.LongType()), T.StructField("packed_rank", T.LongType())]
    )
    numbered.mapInPandas(_pack_partition(capacity), schema).write.parquet(f"{path}/partitions")
    packed = spark.read.schema(schema).parquet(f"{path}/partitions")
    waiting = packed.where("sequence_id is null")

    by_part = stored(spark, waiting.groupBy("packed_part", "length").agg(F.count("*").alias("n")), "packing")
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    longer = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        longer[:length] += n
    shared = spark.sparkContext.broadcast((best_fit_counts(counts, capacity), longer))  # grows with capacity only

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan, longer = shared.value
        for rows in frames:
            length = rows["length"].to_numpy()
            piece = longer[length] + rows["before"].to_numpy() + rows["packed_rank"].to_numpy()
            first, sequence, each, offset = plan[np.searchsorted(plan[:, 0], piece, "right") - 1].T
            rows["sequence_id"] = 2 * (sequence + (piece - first) // each) + 1
            rows["offset"] = offset + (piece - first) % each * length
            yield rows[placed.names]

    earlier = Window.partitionBy("length").orderBy("packed_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("packed_part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    crossing = waiting.join(starts, ["packed_part", "length"]).mapInPandas(place, placed)
    return packed.where("sequence_id is not null").select(placed.names).unionByName(crossing).drop("packed_row")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document, with the checksum of its ids."""
    pieces = token_pieces(docs, read_rank_file(tokenizer_dir, RANK_FILE))
    return pack(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root`` in as few training sequences as best fit finds."""
    return pack_documents(spark, spark.read.parquet(table_path(root, "documents")))


def pack_kept(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The last step of a corpus: the given documents as training sequences."""
    return pack_documents(spark, docs)
