"""Byte-level BPE encoding and decoding with a segment tree.

A piece of text starts as its bytes. The leaves of a segment tree are the byte
positions; a leaf holds the rank of the pair that starts there, and the root
gives the leftmost pair of the lowest rank. A merge changes three leaves: the
pair's own, the one it absorbs and its live left neighbour. Many pieces of like
length go through the merges together, one row of an array each.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.chunk_cache import ChunkCache
from tidemark.llm.hashing import groups_by_size, ranges, text_buffer
from tidemark.sources.tables import table_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Leaves of the trees that are worked on together; their arrays stay in the processor's cache.
MAX_LEAVES = 1 << 16
MAX_PIECES = 300_000
BATCH_BYTES = 1 << 21


class BytePairEncoder:
    """Encoder and decoder for one vocabulary, given as the lines of a rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = self.read_ranks(rank_file)
        self.size = max(self.ranks.values()) + 1
        self.bytes_to_id = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            self.ranks[token[:i]] * self.size + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], -1)
        both = self.bytes_to_id[:, None] * self.size + self.bytes_to_id
        places = np.searchsorted(self.pair_keys, both)
        self.byte_pairs = np.where(self.pair_keys[places] == both, self.pair_ranks[places], self.size).ravel()
        self.split = regex.compile(PATTERN)
        self.pieces: dict[str, bytes] = {}
        self.chunks = ChunkCache(self._encode_chunks)
        lengths = np.zeros(self.size + 1, np.int64)
        for token, rank in self.ranks.items():
            lengths[rank + 1] = len(token)
        self.starts = np.cumsum(lengths)
        by_rank = sorted(self.ranks, key=self.ranks.get)
        self.vocabulary = np.frombuffer(b"".join(by_rank), np.uint8)

    @staticmethod
    def read_ranks(rank_file: bytes) -> dict[bytes, int]:
        entries = (line.split() for line in rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        return self.chunks.encode(texts)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and how many each id gives."""
        starts = self.starts[ids]
        lengths = self.starts[ids + 1] - starts
        return self.vocabulary[ranges(starts, lengths)], lengths

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        split = [self._pieces_of(chunk) for chunk in chunks]
        known = self.pieces
        if len(known) > MAX_PIECES:
            known.clear()
        unseen = list(set().union(*split).difference(known))
        known.update(zip(unseen, self._encode_pieces([u.encode() for u in unseen]), strict=True))
        return [b"".join([known[piece] for piece in pieces]) for pieces in split]

    def _pieces_of(self, chunk: str) -> list[str]:
        """The matches of the split pattern; a word, alone or before one mark, needs no search."""
        word, mark = chunk[:-1], chunk[-1:]
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            if mark.isalpha():
                return [chunk]
            if mark in ".,;:!?":
                return [word, mark]
        return self.split.findall(chunk)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """A piece that is itself a token keeps its own id; the others are merged, by length."""
        found: list[bytes] = [b""] * len(pieces)
        waiting: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                found[i] = rank.to_bytes(4, "little")
            else:
                waiting.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for power, places in waiting.items():
            step = max(1, MAX_LEAVES >> power)
            for k in range(0, len(places), step):
                part = places[k : k + step]
                for i, ids in zip(part, self._merge([pieces[i] for i in part], 1 << power), strict=True):
                    found[i] = ids
        return found

    def _pair_leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank of each pair with its position behind it, so that the least leaf is the leftmost."""
        keys = left * self.size + right
        places = np.searchsorted(self.pair_keys, keys)
        known = (self.pair_keys[places] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[places] * width + at, self.size * width)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        n, none = len(pieces), self.size * width  # above every leaf with a pair
        lengths = np.array([len(p) for p in pieces])
        positions = np.arange(width)
        text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        ids = np.full((n, width + 1), -1)  # the last column is what lies past the end
        ids[:, :width] = np.where(positions < lengths[:, None], self.bytes_to_id[text], -1)
        after = np.where(positions + 1 < lengths[:, None], positions + 1, width)
        before = np.broadcast_to(positions - 1, (n, width)).copy()
        tree = np.full((n, 2 * width), none, np.int32 if none < 2**31 else np.int64)
        pairs = self.byte_pairs[text[:, :-1] * np.intp(256) + text[:, 1:]] * width + positions[:-1]
        tree[:, width:-1] = np.where(positions[1:] < lengths[:, None], np.minimum(pairs, none), none)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        live = np.flatnonzero(tree[:, 1] != none)
        while len(live):
            rank, left = np.divmod(tree[live, 1].astype(np.int64), width)
            right = after[live, left]
            following = after[live, right]
            ids[live, left] = rank
            ids[live, right] = -1
            after[live, left] = following
            linked = following < width
            before[live[linked], following[linked]] = left[linked]
            previous = before[live, left]
            self._set_leaves(tree, live, right, np.full(len(live), none), width)
            self._set_leaves(tree, live, left, self._pair_leaves(rank, ids[live, following], left, width), width)
            some = previous >= 0
            rows, previous = live[some], previous[some]
            self._set_leaves(tree, rows, previous, self._pair_leaves(ids[rows, previous], rank[some], previous, width), width)
            live = live[tree[live, 1] != none]
        left_over = ids[:, :width] >= 0
        packed = ids[:, :width][left_over].astype("<u4").tobytes()
        ends = (4 * np.cumsum(left_over.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    @staticmethod
    def _set_leaves(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, values: np.ndarray, width: int) -> None:
        node = at + width
        tree[rows, node] = values
        while width > 1:
            node, width = node // 2, width // 2
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder for each vocabulary and Python worker, with what it remembers."""
    return BytePairEncoder(rank_file)


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


Batches = Iterator[pa.RecordBatch]


def _small(batches: Batches, text: str) -> Batches:
    """The same rows in batches of about ``BATCH_BYTES`` of text, as ids and offsets take many times its memory."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(text))
        for start, end in groups_by_size(offsets, BATCH_BYTES):
            yield batch.slice(start, end - start)


def _encode(batches: Batches, rank_file: Broadcast[bytes]) -> Batches:
    """The column ``ids`` holds texts and gets their token ids."""
    bpe = encoder(rank_file.value)
    for batch in _small(batches, "ids"):
        place = batch.schema.get_field_index("ids")
        ids, counts = bpe.encode(batch.column(place))
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        yield batch.set_column(place, "ids", pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32))))


def _decode(batches: Batches, rank_file: Broadcast[bytes]) -> Batches:
    bpe = encoder(rank_file.value)
    for batch in batches:
        lists = batch.column("ids")
        data, lengths = bpe.decode(lists.flatten().to_numpy())
        ids = lists.value_lengths().fill_null(0).to_numpy()
        sums = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(ids)])]
        buffers = [None, pa.py_buffer(sums.astype(np.int32)), pa.py_buffer(data)]
        decoded = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])


def _texts_as_ids(docs: DataFrame, text: str) -> tuple[DataFrame, T.StructType]:
    """The texts under the name ``ids``, and the schema with the ids in their place."""
    kept = docs.drop("ids").withColumnRenamed(text, "ids") if text != "ids" else docs
    ids = T.StructField("ids", T.ArrayType(T.IntegerType()))
    return kept, T.StructType([ids if f.name == "ids" else f for f in kept.schema])


def encode(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` (array<int>), the token ids of the whole text; a null or empty text has none.

    The text column goes; a column ``ids`` that was there before is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)  # a fixed vocabulary, under 1 MB
    kept, schema = _texts_as_ids(docs, text)
    return kept.mapInArrow(lambda batches: _encode(batches, shared), schema)


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``ids`` stand for; no ids or null: empty."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(lambda batches: _decode(batches, shared), schema)


def encode_and_decode(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """``encode`` and ``decode`` in one pass, with one worker and vocabulary for both."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    kept, schema = _texts_as_ids(docs.drop("decoded"), text)
    both = T.StructType([*schema, T.StructField("decoded", T.BinaryType())])
    return kept.mapInArrow(lambda batches: _decode(_encode(batches, shared), shared), both)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    rank_file = read_rank_file(tokenizer_dir)
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return encode_and_decode(docs, rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
