"""Removing repeated passages by sorting suffixes.

A byte goes if a string of 100 bytes that covers it also starts earlier in the
corpus. Sorting every suffix of a corpus isn't needed for that:

1. Each text is cut into blocks. Every 100-byte string picks the smallest hash among
   the 32-byte strings in it as its anchor, and neighbours with one anchor form a
   block. Equal strings have equal anchors, wherever they are.
2. Blocks meet by anchor. A block that also occurs earlier as a whole is removed as a
   whole. Only anchors with several different blocks, at the ends of repeated
   passages, leave open which of their strings repeat.
3. The suffixes of the open blocks are sorted: first by a few keys of eight bytes
   (multikey sorting to a shallow depth), then suffixes that still share their
   beginning are ordered by blind tries, which look at one suffix per branch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.llm.hashing import SpanHashes, groups_by_size, mix, ranges, text_buffer
from tidemark.llm.parcels import Parcels, part_count
from tidemark.session import keep_row_numbers
from tidemark.sources.tables import table_path

LENGTH = 100
GRAM = 32
GROUP_BYTES = 1 << 20
SHALLOW = (0, 8, 16)
LAST_ID = 2**63 - 1

# A block: its text's row and doc_id, where its strings start (first, and how many more), its anchor and its bytes' hash.
BLOCKS = Parcels(row="<i8", doc_id="<i8", start="<i4", more="u1", anchor="<u8", block="<u8", known="u1")
FOUND = "row_id long, start int, more int, anchor long, open boolean"


def text_blocks(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The blocks of some texts: text, start, more, anchor, block."""
    windows = len(data) - LENGTH + 1
    if windows < 1:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "more", "anchor", "block")}
    spans = SpanHashes(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = spans.of(places, places + GRAM)
    bits = np.uint64(len(data).bit_length())
    least = (grams >> bits << bits) | places.astype(np.uint64)
    width, reach = LENGTH - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = np.flatnonzero(places[:windows] + LENGTH <= offsets[text + 1])
    anchor, text = anchor[inside], text[inside]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(inside)])
    start, end = inside[new], inside[np.append(new[1:], len(inside)) - 1] if len(new) else inside[:0]
    text = text[new]
    # The anchor's place in the block belongs to its identity.
    block = mix(spans.of(start, end + LENGTH) + (anchor[new] - start).astype(np.uint64))
    return {"text": text, "start": start - offsets[text], "more": end - start, "anchor": grams[anchor[new]], "block": block}


def _repeats(block: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Whether an equal value comes before, in the order of the given keys (the last is the first to decide)."""
    by = np.lexsort((*order, block))
    out = np.zeros(len(block), bool)
    out[by[1:]] = block[by[1:]] == block[by[:-1]]
    return out


def find_blocks(docs: DataFrame) -> DataFrame:
    """Blocks that repeat an earlier one as a whole, and blocks to be looked at (``open``)."""
    parts = part_count(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
            found = []
            for a, b in groups_by_size(offsets, GROUP_BYTES):
                blocks = text_blocks(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                blocks["text"] = blocks["text"] + a
                found.append(blocks)
            if not found:
                continue
            r = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
            text = r.pop("text")
            r |= {"row": first + text, "doc_id": ids[text]}
            first += len(batch)
            # Copies within a batch are settled here, so a passage that is everywhere travels once a batch.
            r["known"] = _repeats(r["block"], r["start"], r["row"], r["doc_id"])
            part = np.where(r["known"], r["row"].astype(np.uint64), r["anchor"]) % np.uint64(parts)
            yield BLOCKS.pack(part.astype(np.int64), r)

    def settle(rows: pa.Table) -> pa.Table:
        r = BLOCKS.unpack(rows)
        known = r["known"] == 1
        asked = np.flatnonzero(~known)
        order = [r[k][asked] for k in ("start", "row", "doc_id")]
        repeated = known.copy()
        repeated[asked] = _repeats(r["block"][asked], *order)
        single = np.flatnonzero(~repeated)
        by = single[np.argsort(r["anchor"][single], kind="stable")]
        anchor = r["anchor"][by]
        twin = np.zeros(len(by), bool)
        twin[1:] = anchor[1:] == anchor[:-1]
        twin[:-1] |= twin[1:]
        open_ = by[twin]
        chosen = np.concatenate([np.flatnonzero(repeated), open_])
        flags = np.arange(len(chosen)) >= len(chosen) - len(open_)
        columns = [r["row"], r["start"], r["more"].astype(np.int32), r["anchor"].view(np.int64)]
        return pa.table([*(pa.array(c[chosen]) for c in columns), pa.array(flags)], names=["row_id", "start", "more", "anchor", "open"])

    seen = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, BLOCKS.schema)
    return seen.groupBy("part").applyInArrow(settle, FOUND)


def _keys(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each place, as numbers in the order of the bytes."""
    view = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    return view[at].astype(np.uint64)


def equal_suffixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Class of every suffix: suffixes with the same first 100 bytes share a number; -1 for a class of one.

    ``data`` holds 100 bytes behind every suffix and 8 more at its end.
    """
    classes = np.full(len(suffixes), -1, np.int64)
    live, group = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)

    def refine(live, *keys):
        """Order by the keys, the last first; groups of one are in place and leave."""
        order = np.lexsort(keys)
        keys = [k[order] for k in keys]
        new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))[: len(order)]
        group = np.cumsum(new) - 1
        many = np.bincount(group, minlength=1)[group] > 1
        return live[order][many], group[many]

    for depth in SHALLOW:
        live, group = refine(live, _keys(data, suffixes[live] + depth), group)
    count = 0
    while len(live):
        # Each trie follows one suffix to its end; the others leave that path at a depth and a byte.
        head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        pivot = np.repeat(live[head], np.diff(np.append(head, len(live))))
        leaves = np.full(len(live), LENGTH)
        same = np.arange(len(live))
        for at in range(SHALLOW[-1] + 8, LENGTH, 8):
            at = min(at, LENGTH - 8)
            a, b = _keys(data, suffixes[live[same]] + at), _keys(data, suffixes[pivot[same]] + at)
            differ = np.flatnonzero(a != b)
            if len(differ):
                first = 8 - np.ceil(np.log2((a ^ b)[differ].astype(float) + 1) / 8).astype(int)
                leaves[same[differ]] = at + np.clip(first, 0, 7)
                same = same[a == b]
        ended = leaves == LENGTH
        number = np.cumsum(np.append(True, group[1:] != group[:-1])) - 1 + count
        classes[live[ended]] = number[ended]
        count = int(number[-1]) + 1
        branch, lcp, own = live[~ended], leaves[~ended], group[~ended]
        live, group = refine(branch, data[suffixes[branch] + lcp], lcp, own)
    return classes


def repeated_strings(blocks: DataFrame) -> DataFrame:
    """Of open blocks (anchor, row_id, doc_id, start, bytes), the runs of strings that start earlier elsewhere."""

    def run(rows: pa.Table) -> pa.Table:
        column = rows["bytes"].combine_chunks()
        lengths = pc.binary_length(column).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join([*column.to_pylist(), bytes(8)]), np.uint8)
        begins = np.cumsum(lengths) - lengths
        counts = lengths - LENGTH + 1
        owner = np.repeat(np.arange(len(lengths)), counts)
        suffixes = ranges(begins, counts)
        classes = equal_suffixes(data, suffixes)
        shared = np.flatnonzero(classes >= 0)
        row, doc_id, start = (rows[k].to_numpy() for k in ("row_id", "doc_id", "start"))
        own = owner[shared]
        place = start[own] + suffixes[shared] - begins[own]
        again = _repeats(classes[shared], place, row[own], doc_id[own])
        own, place = own[again], place[again]
        new = np.append(True, (own[1:] != own[:-1]) | (place[1:] != place[:-1] + 1))[: len(own)]
        first = np.flatnonzero(new)
        more = np.diff(np.append(first, len(own))) - 1
        return pa.table({"row_id": row[own[first]], "start": place[first].astype(np.int32), "more": more.astype(np.int32)})

    return blocks.groupBy("part").applyInArrow(run, "row_id long, start int, more int")


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document without what starts earlier: doc_id, n_bytes, n_removed, n_spans, kept (binary).

    Earlier means in a smaller doc_id, or further ahead in the same text; rows that
    repeat a doc_id come in the table's order, rows without one last. A null text is
    empty. ``docs`` is to be a stored table.
    """
    keep_row_numbers(spark)
    parts = part_count(docs)
    found = stored(spark, find_blocks(docs), "blocks")
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text")
    opened = found.where("open").groupBy("row_id").agg(F.collect_list(F.struct("start", "more", "anchor")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw = text.encode() if spans else b""
                for s in spans or ():
                    part = s["anchor"] % parts
                    out.append((part, row, LAST_ID if doc_id is None else doc_id, s["start"], raw[s["start"] : s["start"] + s["more"] + LENGTH]))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["part", "row_id", "doc_id", "start", "bytes"])

    blocks = texts.join(opened, "row_id", "left").mapInArrow(cut, "part int, row_id long, doc_id long, start int, bytes binary")
    spans = found.where("not open").select("row_id", "start", "more").union(repeated_strings(blocks))
    removed = spans.groupBy("row_id").agg(F.collect_list(F.struct("start", "more")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            lists = batch.column("spans")
            owner = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy())
            start, more = (f.to_numpy().astype(np.int64) for f in lists.flatten().flatten())
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, offsets[owner] + start, 1)
            np.add.at(edges, offsets[owner] + start + more + LENGTH, -1)
            gone = np.cumsum(edges)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            texts = offsets[:-1][np.diff(offsets) > 0]
            begins[texts] = gone[texts]
            sums = [np.append(0, np.cumsum(x))[offsets] for x in (gone, begins, ~gone)]
            buffers = [None, pa.py_buffer(sums[2].astype(np.int32)), pa.py_buffer(data[~gone])]
            kept = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            columns = [batch.column("doc_id"), np.diff(offsets), np.diff(sums[0]), np.diff(sums[1]), kept]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(removed, "row_id", "left").mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document below ``root``, as numbers and a digest."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return remove_repeats(spark, docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
