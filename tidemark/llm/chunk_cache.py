"""Encoding many texts by remembering the token ids of their words.

A single space between two other characters always starts a new piece of the
tokenizers' split pattern, so the ids of a text are those of its chunks from one
such space to the next. Each Python worker encodes a distinct chunk once, up to a
bound on how many it remembers, and finds it again by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tidemark.llm.hashing import SpanHashes, groups_by_size, ranges, text_buffer

# Chunks and ids that a worker remembers, which take up to about 30 MB.
MAX_CHUNKS = 1 << 18
MAX_IDS = 1 << 21
# Bytes looked at together. Hashing takes many times their memory.
GROUP_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# First bytes of the white space outside ASCII; before them, no boundary is taken.
_AFTER = _SPACE.copy()
_AFTER[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start: at every text that isn't empty, and at single spaces within texts."""
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[(spaces > 1) & (spaces < len(data) - 1)]
    last, second = data[spaces - 1], data[spaces - 2]
    wide = (last >= 0x80) & (last < 0xC0) & np.isin(second, [0xC2, 0x80, 0x81, 0x9A])
    spaces = spaces[~_SPACE[last] & ~wide & ~_AFTER[data[spaces + 1]]]
    edges = np.zeros(len(data), bool)
    edges[spaces] = True
    # What follows a space at the end of a text belongs to another text.
    edges[offsets[1:][np.diff(offsets) > 0] - 1] = False
    edges[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(edges)


class ChunkCache:
    """Ids of columns of texts; ``encode`` gives the packed little-endian 32-bit ids of each string."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._slots = np.zeros(1 << 16, np.uint64)  # hashes, 0 where free
        self._entries = np.zeros(1 << 16, np.int32)
        self._starts, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids, self._used, self._size = np.zeros(1 << 16, np.uint32), 0, 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Entry of each hash, -1 if there is none."""
        found = np.full(len(hashes), -1, np.int32)
        mask = np.uint64(len(self._slots) - 1)
        open_, at = np.arange(len(hashes)), hashes & mask
        while len(open_):
            there = self._slots[at]
            hit = there == hashes[open_]
            found[open_[hit]] = self._entries[at[hit]]
            on = ~hit & (there != 0)
            open_, at = open_[on], (at[on] + np.uint64(1)) & mask
        return found

    def _place(self, hashes: np.ndarray, entries: np.ndarray) -> None:
        mask = np.uint64(len(self._slots) - 1)
        at = hashes & mask
        while len(hashes):
            free = self._slots[at] == 0
            self._slots[at[free]] = hashes[free]
            mine = self._slots[at] == hashes
            self._entries[at[mine]] = entries[mine]
            hashes, entries, at = hashes[~mine], entries[~mine], (at[~mine] + np.uint64(1)) & mask

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        packed = self._encode(chunks)
        ids = np.frombuffer(b"".join(packed), "<u4")
        counts = np.fromiter((len(p) // 4 for p in packed), np.int32, len(packed))
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + len(ids)] = ids
        first = len(self._counts)
        self._starts = np.concatenate([self._starts, self._used + np.cumsum(counts, dtype=np.int64) - counts])
        self._counts = np.concatenate([self._counts, counts])
        self._used += len(ids)
        self._size += len(hashes)
        if 2 * self._size > len(self._slots):
            taken = self._slots != 0
            old, entries = self._slots[taken], self._entries[taken]
            self._slots = np.zeros(4 * len(self._slots), np.uint64)
            self._entries = np.zeros(len(self._slots), np.int32)
            self._place(old, entries)
        self._place(hashes, np.arange(first, first + len(hashes), dtype=np.int32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        data, offsets = text_buffer(texts)
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for first, last in groups_by_size(offsets, GROUP_BYTES):
            part = data[offsets[first] : offsets[last]]
            found = self._encode_group(part, offsets[first : last + 1] - offsets[first])
            ids.append(found[0])
            counts.append(found[1])
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_group(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = chunk_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = np.maximum(SpanHashes(data).of(starts, ends), np.uint64(1))
        if self._size > MAX_CHUNKS or self._used > MAX_IDS:
            self._clear()
        entries = self._find(hashes)
        missing = np.flatnonzero(entries < 0)
        if len(missing):
            order = np.argsort(hashes[missing])
            new = hashes[missing][order]
            first = np.append(True, new[1:] != new[:-1])
            new, at = new[first], order[first]
            raw = data.tobytes()
            places = zip(starts[missing[at]].tolist(), ends[missing[at]].tolist(), strict=True)
            self._learn(new, [raw[a:b].decode() for a, b in places])
            entries[missing] = self._find(hashes[missing])
        counts = self._counts[entries].astype(np.int64)
        ids = self._ids[ranges(self._starts[entries], counts)]
        sums = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(sums[np.searchsorted(starts, offsets)])
