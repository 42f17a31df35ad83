"""Word shingles of many texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemark.llm.hashing import SpanHashes, groups_by_size, mix, text_buffer

GROUP_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _group_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    data = _LOWER[data]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    after = np.ones(len(data) + 1, bool)
    after[:-1] = ~inside | first
    starts = np.flatnonzero(first)
    stops = np.flatnonzero(after)
    ends = stops[np.searchsorted(stops, starts, "right")]
    hashes = SpanHashes(data).of(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    # A shingle starts at every word with enough words behind it, and at the first word in any case.
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    padded = np.append(hashes, np.zeros(words, np.uint64))
    total = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        total = mix(total + np.uint64(i + 1)) + np.where(left > i, padded[i : i + len(hashes)], np.uint64(0))
    whole = (left >= words) | (np.arange(len(hashes)) == np.repeat(bounds[:-1], counts))
    total, text = mix(total)[whole], text[whole]
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[new], np.bincount(text[new], minlength=len(counts))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending, one text after the other, and their numbers.

    A-Z count as lower case; words are what white space of ASCII separates. A text
    with fewer words than a shingle has all its words as the only one; a text
    without words, or null, has none.
    """
    data, offsets = text_buffer(texts)
    found = [
        _group_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
        for a, b in groups_by_size(offsets, GROUP_BYTES)
    ]
    return (
        np.concatenate([np.zeros(0, np.uint64), *(f[0] for f in found)]),
        np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)]),
    )
