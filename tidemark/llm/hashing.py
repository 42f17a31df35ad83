"""Hashes of many stretches of bytes at once.

A stretch's hash joins two polynomials over its bytes modulo primes of 31 bits, taken from
running sums, so any number of stretches of one buffer cost little more than one pass.
Equal stretches get equal hashes. Two different ones of n bytes agree for at most n of the
2^31 bases of each polynomial, whatever is in them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Each polynomial's prime and base.
POLYNOMIALS = ((2**31 - 1, 1_297_334_161), (2**31 - 19, 1_860_174_203))
# Sums of so many products can't overflow 64 bits.
SAFE_BYTES = 1 << 23
_powers: dict[tuple[int, int], np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits, so that low bits and order are those of a random number."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """base^i for i < n; kept, and made longer when need be."""
    known = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(known) < n:
        step = np.uint64(pow(base, len(known), prime))
        known = np.concatenate([known, known * step % np.uint64(prime)])
    _powers[base, prime] = known
    return known[:n]


class SpanHashes:
    """Hashes of stretches of one buffer."""

    def __init__(self, data: np.ndarray):
        self._sums = []
        values = data.astype(np.uint64) + np.uint64(1)
        for prime, base in POLYNOMIALS:
            terms = values * powers(base, prime, len(data))
            if len(data) > SAFE_BYTES:
                terms %= np.uint64(prime)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            self._sums.append((prime, sums, powers(pow(base, -1, prime), prime, len(data) + 1)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for prime, sums, down in self._sums:
            total = total << np.uint64(31) | (sums[ends] - sums[starts]) % np.uint64(prime) * down[starts] % np.uint64(prime)
        return mix(total)


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts; the last entry is the end. Null: empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return (data[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def groups_by_size(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Consecutive ranges of texts with about ``size`` bytes each; a longer text stands alone."""
    out, start = [], 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        out.append((start, end))
        start = end
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
