"""Memory of the cache that texts are encoded with."""

import tracemalloc

import pyarrow as pa

from tidemark.llm.chunk_cache import ChunkCache


def test_many_different_words_need_little_memory():
    cache = ChunkCache(lambda chunks: [len(c).to_bytes(4, "little") for c in chunks])
    texts = [" ".join(f"word{k}" for k in range(n, n + 20_000)) for n in range(0, 1_000_000, 20_000)]
    tracemalloc.start()
    found = []
    for first in range(0, len(texts), 10):
        ids, counts = cache.encode(pa.array(texts[first : first + 10]))
        found += counts.tolist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [20_000] * len(texts)
    assert ids[-1] == len(" word999999")
    assert peak < 80e6, f"{peak / 1e6:.0f} MB"
