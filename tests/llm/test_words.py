"""Words and shingles of many texts, chunk by chunk."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from loomrec.llm import hashing
from loomrec.llm.words import chunks, shingles


def test_a_task_needs_little_memory_for_many_texts():
    texts = [" ".join(f"word{i * k % 997}" for k in range(250)).encode() for i in range(2000)]
    batch = pa.record_batch({"text": texts})
    hashing._powers.cache_clear()
    tracemalloc.start()
    found = sum(len(shingles(piece.column("text").to_pylist())[1]) - 1 for piece in chunks(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(texts)
    assert peak < 32_000_000
