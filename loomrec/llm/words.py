"""Words and word shingles of UTF-8 texts as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomrec.llm.hashing import byte_values, mix, prefix_sums, span_hashes

#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: Texts are handled together up to this many bytes, which bounds the memory of a task.
CHUNK_BYTES = 1 << 18


def text_rows(docs: DataFrame, **more: Column) -> DataFrame:
    """``doc_id`` and ``text`` (UTF-8 bytes, null as empty) of ``docs`` and the given columns only."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *(c.alias(n) for n, c in more.items()))


def chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``text`` holds about ``limit`` bytes, at least one row each."""
    for batch in batches:
        if batch.num_rows:
            total = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(total // limit)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """The rows, one tuple each and one at least, as a batch of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


@dataclass
class Words:
    """Words of several texts; text i has the words ``first[i]:first[i + 1]`` at bytes start:end of ``joined``."""

    joined: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """Words (runs of bytes outside ``SPACES``) of the texts; ``lower`` folds A-Z."""
    joined = b"\n".join([b"", *texts, b""])
    data = np.frombuffer(joined, dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    sums = prefix_sums(byte_values()[_LOWER[data] if lower else data])
    at = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(joined, span_hashes(sums, starts, ends), starts, ends, np.searchsorted(starts, at))


def shingles(texts: list[bytes], size: int = 5, distinct: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, A-Z folded, and where each text's begin.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    words = split_words(texts, lower=True)
    counts = np.diff(words.first)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(number)])
    text_of = np.repeat(np.arange(len(texts)), number)
    begin = words.first[text_of] + np.arange(first[-1]) - first[text_of]
    length = np.minimum(counts, size)[text_of]
    hashes = mix(span_hashes(prefix_sums(words.hashes), begin, begin + length) + length.astype(np.uint64))
    if not distinct:
        return hashes, first
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return hashes[new], np.searchsorted(text_of[new], np.arange(len(texts) + 1))
