"""Document fingerprints: one-permutation MinHash with optimal densification, few bits a bin."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.llm.hashing import mix
from loomrec.llm.words import CHUNK_BYTES, record_batch, shingles

BINS = 512
BITS = 2
_EMPTY = np.uint64(2**64 - 1)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """The packed fingerprint of each text, one row of ``BINS * BITS / 8`` bytes.

    Each five-word shingle is hashed once: some bits choose its bin, the others compete for the
    bin's minimum. An empty bin takes the minimum of a filled one chosen by hashing its own number
    and the attempt, so equal sets fill alike. Texts without words get all zero bits.
    """
    hashes, first = shingles(texts, distinct=False)
    minima = np.full((len(texts), BINS), _EMPTY)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    np.minimum.at(minima, (text_of, (hashes % np.uint64(BINS)).astype(np.int64)), hashes // np.uint64(BINS))
    filled = minima.copy()
    row, column = np.nonzero((minima == _EMPTY) & (np.diff(first) > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        source = mix(column.astype(np.uint64) + np.uint64(attempt * BINS + 1)) % np.uint64(BINS)
        found = minima[row, source.astype(np.int64)]
        filled[row, column] = found
        row, column = row[found == _EMPTY], column[found == _EMPTY]
    low = (mix(filled) & np.uint64(2**BITS - 1)).astype(np.uint8)
    low[np.diff(first) == 0] = 0
    planes = np.stack([low >> bit & 1 for bit in range(BITS)], axis=1)
    return np.packbits(planes, axis=2).reshape(len(texts), -1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind the fingerprints, row by row, from 0 to 1.

    Unrelated minima share their low bits once in ``2**BITS``; the share expected from such
    chance matches is taken off. A text without words is like only such texts.
    """
    differ = np.bitwise_or.reduce((a ^ b).reshape(len(a), BITS, -1), axis=1)
    matches = 1 - np.bitwise_count(differ).sum(axis=1) / BINS
    chance = 2.0**-BITS
    estimate = np.clip((matches - chance) / (1 - chance), 0, 1)
    return np.where(a.any(axis=1) == b.any(axis=1), estimate, 0.0)


_PAIRS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of a text made of each and the next, with their likeness.

    The edited text replaces the last half of a document's characters (rounded down) by as many
    first ones of the next document by ``doc_id``, or all it has; the first follows the last.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint`` (hexadecimal),
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next document).

    Null counts as empty. A single document follows itself; an empty table gives no rows; a
    repeated ``doc_id`` follows itself in any order. Other columns are not read.

    Each range of ids is one group, read in order; the first row of a range is also sent to the
    range before it, so texts are shuffled once and no range waits for another.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 100 * parts), F.min("doc_id")).first()
    starts = np.unique(np.array([*(cuts[0] or []), cuts[1] if cuts[1] is not None else 0], dtype=np.int64))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(), side="right") - 1)

    def describe(pairs: list[tuple]) -> pa.RecordBatch:
        texts = [text.encode() for _, text, _ in pairs]
        edited = [(text[: len(text) - len(text) // 2] + after[: len(text) // 2]).encode() for _, text, after in pairs]
        own, other = fingerprints(texts), fingerprints(edited)
        following = fingerprints([after.encode() for _, _, after in pairs[-1:]])
        near_edited, near_next = likeness(own, other), likeness(own, np.concatenate([own[1:], following]))
        return record_batch(
            [
                (i, len(text), hashlib.sha256(e).hexdigest(), a.tobytes().hex(), b.tobytes().hex(), float(x), float(y))
                for (i, text, _), e, a, b, x, y in zip(pairs, edited, own, other, near_edited, near_next)
            ],
            _PAIRS,
        )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, pairs, size = None, [], 0
        for batch in batches:
            for part, last, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if before and before[0] == part:
                    pairs.append((before[1], before[2], text))
                    size += len(text)
                elif pairs:
                    yield describe(pairs)
                    pairs, size = [], 0
                before = None if last else (part, doc_id, text)
                if size > CHUNK_BYTES:
                    yield describe(pairs)
                    pairs, size = [], 0
        if pairs:
            yield describe(pairs)

    own = F.struct(F.col("part"), F.lit(False).alias("last"))
    before = F.struct(F.pmod(F.col("part") - 1, F.lit(len(starts))).alias("part"), F.lit(True).alias("last"))
    begins = F.col("doc_id").isin(starts.tolist())
    places = F.explode(F.when(begins, F.array(own, before)).otherwise(F.array(own)))
    placed = rows.withColumn("part", part_of("doc_id")).withColumn("place", places).select("place.part", "place.last", "doc_id", "text")
    return (
        placed.repartition(parts, "part")
        .sortWithinPartitions("part", "last", "doc_id")
        .mapInArrow(follow, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    )
