"""Near-duplicate documents by b-bit MinHash and exact comparison of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.llm.hashing import mix
from loomrec.llm.words import chunks, shingles, text_rows
from loomrec.operators.components import components
from loomrec.session import materialize

#: Hash functions whose minima are taken, and the share of pairs just similar enough that may be missed.
HASHES, MISSED = 280, 1e-6
#: Low bits kept of each minimum.
BITS = 2
#: Standard errors by which an estimate may fall short before a pair is dropped unseen.
ERRORS = 5
#: Documents of a cluster that are compared in one task with as many others.
BLOCK = 1500

_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def banding(percent: int) -> tuple[int, int]:
    """Bands, and rows in each, for pairs with a similarity of ``percent`` / 100.

    Documents with equal minima in all rows of a band are compared. More rows spare comparisons but
    need more bands to find as many pairs: the most rows are taken for which ``HASHES`` suffice.
    """
    share = min(max(percent, 1), 99) / 100
    bands = [math.ceil(math.log(MISSED) / math.log1p(-(share**rows))) for rows in range(1, 31)]
    rows = max((r for r, b in enumerate(bands, 1) if r * b <= HASHES), default=0)
    if not rows:
        raise ValueError(f"{HASHES} hash functions do not find pairs with a similarity of {percent} %")
    return bands[rows - 1], rows


def minima(hashes: np.ndarray, first: np.ndarray, count: int = HASHES) -> np.ndarray:
    """The least value of ``count`` hash functions over each text's shingles; texts without any have none."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, count), dtype=np.uint32)
    for k in range(count):
        out[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], first[:-1])
    return out


def signatures(least: np.ndarray) -> np.ndarray:
    """The low ``BITS`` bits of the minima, packed bit plane by bit plane."""
    return np.stack([np.packbits(least >> np.uint32(bit) & np.uint32(1), axis=1) for bit in range(BITS)], axis=1)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a signature to others from counts of equal bits, corrected for chance matches."""
    differ = np.bitwise_count(np.bitwise_or.reduce(others ^ one, axis=1)).sum(axis=1)
    return (1 - differ / HASHES - 2.0**-BITS) / (1 - 2.0**-BITS)


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of ``sets`` that join all sets connected by a similarity of ``percent`` or more.

    Signatures rule out most pairs. The others are compared in full, the likeliest first, unless
    earlier pairs already connect the two.
    """
    bits = signatures(minima(np.concatenate(sets), np.cumsum([0, *map(len, sets)])))
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    limit = percent / 100
    chance = 2.0**-BITS
    match = limit + (1 - limit) * chance
    margin = ERRORS * (match * (1 - match) / HASHES) ** 0.5 / (1 - chance)
    found = []
    for i in range(1, len(sets)):
        close = estimate(bits[i], bits[:i])
        fits = np.minimum(sizes[:i], sizes[i]) * 100 >= percent * np.maximum(sizes[:i], sizes[i])
        likely = np.flatnonzero((close >= limit - margin) & fits)
        for j in likely[np.argsort(-close[likely], kind="stable")].tolist():
            if group[i] != group[j]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    found.append((i, j))
                    group[group == group[i]] = group[j]
    return found


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document with the group of near-duplicates that it belongs to.

    A document's set holds its distinct runs of five words, A-Z folded; with fewer words, the whole
    sequence. Documents are linked when their sets have a Jaccard similarity of ``percent`` / 100 or
    more; links are confirmed on full sets. Returns ``doc_id, n_shingles, component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (whether that is its own).

    Documents without words, null and empty ones included, are linked with nothing. Repeated rows
    fall into one group. An empty table gives no rows; other columns are not read.

    Equal sets are one node from the start. MinHash bands gather nodes into clusters, over a star
    in each bucket, not all its pairs. Only documents in a cluster are compared; a large cluster is
    dealt into blocks, and each task compares two of them.
    """
    rows = text_rows(docs)
    n_bands, n_rows = banding(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, first = shingles(batch.column("text").to_pylist())
            counts = np.diff(first)
            some = np.flatnonzero(counts)
            keys = np.zeros((len(counts), 2 + n_bands), dtype=np.uint64)
            if len(some):
                keys[some, 0] = np.add.reduceat(mix(hashes), first[some])
                keys[some, 1] = np.add.reduceat(mix(hashes ^ np.uint64(HASHES)), first[some])
                least = minima(hashes, np.append(first[some], first[-1]), n_bands * n_rows)
                least = least.reshape(len(some), n_bands, n_rows).astype(np.uint64)
                band = np.arange(n_bands, dtype=np.uint64)
                for row in range(n_rows):
                    band = mix(band * np.uint64(31) + least[:, :, row])
                keys[some, 2:] = band
            keys = keys.view(np.int64)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys[:, 2:].ravel()), n_bands).cast(pa.list_(pa.int64()))
            columns = [batch.column("doc_id"), pa.array(counts), pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()), bands]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key_a", "key_b", "bands"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            pairs = np.array(linked_pairs(sets, percent), dtype=np.int64).reshape(-1, 2)
            found = np.array(ids, dtype=np.int64)[pairs]
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

        for batch in chunks(batches):
            hashes, first = shingles(batch.column("text").to_pylist())
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "one", "two")))
            for i, (key, doc_id) in enumerate(zip(keys, batch.column("doc_id").to_pylist())):
                if key != group and sets:
                    yield links()
                    ids, sets = [], []
                group = key
                ids.append(doc_id)
                sets.append(hashes[first[i] : first[i + 1]].copy())
        if sets:
            yield links()

    signed = materialize(rows.mapInArrow(sign, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"))
    same = signed.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min(F.struct("doc_id", "bands")).alias("least"))
    nodes = same.select(F.col("least.doc_id").alias("doc_id"), F.explode("least.bands").alias("band"))
    buckets = nodes.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    star = nodes.join(buckets, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    clusters = components(star)

    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    dealt = (
        clusters.join(blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"), F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )
    links = (
        rows.join(dealt, "doc_id")
        .repartition("cluster", "one", "two")
        .sortWithinPartitions("cluster", "one", "two", "doc_id")
        .mapInArrow(compare, "a long, b long")
    )
    # Components read their edges twice.
    joined = components(materialize(links))
    classes = same.select("key_a", "key_b", F.col("least.doc_id").alias("id")).join(joined, "id", "left")
    classes = classes.select("key_a", "key_b", F.coalesce("component", "id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "key_a", "key_b").join(classes, ["key_a", "key_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
