"""Exact search for the greatest inner products with a bit-sliced index.

Vectors are dealt into blocks. A block keeps, for each component and each binary place, a bitmap of
the vectors that have a one there. A query's score of all vectors of a block is then a sum of such
bitmaps, added with and, or and exclusive or; the sum is itself sliced by binary places, and the
vectors with the greatest scores are read off from the highest place down.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.llm.vectors import usable_vectors, whole_numbers
from loomrec.operators.similarity import rank_candidates
from loomrec.session import materialize

#: Vectors in a block of the index, about.
BLOCK_ROWS = 1 << 14
#: Tasks that a search is cut into at least; beyond it, no block of the index is read by two tasks.
TASKS = 64
#: Components may reach this size, so that sums over a million of them fit 62 bits.
LIMIT = 1 << 20


def pack(rows: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as bitmaps of 64-bit words."""
    bits = np.packbits(rows, axis=-1, bitorder="little")
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(bits, padding)).view("<u8")


def set_rows(bitmap: np.ndarray) -> np.ndarray:
    """The positions of the ones of a bitmap."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def slice_bits(values: np.ndarray) -> np.ndarray:
    """Bitmaps of the rows of ``values`` (not negative) by binary place and column."""
    places = max(1, int(values.max(initial=0)).bit_length())
    return pack(np.stack([(values.T >> place & 1).astype(bool) for place in range(places)]))


def add_bitmaps(stacks: list[np.ndarray]) -> list[np.ndarray | None]:
    """The sum of bitmaps, one bitmap for each binary place; None stands for a place of zeros.

    ``stacks[p]`` holds bitmaps that count 2^p each. Three bitmaps of a place give one there and one in
    the next, so each step adds a third of them at once.
    """
    total, carried = [], []
    while len(total) < len(stacks) or carried:
        parts, carried = [s for s in (*stacks[len(total) : len(total) + 1], *carried) if len(s)], []
        stack = np.concatenate(parts) if len(parts) > 1 else parts[0] if parts else None
        while stack is not None and len(stack) > 2:
            third = len(stack) // 3
            one, two, three, rest = np.split(stack, [third, 2 * third, 3 * third])
            either = one ^ two
            carry = one & two
            carry |= either & three
            carried.append(carry)
            either ^= three
            stack = np.concatenate([either, rest]) if len(rest) else either
        if stack is not None and len(stack) == 2:
            carried.append(stack[:1] & stack[1:])
            stack = stack[:1] ^ stack[1:]
        total.append(None if stack is None else stack[0])
    return total


def top_rows(sums: list[np.ndarray | None], allowed: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of ``allowed`` with the greatest sums, the first of equal ones.

    From the highest place down, rows with a one there go before the others; once they are more than
    are wanted, the others are out. Rows still undecided at the end have equal sums.
    """
    sure, maybe, found = np.zeros_like(allowed), allowed, 0
    for bits in reversed(sums):
        if bits is None:
            continue
        ones = maybe & bits
        more = int(np.bitwise_count(ones).sum())
        if found + more > k:
            maybe = ones
        else:
            sure, maybe, found = sure | ones, maybe & ~bits, found + more
            if found == k:
                break
    return np.concatenate([set_rows(sure), set_rows(maybe)[: k - found]])


class Block:
    """The bitmaps of a block of vectors, ready to be searched."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, slices: np.ndarray):
        self.ids, self.low = ids, low
        self.places = len(slices)
        # By binary place, the bitmaps of all components and then their complements, which stand for the
        # negative components, less a constant.
        self.bitmaps = np.stack([slices, ~slices], axis=1).reshape(-1, slices.shape[2])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows with the ``k`` greatest products with ``query``, and these products."""
        weights = np.zeros(len(self.low), dtype=np.int64)
        weights[: len(query)] = query[: len(weights)]
        size = np.abs(weights)
        signed = np.arange(len(weights)) + len(weights) * (weights < 0)
        used = [signed[size >> bit & 1 == 1] for bit in range(int(size.max(initial=0)).bit_length())]
        stacks = []
        for place in range(len(used) + self.places - 1 if used else 0):
            bits = range(max(0, place - self.places + 1), min(place + 1, len(used)))
            stacks.append(self.bitmaps[np.concatenate([used[bit] + (place - bit) * 2 * len(weights) for bit in bits])])
        sums = add_bitmaps(stacks)
        rows = top_rows(sums, pack(self.ids != query_id), k)
        word, at = rows // 64, (rows % 64).astype(np.uint64)
        scores = np.full(len(rows), int(weights @ self.low) - int(size[weights < 0].sum()) * (2**self.places - 1))
        for place, bitmap in enumerate(sums):
            if bitmap is not None:
                scores += (bitmap[word] >> at & np.uint64(1)).astype(np.int64) << place
        return rows, scores


_BLOCK = pa.schema([("block", pa.int32()), ("ids", pa.list_(pa.int64())), ("low", pa.list_(pa.int64())), ("slices", pa.binary())])
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def build_index(vectors: DataFrame, scale: int, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, int]:
    """The blocks of the index, ``block, ids, low, slices``, and how many there are.

    ``vectors`` are dealt out evenly, so a block has about ``block_rows`` of them.
    """
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [b for b in batches if b.num_rows]
        if kept:
            table = pa.Table.from_batches(kept).sort_by("vec_id").combine_chunks()
            values = whole_numbers(table.column("embedding").combine_chunks(), scale, LIMIT)
            low = values.min(axis=0)
            slices = slice_bits(values - low)
            columns = [[TaskContext.get().partitionId()], [table.column("vec_id").to_numpy()], [low], [slices.tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _BLOCK)], schema=_BLOCK)

    blocks = vectors.repartition(n_blocks).mapInArrow(build, "block int, ids array<long>, low array<long>, slices binary")
    return materialize(blocks), n_blocks


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest products with each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``embedding``. Components count as ``floor(scale * x)``, and the score is
    the exact inner product. Of equal scores the smaller ``vec_id`` goes first. A query never finds rows
    with its own id, and has fewer results if there are fewer other rows.

    Vectors that are null or have a null or non-finite component take no part. Where lengths differ, the
    longer vector's further components count for nothing. Repeated rows of ``vectors`` are found each by
    itself; of queries with the same id, the least vector is searched. Empty tables give no rows; other
    columns are not read. Components beyond ``LIMIT / scale`` are an error.

    Every query goes to every block once, and a block to a single task where there are many.
    """
    blocks, n_blocks = build_index(usable_vectors(vectors), scale, block_rows)
    parts = max(1, TASKS // n_blocks)
    wanted = usable_vectors(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    wanted = wanted.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), "vec_id", "embedding",
    )
    index = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = None, None
        for batch in batches:
            found = []
            queries = whole_numbers(batch.column("embedding"), scale, LIMIT)
            for i, (at, query_id) in enumerate(zip(batch.column("block").to_pylist(), batch.column("vec_id").to_pylist())):
                if query_id is None:
                    ids, low = (np.array(batch.column(c)[i].as_py(), dtype=np.int64) for c in ("ids", "low"))
                    slices = np.frombuffer(batch.column("slices")[i].as_py(), dtype="<u8")
                    block, number = Block(ids, low, slices.reshape(-1, len(low), -(-len(ids) // 64))), at
                elif at == number:
                    rows, scores = block.search(query_id, queries[i], k)
                    found.append((np.full(len(rows), query_id), block.ids[rows], scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=_FOUND)

    found = (
        index.unionByName(wanted, allowMissingColumns=True)
        .repartition(n_blocks * parts, "block", "part")
        .sortWithinPartitions("block", "part", F.col("vec_id").asc_nulls_first())
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    return rank_candidates(found, k, key="query_id", other="vec_id", score="score").select("query_id", "rank", "vec_id", "score")
