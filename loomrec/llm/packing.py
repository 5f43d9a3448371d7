"""Packing of tokenised documents into sequences of fixed length by swap-based local search."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import nsmallest
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.llm.tokens import encoder
from loomrec.llm.words import chunks
from loomrec.session import materialize

#: Documents packed together. One group wastes less than one sequence more than all at once would.
GROUP_DOCUMENTS = 50_000
#: The emptiest sequences trade with so many others first; all others follow when those have no step.
PARTNERS = 16


def best_fit(lengths: list[int], room: int) -> tuple[list[list[int]], dict[int, int]]:
    """Bins of indexes of ``lengths``, the longest placed first where they fit best, and the room left by bin."""
    free: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(free, (lengths[i], -1))
        if at < len(free):
            left, b = free.pop(at)
            bins[b].append(i)
        else:
            left, b = room, len(bins)
            bins.append([i])
        if left > lengths[i]:
            insort(free, (left - lengths[i], b))
    return bins, {b: left for left, b in free}


def fewest(lengths: list[int], room: int) -> int:
    """A number of bins that no packing goes below.

    For any size up to half the room: documents that leave less than it are alone among those of
    that size or more, and others over half the room are in bins of their own.
    """
    sizes = np.sort(np.array(lengths, dtype=np.int64))
    sums = np.concatenate([[0], np.cumsum(sizes)])
    small = np.unique(np.append(sizes[2 * sizes <= room], 0))
    low, half, high = np.searchsorted(sizes, small), np.searchsorted(sizes, room // 2, "right"), np.searchsorted(sizes, room - small, "right")
    over = sums[high] - sums[low] - (high - half) * room
    return int((len(sizes) - half + np.maximum(0, -(-over // room))).max())


def pack(lengths: list[int], room: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each 1 to ``room``) in bins that hold ``room`` at most.

    Best fit of the longest first gives the start. Then emptier bins trade with fuller ones:
    a document moves, or is exchanged for one or two others, or two are exchanged for one. Each
    step fills the fuller bin more and so increases the sum of squared fills, until bins run empty.
    The emptiest bins trade first, and all when those have no step. The search ends when no step is
    left or no fewer bins could hold all.
    """
    bins, loose = best_fit(lengths, room)
    least, number = fewest(lengths, room), len(bins)
    while number > least:
        emptiest = nsmallest(PARTNERS + 1, loose, key=lambda b: (-loose[b], b))
        steps = _steps(bins, loose, lengths, room, emptiest)[:1] or _steps(bins, loose, lengths, room, _unlike(bins, loose, lengths))
        if not steps:
            break
        for gain, donor, other, given, taken in steps:
            bins[donor] = [i for i in bins[donor] if i not in given] + taken
            bins[other] = [i for i in bins[other] if i not in taken] + given
            loose[donor] += gain
            loose[other] -= gain
            if not loose[other]:
                del loose[other]
            if not bins[donor]:
                del loose[donor]
                number -= 1
    return [b for b in bins if b]


def _unlike(bins: list[list[int]], loose: dict[int, int], lengths: list[int]) -> list[int]:
    """Bins with room left, two at most of those that hold the same lengths: more have no other steps."""
    alike: dict[tuple[int, ...], list[int]] = {}
    for b in loose:
        alike.setdefault(tuple(sorted(lengths[i] for i in bins[b])), []).append(b)
    return [b for same in alike.values() for b in same[:2]]


def _choices(held: list[int], lengths: list[int]) -> tuple[dict[int, list[int]], dict[int, list[int]]]:
    """One document, and two, of those ``held`` for each total length that they can have."""
    alike: dict[int, list[int]] = {}
    for i in held:
        alike.setdefault(lengths[i], []).append(i)
    twins = {2 * n: same[:2] for n, same in alike.items() if len(same) > 1}
    pairs = {m + n: [alike[m][0], alike[n][0]] for m, n in combinations(alike, 2)}
    return {n: same[:1] for n, same in alike.items()}, pairs | twins


def _steps(bins: list[list[int]], loose: dict[int, int], lengths: list[int], room: int, some: list[int]) -> list[tuple]:
    """Exchanges between bins of ``some`` that fill the fuller one, for the emptiest donors first.

    Each is the gain in tokens, both bins, and what each gives; no bin is in two of them. There is
    none only if no two of the bins have a step. Bins are entered from the fullest on: for every
    length that a donor can give, ``least`` has the shortest that a fuller bin can return for it.
    """
    choices = {b: _choices(bins[b], lengths) for b in some}
    for turn in (1, -1):  # equally full bins give in either direction
        # For one or two documents given in return for one at most, and for one given for two.
        least = np.tile(np.arange(room + 1), (2, 1))
        entry = np.zeros((2, room + 1), dtype=np.int64)
        entries: list[tuple[int, list[int]]] = []
        found = []
        for b in sorted(some, key=lambda b: (loose[b], turn * b)):
            singles, pairs = choices[b]
            best = 0, 0, []
            for given, tables in ((singles, (0, 1)), (pairs, (0,))):
                for size, items in given.items():
                    for table in tables:
                        gain = size - int(least[table, size])
                        if gain > best[0]:
                            best = gain, int(entry[table, size]), items
            if best[0]:
                other, taken = entries[best[1]]
                found.append((best[0], b, other, best[2], taken))
            for table, taken in ((0, {0: [], **singles}), (1, pairs)):
                for size, items in taken.items():
                    reach = slice(size + 1, size + loose[b] + 1)
                    better = least[table, reach] > size
                    least[table, reach][better] = size
                    entry[table, reach][better] = len(entries)
                    entries.append((b, items))
        steps, used = [], set()
        for step in reversed(found):
            if used.isdisjoint(step[1:3]):
                used.update(step[1:3])
                steps.append(step)
        if steps:
            return steps
    return []


_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document, tokenised and ended by ``end_id``, in sequences of ``room`` tokens at most.

    Only documents longer than a sequence are cut, into full pieces and a rest. Returns one row per
    piece: ``doc_id, piece, start`` (its document's tokens before it), ``length``, ``ids_crc32``
    (over little-endian unsigned 32-bit ids), ``sequence_id`` and ``offset`` in that sequence.

    Null and empty texts are one token long. Repeated rows are placed each. An empty table gives no
    rows; other columns are not read.

    Full pieces are sequences of their own. Rests are dealt to groups of bounded size by a hash of
    the ``doc_id`` and packed there; only lengths are shuffled, never tokens.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in chunks(batches):
            ids, counts = model.encode(batch.column("text").to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            number = -(-counts // room)
            row = np.repeat(np.arange(len(counts)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            start = piece * room
            length = np.minimum(room, counts[row] - start)
            begin = (np.cumsum(counts) - counts)[row] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            columns = [batch.column("doc_id").to_numpy()[row], piece.astype(np.int32), start, length, np.array(sums, dtype=np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_PIECES)

    def place(key: tuple[int], rests: pd.DataFrame) -> pd.DataFrame:
        rests = rests.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rests["length"].tolist()
        sequence, offset = np.zeros(len(rests), dtype=np.int64), np.zeros(len(rests), dtype=np.int64)
        for number, held in enumerate(pack(lengths, room)):
            ends = np.cumsum([lengths[i] for i in held])
            sequence[held] = number * groups + key[0]
            offset[held[1:]] = ends[:-1]
        return rests.drop(columns="group").assign(sequence_id=sequence, offset=offset)

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = materialize(rows.mapInArrow(cut, ddl))
    alone = -1 - F.monotonically_increasing_id()
    full = pieces.where(F.col("length") == room).select("*", alone.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rests = pieces.where(F.col("length") < room).withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    return full.unionByName(rests.groupBy("group").applyInPandas(place, f"{ddl}, sequence_id long, offset long"))
