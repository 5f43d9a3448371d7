"""Repeated byte strings, found over Burrows-Wheeler transforms, and their removal."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomrec.llm.hashing import byte_values, mix, sliding_min, window_hashes
from loomrec.llm.tokens import gather
from loomrec.llm.words import chunks, record_batch, text_rows
from loomrec.session import materialize

#: Bytes of the short strings whose least hash stands for a window.
ANCHOR_BYTES = 32
#: An anchor with more places than this has its windows counted one by one; the memory of a task
#: that sorts the contexts of one anchor follows from it.
FREQUENT = 1 << 14
#: Groups that the places of a frequent window are first dealt to.
SALTS = 64
#: Bytes of contexts that are sorted together.
BLOCK_BYTES = 1 << 20
#: Low bits of a hash that give way to the place it belongs to.
_PLACE = np.uint64(28)


def rotation_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The rotations of ``symbols`` (0 to 256) in the order of at least their first ``depth`` symbols."""
    n, known = len(symbols), 7
    key = np.zeros(n, dtype=np.int64)
    for k in range(known):
        key = key << 9 | np.roll(symbols, -k)
    while True:
        order = np.argsort(key, kind="stable")
        held = key[order]
        if known >= depth:
            return order
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], held[1:] != held[:-1]]))
        key = rank * n + np.roll(rank, -known)
        known *= 2


def unlike_neighbours(symbols: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each rotation in ``order`` differs from the one before it in the first ``depth`` symbols.

    Intervals of the order hold all rotations that begin with one string. Breadth first, every
    string is extended to the left by each symbol that the Burrows-Wheeler transform shows before
    it, so common prefixes come out by increasing length: the first interval to end at a place
    tells the length there. The search stops at ``depth``; what is left open is longer.
    """
    n = len(order)
    before = symbols[order - 1]
    by_symbol = np.argsort(before.astype(np.uint16), kind="stable")
    step = np.empty(n, dtype=np.int64)
    step[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    ends = np.zeros(n + 1, dtype=bool)
    ends[[0, n]] = True
    left, right = np.array([0]), np.array([n])
    for _ in range(depth):
        sizes = right - left
        inside = gather(left, sizes)
        first = inside[previous[inside] < np.repeat(left, sizes)]
        last = inside[following[inside] >= np.repeat(right, sizes)]
        left, right = np.sort(step[first]), np.sort(step[last]) + 1
        new = ~ends[right]
        left, right = left[new], right[new]
        if not len(right):
            break
        ends[right] = True
    return ends[:n]


def later_windows(contexts: list[bytes], docs: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of each ``size``-byte string in ``contexts`` that also starts earlier in one.

    Context i begins at byte ``starts[i]`` of document ``docs[i]``.
    """
    lengths = np.array([len(c) for c in contexts])
    data = np.frombuffer(b"\0".join([*contexts, b""]), dtype=np.uint8).astype(np.int64) + 1
    gaps = np.cumsum(lengths + 1) - 1
    data[gaps] = 0
    order = rotation_order(data, size)
    group = np.cumsum(unlike_neighbours(data, order, size))
    context = np.repeat(np.arange(len(contexts)), lengths + 1)[order]
    at = order + size <= gaps[context]
    order, group, context = order[at], group[at], context[at]
    doc, start = docs[context], starts[context] + order - (gaps - lengths)[context]
    ranked = np.lexsort((start, doc, group))
    later = ranked[1:][group[ranked[1:]] == group[ranked[:-1]]]
    return doc[later], start[later]


def _runs(doc: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows' byte ranges, those of neighbouring starts as one."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])) if len(doc) else np.zeros(0, int)
    return doc[new], start[new], start[np.append(new[1:], len(start)) - 1] + size if len(doc) else start


def _places(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window there, last window, anchor's hash."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    hashes = window_hashes(byte_values()[data], ANCHOR_BYTES)
    packed = hashes >> _PLACE << _PLACE | np.arange(len(hashes), dtype=np.uint64)
    at = (sliding_min(packed, size - ANCHOR_BYTES + 1) & np.uint64((1 << int(_PLACE)) - 1)).astype(np.int64)
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths) - lengths
    windows = gather(begins, np.maximum(lengths - size + 1, 0))
    text = np.repeat(np.arange(len(texts)), np.maximum(lengths - size + 1, 0))
    at = at[windows]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])])) if len(at) else np.zeros(0, int)
    last = np.append(new[1:], len(at))[: len(new)] - 1
    offset = begins[text[new]]
    return text[new], windows[new] - offset, windows[last] - offset, hashes[at[new]]


_SPANS = pa.schema(
    [("anchor", pa.int64()), ("window", pa.int64()), ("salt", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64())]
    + [("context", pa.binary())]
)
_FOUND = pa.schema(
    [("anchor", pa.int64()), ("window", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("later", pa.bool_())]
)
_KEPT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
    + [("kept", pa.binary()), ("kept_sha256", pa.string())]
)


def repeated_bytes(docs: DataFrame, size: int = 100) -> DataFrame:
    """One row per document: its bytes without those in strings that start earlier in the corpus.

    A byte of the UTF-8 text goes when a string of ``size`` bytes covers it that also starts in a
    document with a smaller ``doc_id``, or earlier in its own; overlapping strings count, and all
    are judged on the texts as given. Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal
    removed runs), ``kept`` (the other bytes, which may break a character) and its ``kept_sha256``.

    Null counts as empty; shorter texts lose nothing; repeated rows are treated as one document; an
    empty table gives no rows; other columns are not read.

    Equal strings hold the same anchor, their least-hashed ``ANCHOR_BYTES`` bytes, at the same
    place. The texts around anchors that occur twice meet in one task, anchor by anchor. Equal
    texts are settled there by order; the rest is searched by ``unlike_neighbours``. Windows of a
    very frequent anchor are dealt out by their own hash and a salt, and settled in two steps.
    """
    rows = text_rows(docs)

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row for each anchor of a chunk, so that an anchor in very many documents has few.
        for batch in chunks(batches):
            text, _, _, anchors = _places(batch.column("text").to_pylist(), size)
            order = np.argsort(anchors, kind="stable")
            held = anchors[order]
            new = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]])) if len(held) else np.zeros(0, int)
            ids = batch.column("doc_id").take(pa.array(text[order]))
            lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(held)).astype(np.int32)), ids)
            yield pa.RecordBatch.from_arrays([pa.array(held[new].view(np.int64)), lists], ["anchor", "doc_ids"])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents without shared anchors are left out here, not by the join: so both joins with the
        # texts are of one kind, and Spark shuffles the texts once for both.
        for batch in chunks(b.filter(b.column("anchors").is_valid()) for b in batches):
            texts = batch.column("text").to_pylist()
            shared, frequent = (batch.column(c).flatten().to_numpy().view(np.uint64) for c in ("anchors", "frequent"))
            text, first, last, anchors = _places(texts, size)
            often = np.isin(anchors, frequent)
            at = np.flatnonzero(np.isin(anchors, shared) & ~often)
            ids = batch.column("doc_id").to_numpy()
            context = [texts[t][a : b + size] for t, a, b in zip(text[at].tolist(), first[at].tolist(), last[at].tolist())]
            none = np.zeros(len(at), dtype=np.int64)
            columns = [anchors[at].view(np.int64), none, none.astype(np.int32), ids[text[at]], first[at], context]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SPANS)], schema=_SPANS)
            for run in np.flatnonzero(often).tolist():
                part = np.frombuffer(texts[text[run]][first[run] : last[run] + size], dtype=np.uint8)
                windows = window_hashes(byte_values()[part], size).view(np.int64)
                start, doc_id = np.arange(first[run], last[run] + 1), ids[text[run]]
                salt = mix(start.astype(np.uint64) + np.uint64(doc_id) * np.uint64(SALTS + 1)) % np.uint64(SALTS)
                same = [np.full(len(start), v) for v in (anchors[run : run + 1].view(np.int64)[0], doc_id)]
                columns = [same[0], windows, salt.astype(np.int32), same[1], start, [b""] * len(start)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SPANS)], schema=_SPANS)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def searched() -> pa.RecordBatch:
            contexts, ids, starts = zip(*block)
            doc, start, end = _runs(*later_windows(list(contexts), np.array(ids), np.array(starts), size), size)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc, start, doc, start, end, start >= 0)], schema=_FOUND)

        block, group, volume, before = [], [], 0, (None, None, None, None)
        for batch in batches:
            out = []
            for anchor, window, salt, doc_id, start, context in zip(*(c.to_pylist() for c in batch.columns)):
                key = (anchor, window, salt, context)
                if key == before:
                    out.append((doc_id, start, doc_id, start, start + (len(context) or size), True))
                    continue
                if not context:
                    out.append((anchor, window, doc_id, start, start + size, False))
                elif before[0] == anchor:
                    group.append((context, doc_id, start))
                else:
                    if len(group) > 1:
                        block += group
                        volume += sum(len(c) for c, _, _ in group)
                        if volume > BLOCK_BYTES:
                            yield searched()
                            block, volume = [], 0
                    group = [(context, doc_id, start)]
                before = key
            if out:
                yield record_batch(out, _FOUND)
        block += group if len(group) > 1 else []
        if block:
            yield searched()

    # Counted and joined where they lie, so they are found and shuffled once.
    anchors = rows.mapInArrow(anchor_rows, "anchor long, doc_ids array<long>").repartition("anchor")
    shared = anchors.groupBy("anchor").agg(F.sum(F.size("doc_ids")).alias("places")).where("places > 1")
    copies = rows.groupBy(F.md5("text").alias("digest"), F.length("text").alias("n")).agg(F.min("doc_id").alias("first_id"))
    copies = (
        rows.select("doc_id", F.md5("text").alias("digest"), F.length("text").alias("n"))
        .join(copies, ["digest", "n"])
        .where("doc_id > first_id")
        .select("doc_id", F.lit(True).alias("copy"))
        .distinct()
    )
    copies = materialize(copies)
    listed = (
        anchors.join(shared, "anchor")
        # A plain explode would filter this side alone, and the anchors would be shuffled twice.
        .withColumn("doc_id", F.explode_outer("doc_ids"))
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("places") > FREQUENT, F.col("anchor"))).alias("frequent"))
        .join(copies, "doc_id", "left_anti")
    )
    found = (
        rows.join(listed, "doc_id", "left")
        .mapInArrow(spans, "anchor long, window long, salt int, doc_id long, start long, context binary")
        .repartition("anchor", "window", "salt")
        .sortWithinPartitions("anchor", "window", "salt", "context", "doc_id", "start")
        .mapInArrow(settle, "anchor long, window long, doc_id long, start long, end long, later boolean")
    )
    # Windows of a frequent anchor come with one row for each salt; all but the first of these go too.
    # Rows that are settled have keys of their own, so no group has more rows than there are salts.
    place = F.struct("doc_id", "start")
    first = F.min(place).over(Window.partitionBy("anchor", "window", "later"))
    gone = found.withColumn("first", first).where(F.col("later") | (place > F.col("first")))
    gone = gone.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            out = []
            for doc_id, text, starts, ends, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if copy:
                    starts, ends = ([0], [len(text)]) if len(text) >= size else ([], [])
                depth = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(depth, np.array(starts or [], dtype=np.int64), 1)
                np.add.at(depth, np.array(ends or [], dtype=np.int64), -1)
                stays = np.cumsum(depth[:-1]) == 0
                kept = np.frombuffer(text, dtype=np.uint8)[stays].tobytes()
                spans = int(np.count_nonzero(np.diff(np.concatenate([[True], stays]).astype(np.int8)) == -1))
                out.append((doc_id, len(text), len(text) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            yield record_batch(out, _KEPT)

    return (
        rows.join(gone.join(copies, "doc_id", "full"), "doc_id", "left")
        .select("doc_id", "text", "starts", "ends", "copy")
        .mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    )
