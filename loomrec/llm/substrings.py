"""Removal of passages that an earlier document already holds, found by Rabin-Karp window hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.llm.hashing import sliding_min, window_hashes
from loomrec.llm.words import chunks, record_batch, split_words, text_rows

_KEPT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("kept_text", pa.string()),
        ("kept_sha256", pa.string()),
    ]
)
#: Words of the short runs whose least hash stands for a window.
ANCHOR_WORDS = 10


def _windows(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Of every window inside one text: the text's number, its first word there, hash and anchor."""
    words = split_words(texts)
    hashes = window_hashes(words.hashes, size)
    short = min(ANCHOR_WORDS, size)
    anchors = sliding_min(window_hashes(words.hashes, short), size - short + 1)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))[: len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + size <= words.first[text_of + 1])
    text_of = text_of[at]
    return text_of, at - words.first[text_of], hashes[at], anchors[at]


def repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per document: its words without those that an earlier document already has in a run.

    A word goes when a window of ``window`` consecutive words covers it whose word sequence also
    starts in a document with a smaller ``doc_id``; windows are judged on the texts as given.
    Returns ``doc_id, n_words, n_removed, spans`` (maximal removed runs as word numbers, end
    exclusive), ``kept_text`` (kept words joined by one space) and its ``kept_sha256``.

    Null, empty and white texts have no words and lose none; texts shorter than a window lose
    none. Repeated rows are treated as one document. Other columns are not read.

    Each window has an anchor, the least hash of the ten-word runs in it. Equal windows have equal
    anchors, so only windows whose anchor occurs in two documents can repeat, and only those are
    counted one by one. Of exact copies, the first document's windows stand for all.
    """
    rows = text_rows(docs)

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            text_of, _, _, anchors = _windows(batch.column("text").to_pylist(), window)
            new = np.ones(len(anchors), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text_of[1:] != text_of[:-1])
            ids = batch.column("doc_id").to_numpy()[text_of[new]]
            yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), pa.array(ids)], ["anchor", "doc_id"])

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents without shared anchors are left out here, not by the join: so both joins with
        # the texts are of one kind, and Spark shuffles the texts once for both.
        for batch in chunks(b.filter(b.column("anchors").is_valid()) for b in batches):
            text_of, starts, hashes, anchors = _windows(batch.column("text").to_pylist(), window)
            lists = batch.column("anchors")
            shared = lists.flatten().to_numpy().view(np.uint64)
            at = np.flatnonzero(np.isin(anchors, shared))
            ids = batch.column("doc_id").to_numpy()[text_of[at]]
            columns = [pa.array(hashes[at].view(np.int64)), pa.array(anchors[at].view(np.int64)), pa.array(ids), pa.array(starts[at].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "anchor", "doc_id", "start"])

    copies = rows.groupBy(F.md5("text").alias("digest"), F.length("text").alias("n")).agg(F.min("doc_id").alias("first_id"))
    copies = (
        rows.select("doc_id", F.md5("text").alias("digest"), F.length("text").alias("n"))
        .join(copies, ["digest", "n"])
        .where("doc_id > first_id")
        .select("doc_id", F.lit(True).alias("copy"))
        .distinct()
    )
    anchors = rows.mapInArrow(anchor_rows, "anchor long, doc_id long")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    listed = anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    listed = listed.join(copies, "doc_id", "left_anti")
    windows = rows.join(listed, "doc_id", "left").mapInArrow(
        window_rows, "hash long, anchor long, doc_id long, start int"
    )
    first = windows.groupBy("hash", "anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeats = (
        windows.join(first.select("hash", "anchor", "low"), ["hash", "anchor"])
        .where("doc_id > low")
        .groupBy("doc_id")
        .agg(F.collect_set("start").alias("starts"))
    )
    marks = repeats.join(copies, "doc_id", "full")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = batch.column("text").to_pylist()
            words = split_words(texts)
            out = []
            marks = zip(batch.column("doc_id").to_pylist(), batch.column("starts").to_pylist(), batch.column("copy").to_pylist())
            for i, (doc_id, starts, copy) in enumerate(marks):
                begin, end = words.first[i], words.first[i + 1]
                n = int(end - begin)
                starts = range(max(0, n - window + 1)) if copy else starts or []
                edges = np.zeros(n + 1, dtype=np.int64)
                at = np.fromiter(starts, dtype=np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                gone = np.cumsum(edges[:n]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                kept = begin + np.flatnonzero(~gone)
                text = b" ".join([words.joined[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())])
                spans = [{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()]
                out.append((doc_id, n, int(gone.sum()), spans, text.decode("utf-8", "replace"), hashlib.sha256(text).hexdigest()))
            yield record_batch(out, _KEPT)

    return rows.join(marks, "doc_id", "left").mapInArrow(
        keep,
        "doc_id long, n_words long, n_removed long, spans array<struct<start: int, end: int>>, kept_text string, kept_sha256 string",
    )
