"""Token id files: shards of concatenated ids with Elias-Fano coded document boundaries."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomrec.llm.tokens import encoder
from loomrec.llm.words import chunks, record_batch

#: Ones between two samples of the select structure.
SAMPLE = 256
#: Bytes of text whose ids make one shard; a longer document has a shard of its own.
SHARD_TEXT = 1 << 20


@dataclass
class EliasFano:
    """A non-decreasing list of numbers in about ``2 + log2(greatest / count)`` bits each.

    The low bits of each number are packed side by side. The high parts are coded in unary: number
    i sets bit ``high + i``. Stored samples of the set bits' places find any of them after a short scan.
    """

    count: int
    shift: int
    low: bytes
    high: bytes
    samples: bytes
    _section: tuple[int, list[int]] = (-1, [])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        count = len(values)
        shift = max(0, int(values[-1]).bit_length() - count.bit_length()) if count else 0
        low = values[:, None] >> np.arange(shift, dtype=np.uint64) & np.uint64(1)
        places = (values >> np.uint64(shift)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, dtype=np.uint8)
        high[places] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(count, shift, pack(low), pack(high), places[::SAMPLE].astype("<i8").tobytes())

    def _places(self, sample: int) -> list[int]:
        """Places of the set bits from one sample to the next; the last section asked for is kept."""
        if self._section[0] != sample:
            near = np.frombuffer(self.samples, dtype="<i8")[sample : sample + 2].tolist()
            start, stop = near[0], near[1] if len(near) == 2 else len(self.high) * 8
            part = np.frombuffer(self.high[start >> 3 : (stop + 7) >> 3], dtype=np.uint8)
            ones = np.flatnonzero(np.unpackbits(part, bitorder="little")[start & 7 :])
            self._section = sample, (start + ones).tolist()
        return self._section[1]

    def __getitem__(self, i: int) -> int:
        """Number i, read from its low bits and the high bits between two samples."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        high = self._places(i // SAMPLE)[i % SAMPLE] - i
        bit = i * self.shift
        low = int.from_bytes(self.low[bit >> 3 : (bit + self.shift + 7) >> 3], "little") >> (bit & 7)
        return high << self.shift | low & (1 << self.shift) - 1


_SHARD = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]
    + [("id_bytes", pa.int32()), ("ids", pa.binary()), ("doc_ids", pa.binary())]
    + [("first_doc", pa.int64()), ("last_doc", pa.int64())]
    + [("shift", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())]
)
_SHARD_DDL = (
    "part int, shard int, start long, n_docs long, n_ids long, id_bytes int, ids binary, doc_ids binary, "
    "first_doc long, last_doc long, shift int, low binary, high binary, samples binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode all texts in ascending ``doc_id`` order, ``end_id`` after each, and write them to ``path``.

    Parquet carries the shards: a row holds the little-endian ids of neighbouring documents (two
    bytes each where the vocabulary allows it), their ``doc_id`` values and the Elias-Fano coded
    ends of the documents in the id array, with samples for its select structure. ``part`` and ``shard`` order the rows, ``start`` counts
    the ids before a shard in its part.

    Null counts as empty: such a document has the end id alone. Repeated rows are written as often as
    they occur; other columns are not read. An empty table writes no shard.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, shard, start = TaskContext.get().partitionId(), 0, 0
        model = encoder(tokenizer)
        wide = model.tokenizer.get_vocab_size() > 1 << 16
        for batch in chunks(batches, SHARD_TEXT):
            ids, lengths = model.encode(batch.column("text").to_pylist())
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id).astype("<u4" if wide else "<u2")
            bounds = EliasFano.of(ends + np.arange(1, len(ends) + 1))
            docs = batch.column("doc_id").to_numpy().astype("<i8")
            index = (int(docs[0]), int(docs[-1]), bounds.shift, bounds.low, bounds.high, bounds.samples)
            yield record_batch([(part, shard, start, len(ends), len(ids), ids.itemsize, ids.tobytes(), docs.tobytes(), *index)], _SHARD)
            shard, start = shard + 1, start + len(ids)

    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _SHARD_DDL).write.option(
        "compression", "zstd"
    ).parquet(path)


_ENTRIES = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def _bounds(row: dict) -> EliasFano:
    return EliasFano(row["n_docs"], row["shift"], row["low"], row["high"], row["samples"])


def read_document_ids(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """The ids of one document of the files at ``path``, end id included: ``doc_id, ids``.

    Only shards whose range holds the document are read, and only its own bounds are decoded. A repeated
    document gives a row for each copy, an unknown one none.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds, ids = _bounds(row), np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}")
                for i in np.flatnonzero(np.frombuffer(row["doc_ids"], dtype="<i8") == doc_id).tolist():
                    found = ids[bounds[i - 1] if i else 0 : bounds[i]].tolist()
                    yield record_batch([(doc_id, found)], pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    shards = spark.read.schema(_SHARD_DDL).parquet(path)
    return shards.where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc"))).mapInArrow(pick, "doc_id long, ids array<long>")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: where its ids lie and their checksum.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` (end id included) and
    ``ids_crc32`` over the ids as little-endian unsigned 32-bit integers.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}").astype("<u4")
                bounds = _bounds(row)
                ends = np.array([bounds[i] for i in range(bounds.count)], dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                doc_ids = np.frombuffer(row["doc_ids"], dtype="<i8")
                part = np.full(len(ends), row["part"], dtype=np.int32)
                columns = [part, doc_ids, starts + row["start"], ends - starts, np.array(sums, dtype=np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_ENTRIES)

    shards = spark.read.schema(_SHARD_DDL).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    found = shards.mapInArrow(entries, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
