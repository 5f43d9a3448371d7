"""Fill-in-the-middle training texts: documents cut into three parts and put in another order.

A unit is a word with the white space before it; white space at the end of a text is a unit of its
own. The ends of units are found and counted eight bytes at a time: a chunk of texts is viewed as
64-bit words, plain arithmetic marks the bytes that end a unit, and running bit counts lead to the
word, and then to the byte, where a given unit ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomrec.llm.words import chunks, record_batch, text_rows

#: Marks before the first, the last and the middle part.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred documents, how many are cut, and how many of these have the suffix first.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80


def _each(byte: int) -> np.uint64:
    """A word with ``byte`` in each place."""
    return np.uint64(byte * 0x0101010101010101)


_HIGH, _LOW, _ONES = _each(0x80), _each(0x7F), _each(1)


def white_bytes(words: np.ndarray) -> np.ndarray:
    """Sets the high bit of each byte that is a space or one of 0x09 to 0x0D, and no other bit.

    No sum of two bytes below 0x80 reaches the next byte, so all eight are tested at once.
    """
    low = words & _LOW
    from_tab = low + _each(0x80 - 0x09)
    past_return = low + _each(0x80 - 0x0E)
    not_space = (low ^ _each(0x20)) + _LOW
    return (from_tab & ~past_return | ~not_space) & ~words & _HIGH


class UnitEnds:
    """Where the units of several texts end.

    Each text starts at a whole word and has one space or more behind it, so its last word ends too.
    """

    def __init__(self, texts: list[bytes]):
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        data = np.frombuffer(b"".join(t.ljust(len(t) // 8 * 8 + 8) for t in texts), dtype="<u8")
        self.first = np.concatenate([[0], np.cumsum(self.sizes // 8 + 1)])
        white = white_bytes(data)
        following = white >> np.uint64(8)
        following[:-1] |= white[1:] << np.uint64(56)
        self.marks = ~white & following & _HIGH
        # White space at the end of a text is a unit: its last byte gets a mark that it has not yet.
        some = np.flatnonzero(self.sizes)
        last = self.sizes[some] - 1
        self.marks[self.first[some] + last // 8] |= np.uint64(0x80) << (last % 8 * 8).astype(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])

    def counts(self) -> np.ndarray:
        """The number of units of each text."""
        return np.diff(self.before[self.first])

    def after(self, units: np.ndarray) -> np.ndarray:
        """The number of bytes that the first ``units`` units of each text take."""
        wanted = self.before[self.first[:-1]] + units
        word = np.searchsorted(self.before, wanted, side="left") - 1
        word = np.maximum(word, 0)
        # Each byte of ``running`` counts the marks up to it; the place is the first that reaches the rest.
        running = (self.marks[word] >> np.uint64(7)) * _ONES
        rest = (wanted - self.before[word]).astype(np.uint64) * _ONES
        place = 8 - np.bitwise_count(((running | _HIGH) - rest) & _HIGH).astype(np.int64)
        return np.where(units > 0, (word - self.first[:-1]) * 8 + place + 1, 0)


def _draw(seed: int, place: int) -> Column:
    """The ``place``-th of the numbers below 2^32 that a document's id and ``seed`` give."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return F.coalesce(F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long"), F.lit(0))


_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
    + [("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def fill_in_middle(docs: DataFrame, seed: int = 42) -> DataFrame:
    """One row per row of ``docs`` with its text as the model is to see it: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the units of the text. It is cut after two of 0 to ``n`` units, drawn from ``seed`` and
    the ``doc_id``. The ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is, without lengths. Half of the texts stay plain, and all that are null,
    empty or hold one of the marks, so that :func:`restored` always gives the text back.

    Repeated rows give equal rows, an empty table none. A null ``doc_id`` draws zeros. Other columns are
    not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for batch in chunks(batches):
            texts = batch.column("text").to_pylist()
            ends = UnitEnds(texts)
            counts = ends.counts()
            one, two, whether, order = (batch.column(f"draw{i}").to_numpy() for i in range(4))
            cuts = one % (counts + 1), two % (counts + 1)
            first, second = ends.after(np.minimum(*cuts)), ends.after(np.maximum(*cuts))
            out = []
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), texts)):
                if whether[i] % 100 >= CUT_PERCENT or not text or any(m in text for m in marks):
                    out.append((doc_id, counts[i], "plain", None, None, text.decode()))
                    continue
                prefix, middle, suffix = (t.decode() for t in (text[: first[i]], text[first[i] : second[i]], text[second[i] :]))
                if order[i] % 100 < SUFFIX_FIRST_PERCENT:
                    form, shown = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
                else:
                    form, shown = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
                out.append((doc_id, counts[i], form, len(prefix), len(middle), shown))
            yield record_batch(out, _SCHEMA)

    rows = text_rows(docs, **{f"draw{i}": _draw(seed, i) for i in range(4)})
    return rows.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that :func:`fill_in_middle` was given, from the columns of its result."""
    parts = F.split(F.col(output), "|".join((PREFIX, SUFFIX, MIDDLE)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(F.col(form) == "psm", F.concat(first, middle, second))
        .when(F.col(form) == "spm", F.concat(second, middle, first))
        .otherwise(F.col(output))
    )
