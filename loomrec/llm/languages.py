"""Languages of texts as mixtures, estimated from letter triples by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loomrec.llm.words import chunks, record_batch, text_rows

#: Letter triples are hashed to so many counters.
TRIPLES = 1 << 14
#: Labelled documents of each language that the counts are taken from, at most about; more change them little.
TRAINING_ROWS = 15_000
ITERATIONS = 12
#: What another language in a text must gain, in units of ``log(words)``.
PENALTY = 2.0
UNDETERMINED = "und"

_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], dtype=np.uint8)


def letter_triples(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Triples of neighbouring bytes in words of letters, and where words begin, end and texts begin.

    A word's triples reach one byte over both its ends. ASCII signs and digits part words.
    """
    data = _LETTERS[np.frombuffer(b"  ".join([b"", *texts, b""]), dtype=np.uint8)]
    edges = np.flatnonzero((data[1:] == 32) != (data[:-1] == 32)) + 1
    wide = data.astype(np.uint32)
    code = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]
    triples = code * np.uint32(2654435761) >> np.uint32(32 - TRIPLES.bit_length() + 1)
    begins = np.cumsum([2, *(len(t) + 2 for t in texts)])
    return triples, edges[0::2] - 1, edges[1::2] - 1, np.searchsorted(edges[0::2], begins)


@dataclass
class LanguageModel:
    """Log-likelihood of each triple in each language."""

    languages: list[str]
    logs: np.ndarray


def fit_languages(docs: DataFrame, most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Count letter triples by ``lang`` over the rows that have one.

    All rows of a rare language are used. Of a language with more than ``most_rows`` about as many are,
    chosen by a hash of the ``doc_id``. The model is as large as the number of languages, whatever the corpus.
    """
    labelled = docs.where("lang is not null")
    # One row a language, as the model has.
    share = labelled.groupBy(F.col("lang").alias("of")).agg((F.lit(most_rows) / F.count("*")).alias("share"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    labelled = labelled.join(F.broadcast(share), (F.col("lang") == F.col("of")) & (place < F.col("share")), "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in chunks(batches):
            by_language: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                triples, *_ = letter_triples(texts)
                counts[lang] = counts.get(lang, 0) + np.bincount(triples, minlength=TRIPLES)
        for lang, values in counts.items():
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(values[at])], ["lang", "triple", "n"])

    counted = text_rows(labelled, lang=F.col("lang").cast("string")).mapInArrow(count, "lang string, triple long, n long")
    rows = counted.groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((TRIPLES, len(languages)), 0.5)
    counts[rows["triple"], np.searchsorted(languages, rows["lang"])] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numbers such as ½ and Ⅷ are not."""
    return any(map(str.isalpha, text))


def mixtures(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """The share of each language in the words of each text; zeros for a text without words.

    Shares are fitted for the likeliest language, then with the next likeliest ones as long as each raises
    the likelihood by more than its penalty.
    """
    triples, starts, ends, first = letter_triples(texts)
    scores = np.empty((len(starts), len(model.languages)))
    for language in range(len(model.languages)):
        sums = np.concatenate([[0], np.cumsum(model.logs[triples, language], dtype=np.float64)])
        scores[:, language] = sums[ends] - sums[starts]
    some = np.flatnonzero(np.diff(first))
    out = np.zeros((len(texts), len(model.languages)))
    if not len(some) or not model.languages:
        return out
    scores -= scores.max(axis=1, keepdims=True)
    likely = np.exp(np.maximum(scores, -30))
    words = np.diff(np.append(first[some], len(likely)))

    def fit(likely: np.ndarray, words: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins = np.cumsum(words) - words
        for _ in range(ITERATIONS):
            parts = likely * np.repeat(shares, words, axis=0)
            parts /= parts.sum(axis=1, keepdims=True)
            shares = np.add.reduceat(parts, begins) / words[:, None]
        chance = (likely * np.repeat(shares, words, axis=0)).sum(axis=1)
        return shares, np.add.reduceat(np.log(np.maximum(chance, 1e-300)), begins)

    start, _ = fit(likely, words, np.full((len(some), len(model.languages)), 1 / len(model.languages)))
    rank = np.argsort(np.argsort(-start, axis=1, kind="stable"), axis=1)
    best = np.full(len(some), -np.inf)
    for number in range(1, len(model.languages) + 1):
        allowed = np.where(rank < number, np.maximum(start, 1e-6), 0)
        shares, chance = fit(likely, words, allowed / allowed.sum(axis=1, keepdims=True))
        chance -= PENALTY * (number - 1) * np.log(words + 1)
        better = chance > best
        if not better.any():
            break
        # Only texts that gained by this language are tried with another.
        likely = likely[np.repeat(better, words)]
        some, words, start, rank, best = (values[better] for values in (some, words, start, rank, chance))
        out[some] = shares[better]
    return out


def named(texts: list[bytes], model: LanguageModel) -> Iterator[tuple[str, float, list[str], list[float]]]:
    """Each text's main language and its share, then all its languages and shares, the largest first."""
    for text, shares in zip(texts, mixtures(texts, model)):
        found = np.argsort(-shares, kind="stable")[: np.count_nonzero(shares)] if has_letter(text.decode()) else []
        names, values = [model.languages[i] for i in found], [float(shares[i]) for i in found]
        yield (names[0], min(values[0], 1.0), names, values) if names else (UNDETERMINED, 0.0, [], [])


_NAMED = pa.schema(
    [("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())]
    + [("languages", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))]
)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of every text: ``doc_id, lang_pred, score, languages, shares``.

    ``languages`` lists those the text mixes, the largest share first; ``lang_pred`` is the first
    and ``score`` its share. A text that is null or has no letter gets ``und``, score 0 and empty
    lists, as does every text if the model knows no language. Repeated rows get a row each; an
    empty table gives none. Only ``doc_id`` and ``text`` are read.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = named(batch.column("text").to_pylist(), model)
            yield record_batch([(i, *row) for i, row in zip(batch.column("doc_id").to_pylist(), rows)], _NAMED)

    return text_rows(docs).mapInArrow(name, "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>")


def add_language(docs: DataFrame, model: LanguageModel, column: str) -> DataFrame:
    """``docs`` with the main language of each text, as :func:`identify_languages` gives it, in a new ``column``.

    No row is shuffled or matched by its id, so repeated rows stay as they are.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            found = pa.array([row[0] for row in named(texts, model)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, column])

    return docs.mapInArrow(name, StructType([*docs.schema.fields, StructField(column, StringType())]))
