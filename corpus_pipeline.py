"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept. Its result
is written as Parquet to the cluster's shared folder and read again, so a lost executor costs one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.llm.exact import exact_duplicates
from loomrec.llm.jobs import WORD_TOKENIZER, documents
from loomrec.llm.languages import UNDETERMINED, add_language, fit_languages
from loomrec.llm.near import near_duplicates
from loomrec.llm.packing import pack_documents
from loomrec.llm.private import masked, private_spans
from loomrec.llm.tokens import tokenizer_file
from loomrec.session import run_dir

#: Column names that no table has.
_SPANS, _LANGUAGE = "found private spans", "language of the text"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any letter go, as they have no language; a missing ``lang`` is filled in.

    The languages are learned from the rows that have a ``lang``. Where none has, no language can be told:
    texts with letters stay, without ``lang``.
    """
    found = add_language(docs, fit_languages(docs), _LANGUAGE)
    language, wordy = F.nullif(F.col(f"`{_LANGUAGE}`"), F.lit(UNDETERMINED)), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kept = found.where(language.isNotNull() | wordy)
    return kept.select([F.coalesce("lang", language).alias(c) if c == "lang" else F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts that differ in white space only, one document stays."""
    return docs.join(exact_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of texts that share 80 % of their five-word runs or more, the smallest id stays."""
    return docs.join(near_duplicates(docs, percent=80).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document stays; its personal data gives way to the name of its kind, as in ``<email>``."""
    found = private_spans(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id"]).withColumnRenamed("spans", _SPANS)
    text = F.when(F.col(_SPANS).isNull(), F.col("text")).otherwise(masked("text", _SPANS))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    joined = docs.join(found.select("doc_id", _SPANS), "doc_id", "left")
    return joined.select([new.get(c, F.col(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("languages", keep_known_languages),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("private data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; returns the result of the last."""
    folder = run_dir(spark, "pipeline")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
