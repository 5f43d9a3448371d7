"""Corpus jobs over the ``documents`` and ``embeddings`` tables of a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.llm.bpe import code_digests
from loomrec.llm.centroids import cluster_vectors
from loomrec.llm.exact import exact_duplicates
from loomrec.llm.fingerprints import fingerprint_documents
from loomrec.llm.infilling import fill_in_middle, restored
from loomrec.llm.languages import fit_languages, identify_languages
from loomrec.llm.near import near_duplicates
from loomrec.llm.packing import pack_documents
from loomrec.llm.private import KINDS, private_spans, span_list
from loomrec.llm.products import top_products
from loomrec.llm.substrings import repeated_words
from loomrec.llm.suffixes import repeated_bytes
from loomrec.llm.token_files import read_token_index, write_token_files
from loomrec.llm.tokens import tokenizer_file
from loomrec.session import materialize, run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table: ``vec_id, embedding, label``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that start earlier in the corpus."""
    return repeated_bytes(documents(spark, data_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each set of texts that differ in white space only."""
    return exact_duplicates(documents(spark, data_dir))


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, with its likeness to an edited text and to the next document."""
    return fingerprint_documents(documents(spark, data_dir))


def repeated_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages that earlier documents hold."""
    return repeated_words(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", "kept_sha256")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token id files and list each document's place in them, read back."""
    path = run_dir(spark, "token_files")
    write_token_files(documents(spark, data_dir), path, tokenizer_file(BYTE_TOKENIZER))
    return read_token_index(spark, path)


def private_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, lambda kind: F.when(kind == F.lit(k), 1)))).cast("long").alias(f"n_{k}") for k in KINDS]
    base = F.sha2(span_list("base"), 256).alias("base_sha256")
    return private_spans(documents(spark, data_dir)).select("doc_id", *counts, base, span_list("spans").alias("spans"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word runs."""
    return near_duplicates(documents(spark, data_dir))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones.

    ``held_out`` marks the last quarter, chosen by a checksum of the ``doc_id``, on which the
    accuracy can be measured.
    """
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    named = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    return code_digests(documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER))


def pack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by exact inner product."""
    vectors = embeddings(spark, data_dir)
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with checksums of the new and the restored text."""
    cut = fill_in_middle(documents(spark, data_dir))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector after ten rounds of k-means with eight centroids, and how close clusters are."""
    assigned, centroids = cluster_vectors(embeddings(spark, data_dir))
    assigned = materialize(assigned)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row a cluster, and there are eight.
    by_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = by_cluster.agg(F.sum("cluster_inertia").alias("inertia"))
    sums = by_cluster.join(F.broadcast(total)).join(named, "cluster")
    return assigned.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
