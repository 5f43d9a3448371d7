"""Exact duplicates: equal texts grouped by a 128-bit content hash and by their bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: the document that stands for all texts equal to its own.

    Texts are equal when they are identical after deleting ASCII white space. Of equal texts the
    one with the most characters as given stays, then the smallest ``doc_id``. Returns ``doc_id,
    keep_id, group_size, kept, text_sha256`` (of the text without white space).

    Null and empty texts form one group. Repeated rows count as members, and those that carry the
    kept id all stay. An empty table gives no rows; other columns of ``docs`` are not read.

    The grouping key holds the text behind its ``digest``, so texts with the same digest but other
    bytes stay apart; copies are combined before the shuffle, however many there are.
    """
    given = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(given, "[\\x20\\x09-\\x0D]+", "")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(given).alias("n_chars"), bare.alias("bare"))
    rows = rows.withColumn("digest", digest("bare"))
    groups = (
        rows.groupBy("digest", "bare", "n_chars")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("least_id"))
        .select("digest", F.sha2("bare", 256).alias("text_sha256"), "n_chars", "size", "least_id")
        .groupBy("digest", "text_sha256")
        .agg(
            F.sum("size").alias("group_size"),
            F.min(F.struct((-F.col("n_chars")).alias("n"), "least_id")).getField("least_id").alias("keep_id"),
        )
    )
    members = rows.select("doc_id", "digest", F.sha2("bare", 256).alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
