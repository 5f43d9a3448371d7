"""Data-quality reports over the raw feeds: bad lines, feature vector health, file manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.functions.vectors import is_zero
from loomrec.operators.aggregates import current_features


def quarantine_report(classified: dict[str, DataFrame]) -> DataFrame:
    """Bad lines per (feed, reason): ``feed, reason, lines, files``.

    ``classified`` maps a feed name to its classified lines (with ``file_name`` and ``reason``).
    """
    frames = [
        df.where(F.col("reason").isNotNull()).select(F.lit(feed).alias("feed"), "reason", "file_name")
        for feed, df in classified.items()
    ]
    bad = frames[0]
    for f in frames[1:]:
        bad = bad.unionByName(f)
    return bad.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


def feature_vector_validation(feed: str, classified: DataFrame, id_col: str) -> DataFrame:
    """One row for a feature feed: line counts, repeated and changed ids, zero current vectors."""
    lines = classified.agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_lines"),
    )
    valid = classified.where(F.col("reason").isNull()).select("seq", id_col, "features")
    per_id = valid.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("features") != F.max("features")).alias("changed"),
        F.max_by("features", "seq").alias("current"),
    )
    ids = per_id.agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_ids"),
        F.count(F.when((F.col("n") > 1) & F.col("changed"), 1)).alias("changed_ids"),
        F.count(F.when(is_zero(F.col("current")), 1)).alias("zero_vectors"),
    )
    both = lines.unionByName(ids, allowMissingColumns=True)
    return both.agg(
        F.lit(feed).alias("feed"),
        *[F.max(c).cast("bigint").alias(c) for c in
          ("valid_lines", "bad_lines", "distinct_ids", "repeated_ids", "changed_ids", "zero_vectors")],
    ).select(
        "feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                  ("valid_lines", "bad_lines", "distinct_ids", "repeated_ids", "changed_ids", "zero_vectors")]
    )


def validate_feed_manifest(feed_files: DataFrame, line_tables: dict[str, DataFrame]) -> DataFrame:
    """Actual line count of every delivered file against the count its producer declared.

    ``line_tables`` maps a feed name (``ratings`` ...) to its line table. Returns
    ``file_name, feed, landed_at, declared_lines, actual_lines, status`` for every file found
    in the manifest or in any line table; status is ``unlisted``, ``undeclared``, ``ok``,
    ``short`` (declared exceeds actual) or ``long``.
    """
    counted = None
    for feed, lines in line_tables.items():
        c = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).withColumn("line_feed", F.lit(feed))
        counted = c if counted is None else counted.unionByName(c)
    manifest = feed_files.select("file_name", "feed", "landed_at", "declared_lines").withColumn("_listed", F.lit(True))
    joined = manifest.join(counted, "file_name", "full_outer")
    per_file = joined.groupBy("file_name").agg(
        F.first("feed", ignorenulls=True).alias("m_feed"),
        F.first("landed_at", ignorenulls=True).alias("landed_at"),
        F.first("declared_lines", ignorenulls=True).alias("declared_lines"),
        F.max("_listed").alias("_listed"),
        F.min("line_feed").alias("first_line_feed"),
        F.collect_list(F.struct("line_feed", "n")).alias("_counts"),
    )
    feed = F.coalesce(F.col("m_feed"), F.col("first_line_feed"))
    actual = F.aggregate(
        F.filter("_counts", lambda x: x["line_feed"] == F.col("feed")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x["n"],
    )
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("declared_lines") == F.col("actual_lines"), "ok")
        .when(F.col("declared_lines") > F.col("actual_lines"), "short")
        .otherwise("long")
    )
    return (
        per_file.withColumn("feed", feed)
        .withColumn("actual_lines", actual)
        .select("file_name", "feed", "landed_at", "declared_lines", "actual_lines", status.alias("status"))
    )


def current_zero_ids(features: DataFrame, id_col: str) -> DataFrame:
    """Ids whose current vector is all zeros (their similarities are null)."""
    return current_features(features, id_col).where(is_zero(F.col("features"))).select(id_col)
