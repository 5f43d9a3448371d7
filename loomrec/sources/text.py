"""Headerless ``user,item,rating`` text files: the format the ratings feed is delivered in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.sources.feeds import (
    ITEM_DIMENSION,
    USER_DIMENSION,
    classify_rating_lines,
    read_item_features,
    read_ratings,
    read_user_features,
)


def rating_line(user: F.Column, item: F.Column, rating: F.Column) -> F.Column:
    """``user,item,rating`` joined by commas with no quoting."""
    return F.concat_ws(",", user.cast("string"), item.cast("string"), rating.cast("string"))


def write_rating_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` frame as a folder of text files, replacing earlier output."""
    lines.select("line").write.mode("overwrite").text(path)


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Write ``user_id, item_id, rating`` rows as headerless text; doubles keep their exact value."""
    write_rating_lines(
        ratings.select(rating_line(F.col("user_id"), F.col("item_id"), F.col("rating")).alias("line")), path
    )


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of rating text with the ratings feed rule: ``user_id, item_id, rating`` per valid line."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return (
        classify_rating_lines(lines)
        .where(F.col("reason").isNull())
        .select("user_id", "item_id", "rating")
    )


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a folder (or file) of feed text: ``seq, file_name, line``.

    ``seq`` follows the order Spark lists the files in and then the position of the line within
    its file (``monotonically_increasing_id`` grows with the partition index and within a
    partition), so "the later line wins" keeps its meaning for text input. It is reproducible
    as long as the files do not change.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("seq"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def read_ratings_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """Valid ratings of a text feed: ``seq, user_id, item_id, rating, rated_at`` (``rated_at`` null)."""
    return read_ratings(read_feed_lines(spark, path).withColumn("rated_at", F.lit(None).cast("timestamp")))


def read_item_features_text(spark: SparkSession, path: str, dimension: int = ITEM_DIMENSION) -> DataFrame:
    """Valid item feature lines of a text feed: ``seq, item_id, features``."""
    return read_item_features(read_feed_lines(spark, path), dimension)


def read_user_features_text(spark: SparkSession, path: str, dimension: int = USER_DIMENSION) -> DataFrame:
    """Valid user feature lines of a text feed: ``seq, user_id, features``."""
    return read_user_features(read_feed_lines(spark, path), dimension)
