"""Feed latency: how long ratings take from being given to landing in a delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.functions.fields import utc_day

# Ratings that land more than this many hours after they were given count as late arrivals.
LATE_HOURS = 72


def rating_arrival_lag(valid_ratings: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per UTC landing day: files, ratings, mean and max hours from ``rated_at`` to landing, late ratings.

    ``valid_ratings`` carries ``file_name`` and ``rated_at``; ratings without ``rated_at`` and
    files missing from the manifest are left out. The manifest has one row per file, so the
    join adds no rows.
    """
    landed = feed_files.where(F.col("feed") == "ratings").select("file_name", "landed_at")
    lag_hours = (F.col("landed_at").cast("double") - F.col("rated_at").cast("double")) / 3600.0
    joined = valid_ratings.where(F.col("rated_at").isNotNull()).select("file_name", "rated_at").join(landed, "file_name")
    return (
        joined.withColumn("lag_hours", lag_hours)
        .groupBy(utc_day("landed_at").alias("landed_day"))
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.count(F.lit(1)).alias("ratings"),
            F.avg("lag_hours").alias("mean_lag_hours"),
            F.max("lag_hours").alias("max_lag_hours"),
            F.count(F.when(F.col("lag_hours") > LATE_HOURS, 1)).alias("late_ratings"),
        )
    )
