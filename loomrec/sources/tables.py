"""Access to the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("rating_lines", "item_feature_lines", "user_feature_lines", "score_requests", "feed_files")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Spark prunes columns and pushes filters into the scan.

    A row group is read by one task. ``spark.sql.files.maxPartitionBytes`` sets how many of them a
    task reads, so feeds are best written with row groups of some tens of megabytes.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
