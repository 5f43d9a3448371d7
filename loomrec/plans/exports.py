"""Rating text exports and synthetic rating generation from the feature feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.operators.generate import generate_ratings
from loomrec.plans.catalog import ratings
from loomrec.session import run_dir
from loomrec.sources import feeds
from loomrec.sources.tables import read_table
from loomrec.sources.text import read_rating_text, rating_line, write_rating_lines, write_ratings

DRAWS = 88


def _valid_feature_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    users = feeds.classify_user_feature_lines(read_table(spark, data_dir, "user_feature_lines").select("seq", "line"))
    items = feeds.classify_item_feature_lines(read_table(spark, data_dir, "item_feature_lines").select("seq", "line"))
    valid = F.col("reason").isNull()
    return (
        users.where(valid).select("seq", "user_id", "id_text"),
        items.where(valid).select("seq", "item_id", "id_text"),
    )


def generate_ratings_job(spark: SparkSession, data_dir: str, n: int = DRAWS, seed: int = 0) -> DataFrame:
    """``n`` random ratings: a random valid user line, item line and whole score 1-5 per draw."""
    users, items = _valid_feature_lines(spark, data_dir)
    return generate_ratings(spark, users, items, n, seed).select("draw", "user_id", "item_id", "rating")


def generate_and_export_ratings_job(
    spark: SparkSession, data_dir: str, out_path: str | None = None, n: int = DRAWS, seed: int = 0
) -> DataFrame:
    """Draw ratings and write them as a headerless ratings text folder; return the written lines.

    Ids are written as they appear in the drawn lines' names, zero padding kept; earlier output
    at ``out_path`` is replaced.
    """
    path = out_path or f"{run_dir(spark, 'generate_and_export_ratings')}/ratings"
    users, items = _valid_feature_lines(spark, data_dir)
    draws = generate_ratings(spark, users, items, n, seed)
    write_rating_lines(
        draws.select(rating_line(F.col("user_text"), F.col("item_text"), F.col("rating").cast("int")).alias("line")),
        path,
    )
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_rating_file_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the valid ratings as headerless text and return the folder read back by the ratings rule."""
    path = out_path or f"{run_dir(spark, 'export_rating_file')}/ratings"
    write_ratings(ratings(spark, data_dir), path)
    return read_rating_text(spark, path)


# The rows read back from an export equal the valid ratings' (user_id, item_id, rating).
EXPORT_RATING_FILE_SQL = f"SELECT user_id, item_id, rating FROM ({feeds.VALID_RATINGS_SQL})"
