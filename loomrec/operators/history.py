"""Ratings joined with the vector that their item had when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task may have to order for one item. ``seq`` never repeats, so a stretch of so many
# values holds no more rows.
STRETCH = 1_000_000


def ratings_with_vector_at_arrival(ratings: DataFrame, features: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Every row of ``ratings`` with its item's vector of greatest ``seq`` below its own.

    ``ratings`` holds ``seq, user_id, item_id, rating`` and ``features`` ``seq, item_id, features``; ``seq`` is
    one order over both and never repeats. Returns ``seq, user_id, item_id, rating, vector_seq, features``;
    the last two are null where no vector had arrived.

    The order is cut into stretches, so that a bestseller is spread over many tasks. Within a stretch a
    window carries each vector on to the ratings after it. Ratings before the first vector of their
    stretch take the last one of an earlier stretch, found among one row for each item and stretch.
    """
    at = F.expr(f"seq div {stretch}").alias("stretch")
    vector = F.struct(F.col("seq").alias("vector_seq"), "features")
    given = ratings.select("item_id", at, "seq", "user_id", "rating", F.lit(True).alias("is_rating"))
    arrived = features.select("item_id", at, "seq", vector.alias("vector"))
    rows = given.unionByName(arrived, allowMissingColumns=True)

    before = Window.partitionBy("item_id", "stretch").orderBy("seq")
    carried = rows.withColumn("vector", F.last("vector", ignorenulls=True).over(before)).where("is_rating")

    # The last vector of each stretch, and the stretches that have ratings; few rows for any item.
    ends = rows.groupBy("item_id", "stretch").agg(F.max("vector").alias("vector"))
    earlier = Window.partitionBy("item_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("item_id", "stretch", F.last("vector", ignorenulls=True).over(earlier).alias("start"))

    found = F.coalesce("vector", "start")
    return carried.join(starts, ["item_id", "stretch"], "left").select(
        "seq", "user_id", "item_id", "rating", found["vector_seq"].alias("vector_seq"), found["features"].alias("features")
    )
