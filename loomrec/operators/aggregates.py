"""Rating aggregates: current ratings, item means, rating maps, counts and profiles.

All of them group with map-side partial aggregation, so a hot key (a shared guest account, a
bestseller item) is combined within each partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.sources.feeds import latest_by_key


def pair_summary(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): the latest row's ``rating, rated_at, seq``, plus ``n_rows`` and ``rating_sum``.

    ``seq`` is unique, so each ``max_by`` picks the same row; keeping every buffer fixed-width
    lets Spark use a hash aggregate with map-side combining. Item means follow from the pair
    sums (see :func:`item_mean_from_pairs`), so one shuffle of the ratings serves both.
    """
    return ratings.groupBy("user_id", "item_id").agg(
        F.max_by("rating", "seq").alias("rating"),
        F.max_by("rated_at", "seq").alias("rated_at"),
        F.max("seq").alias("seq"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("rating").alias("rating_sum"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating of each (user, item) pair: the valid row with the greatest ``seq`` wins.

    Columns: ``user_id, item_id, rating, rated_at, seq, n_rows``; ``rated_at`` plays no part in
    the choice, and ``n_rows`` counts every valid row of the pair.
    """
    return pair_summary(ratings).drop("rating_sum")


def item_mean_from_pairs(pairs: DataFrame) -> DataFrame:
    """Item means over all rating rows, from the per-pair sums of :func:`pair_summary`."""
    return pairs.groupBy("item_id").agg(
        (F.sum("rating_sum") / F.sum("n_rows")).alias("mean_rating"), F.sum("n_rows").alias("n_rows")
    )


def item_mean_rating(ratings: DataFrame) -> DataFrame:
    """Mean rating of each item over all of its rows, repeats included: ``item_id, mean_rating, n_rows``."""
    return ratings.groupBy("item_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_rows")
    )


def _rating_map(latest: DataFrame, key: str, other: str) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct(F.col(other), F.col("rating"))))
    return latest.groupBy(key).agg(F.map_from_entries(entries).alias("ratings"))


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Per user, a map from each rated item to the latest rating of that pair.

    Pairs are reduced to their latest row first, so the map never sees a repeated key, and each
    map holds at most one entry per catalogue item.
    """
    return _rating_map(latest_ratings(ratings), "user_id", "item_id")


def ratings_by_item(ratings: DataFrame) -> DataFrame:
    """Per item, a map from each user who rated it to the latest rating of that pair."""
    return _rating_map(latest_ratings(ratings), "item_id", "user_id")


def catalog_counts(user_features: DataFrame, item_features: DataFrame) -> DataFrame:
    """One row: the numbers of valid user and item feature rows (an id counts once per row)."""
    sides = user_features.select(F.lit("user").alias("side")).unionByName(
        item_features.select(F.lit("item").alias("side"))
    )
    return sides.agg(
        F.count(F.when(F.col("side") == "user", 1)).alias("num_users"),
        F.count(F.when(F.col("side") == "item", 1)).alias("num_items"),
    )


def ratings_profile(classified_lines: DataFrame) -> DataFrame:
    """One-row profile of the ratings feed from its classified lines (see ``classify_rating_lines``).

    ``lines`` counts every line; the other columns describe the valid rows, repeats included.
    Invalid lines carry null ids and ratings, which every aggregate below skips.
    """
    valid = F.col("reason").isNull()
    return classified_lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.count_distinct(F.col("user_id"), F.col("item_id")).alias("distinct_pairs"),
        F.count_distinct(F.col("user_id")).alias("users"),
        F.count_distinct(F.col("item_id")).alias("items"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count(F.when(F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0), 1)).alias("whole_ratings"),
    )


COLD_START_STATUSES = ("rated_only", "featured_only", "both")


def cold_start_report(
    spark: SparkSession, ratings: DataFrame, user_features: DataFrame, item_features: DataFrame
) -> DataFrame:
    """Distinct users and items by whether they have ratings, feature vectors or both.

    Six rows, (user|item) x (rated_only|featured_only|both), with 0 where none.
    """

    def statuses(entity: str, rated: DataFrame, featured: DataFrame) -> DataFrame:
        r = rated.distinct().withColumn("_r", F.lit(True))
        f = featured.distinct().withColumn("_f", F.lit(True))
        status = (
            F.when(F.col("_r") & F.col("_f"), "both")
            .when(F.col("_r"), "rated_only")
            .otherwise("featured_only")
        )
        return (
            r.join(f, "id", "full_outer")
            .select(F.lit(entity).alias("entity"), status.alias("status"))
            .groupBy("entity", "status")
            .agg(F.count(F.lit(1)).alias("ids"))
        )

    # Both entities read the same distinct pairs, so the ratings are shuffled once.
    rated_pairs = ratings.select("user_id", "item_id").distinct()
    counts = statuses(
        "user", rated_pairs.select(F.col("user_id").alias("id")), user_features.select(F.col("user_id").alias("id"))
    ).unionByName(
        statuses(
            "item", rated_pairs.select(F.col("item_id").alias("id")), item_features.select(F.col("item_id").alias("id"))
        )
    )
    grid = spark.createDataFrame(
        [(e, s) for e in ("user", "item") for s in COLD_START_STATUSES], "entity string, status string"
    )
    return grid.join(counts, ["entity", "status"], "left").select(
        "entity", "status", F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("ids")
    )


def current_features(features: DataFrame, id_col: str) -> DataFrame:
    """The vector of each id's valid line with the greatest ``seq``: ``<id_col>, features, seq``."""
    return latest_by_key(features, [id_col], ["features"])
