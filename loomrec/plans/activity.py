"""Stored summaries of when accounts and items are rated, kept up to date batch by batch.

Both jobs load delivered files with :mod:`loomrec.plans.incremental`: each file counts exactly once,
whatever stops and reruns there are, and late ratings change the days and visits that they belong to.
Summaries of several batches can be brought together in any order, so ratings are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomrec.functions.fields import utc_day
from loomrec.plans import incremental
from loomrec.session import run_dir
from loomrec.sources import feeds
from loomrec.sources.tables import read_table

# The longest pause within a visit.
VISIT_GAP_MINUTES = 30
_GAP = VISIT_GAP_MINUTES * 60 * 1_000_000
# Size of the sketches that count raters: 2^13 registers, for a standard error of 1.2 %.
SKETCH_SIZE = 13


def _timed_ratings(lines: DataFrame) -> DataFrame:
    return feeds.read_ratings(lines).where(F.col("rated_at").isNotNull())


def merged_visits(pieces: DataFrame) -> DataFrame:
    """Visits made of all ``pieces`` that lie close enough: ``user_id, started_at, ended_at, ratings, items``.

    Pieces have the same columns, ``items`` being the distinct item ids, and may overlap.
    """
    by_start = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("started_at") - F.unix_micros("before")
    starts = F.when(pause <= _GAP, 0).otherwise(1)
    numbered = pieces.withColumn("before", before).withColumn("visit", F.sum(starts).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("ratings").alias("ratings"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        )
        .drop("visit")
    )


def visit_pieces(ratings: DataFrame) -> DataFrame:
    """One piece of a visit for each user and half hour of the clock with ratings.

    Ratings of one half hour are always of one visit. They are combined before the shuffle, and a year
    has 17,520 half hours, so even a shared account has few pieces to put in order.
    """
    micros = F.unix_micros("rated_at")
    return (
        ratings.groupBy("user_id", (micros - F.pmod(micros, F.lit(_GAP))).alias("slot"))
        .agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            F.count(F.lit(1)).alias("ratings"),
            F.collect_set("item_id").alias("items"),
        )
        .drop("slot")
    )


def fold_visit_batches(spark: SparkSession, rating_lines: DataFrame, store: str, **kw) -> int:
    """Add each batch's ratings to the stored ``visits``; late ones may lengthen visits or join two."""

    def apply(batch: int, lines: DataFrame) -> None:
        incremental.write_changes(spark, visit_pieces(_timed_ratings(lines)), f"{store}/visits", batch, merged_visits)

    return incremental.run_batches(spark, rating_lines, store, apply, **kw)


def rating_visits_job(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_files: int = incremental.BATCH_FILES
) -> DataFrame:
    """Each account's ratings grouped into visits, with pauses of at most 30 minutes.

    Columns: ``user_id, started_at, ended_at, ratings, items`` (the number of distinct items).
    """
    store = store or run_dir(spark, "rating_visits")
    lines = read_table(spark, data_dir, "rating_lines")
    incremental.stop_resume_rerun(lambda **kw: fold_visit_batches(spark, lines, **kw), store, batch_files)
    visits = incremental.current_snapshot(spark, store, "visits", merged_visits)
    return visits.withColumn("items", F.size("items").cast("bigint"))


def merged_days(days: DataFrame) -> DataFrame:
    """One summary for each item and day: ``item_id, day, ratings, raters`` (a sketch of the user ids)."""
    return days.groupBy("item_id", "day").agg(F.sum("ratings").alias("ratings"), F.hll_union_agg("raters").alias("raters"))


def fold_daily_raters(spark: SparkSession, rating_lines: DataFrame, store: str, **kw) -> int:
    """Add each batch's ratings to the stored summaries by item and day of ``rated_at`` (UTC)."""

    def apply(batch: int, lines: DataFrame) -> None:
        rated = _timed_ratings(lines).groupBy("item_id", utc_day("rated_at").alias("day"))
        fresh = rated.agg(F.count(F.lit(1)).alias("ratings"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("raters"))
        incremental.write_changes(spark, fresh, f"{store}/days", batch, merged_days)

    return incremental.run_batches(spark, rating_lines, store, apply, **kw)


def weekly_raters(days: DataFrame) -> DataFrame:
    """Ratings and about how many users gave them, for each item and the seven days up to each day.

    ``days`` has one summary for each item and day. Most weeks hold a single day with ratings, so each day
    meets those of the week before it, and its summary is not sent to all seven weeks that it belongs to.
    """
    by_day = Window.partitionBy("item_id").orderBy(F.unix_date("day"))
    week = F.collect_list(F.struct("day", "ratings", "raters")).over(by_day.rangeBetween(-6, 0))
    # The weeks from a day on, up to the next day with ratings.
    until = F.least(F.date_add("day", 6), F.date_sub(F.lead("day").over(by_day), 1))
    weeks = days.select("item_id", "day", week.alias("week"), until.alias("until"))
    weeks = weeks.select("item_id", F.explode(F.sequence("day", "until")).alias("day"), "week")
    weeks = weeks.withColumn("week", F.filter("week", lambda d: d["day"] >= F.date_sub("day", 6)))
    ratings = F.aggregate("week", F.lit(0).cast("bigint"), lambda n, d: n + d["ratings"])
    raters = F.aggregate(F.slice("week", 2, 6), F.col("week")[0]["raters"], lambda known, d: F.hll_union(known, d["raters"]))
    return weeks.select("item_id", "day", ratings.alias("ratings"), F.hll_sketch_estimate(raters).alias("raters"))


def item_weekly_raters_job(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_files: int = incremental.BATCH_FILES
) -> DataFrame:
    """How many users rate each item per rolling week, from stored daily summaries: ``item_id, day, ratings, raters``."""
    store = store or run_dir(spark, "item_weekly_raters")
    lines = read_table(spark, data_dir, "rating_lines")
    incremental.stop_resume_rerun(lambda **kw: fold_daily_raters(spark, lines, **kw), store, batch_files)
    return weekly_raters(incremental.current_snapshot(spark, store, "days", merged_days))


RATING_VISITS_SQL = f"""
WITH r AS (SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
           FROM ({feeds.VALID_RATINGS_SQL}) WHERE rated_at IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > INTERVAL {VISIT_GAP_MINUTES} MINUTE)
                OVER (PARTITION BY user_id ORDER BY rated_at) AS visit FROM r)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS ratings, count(DISTINCT item_id) AS items
FROM v GROUP BY user_id, visit
"""

# The same with exact numbers of raters.
EXACT_WEEKLY_RATERS_SQL = f"""
WITH r AS (SELECT item_id, user_id, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS given FROM ({feeds.VALID_RATINGS_SQL}) WHERE rated_at IS NOT NULL)
SELECT item_id, CAST(given + d::INTEGER AS DATE) AS day, count(*) AS ratings, count(DISTINCT user_id) AS raters
FROM r CROSS JOIN range(7) t(d) GROUP BY 1, 2
"""
