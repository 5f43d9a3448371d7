"""Jobs over the raw feeds: parsed tables, current ratings, aggregates and quality reports.

Each job takes a Spark session and the folder holding the feed tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over views named like
the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomrec.operators import aggregates, latency, quality
from loomrec.sources import feeds
from loomrec.sources.feeds import (
    CLASSIFIED_ITEM_FEATURE_LINES_SQL,
    CLASSIFIED_RATING_LINES_SQL,
    CLASSIFIED_USER_FEATURE_LINES_SQL,
    VALID_ITEM_FEATURES_SQL,
    VALID_RATINGS_SQL,
    VALID_USER_FEATURES_SQL,
)
from loomrec.sources.tables import read_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating rows of the ratings feed."""
    return feeds.read_ratings(read_table(spark, data_dir, "rating_lines"))


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid item feature rows."""
    return feeds.read_item_features(read_table(spark, data_dir, "item_feature_lines"))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user feature rows."""
    return feeds.read_user_features(read_table(spark, data_dir, "user_feature_lines"))


def current_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vector per item: ``item_id, features, seq``."""
    return aggregates.current_features(item_features(spark, data_dir), "item_id")


def current_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vector per user: ``user_id, features, seq``."""
    return aggregates.current_features(user_features(spark, data_dir), "user_id")


def classified_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three feeds with every line classified, keyed by feed name."""
    return {
        "ratings": feeds.classify_rating_lines(read_table(spark, data_dir, "rating_lines")),
        "item_features": feeds.classify_item_feature_lines(read_table(spark, data_dir, "item_feature_lines")),
        "user_features": feeds.classify_user_feature_lines(read_table(spark, data_dir, "user_feature_lines")),
    }


def read_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows, one per valid line of the ratings feed."""
    return ratings(spark, data_dir)


def read_item_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item id and 32-value vector, one row per valid item feature line."""
    return item_features(spark, data_dir)


def read_user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User id and 16-value vector, one row per valid user feature line."""
    return user_features(spark, data_dir)


def latest_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating of every (user, item) pair; the last valid line to arrive wins."""
    return aggregates.latest_ratings(ratings(spark, data_dir))


def item_mean_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per item over all valid rows, repeats included."""
    return aggregates.item_mean_rating(ratings(spark, data_dir))


def ratings_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a map from item to the latest rating of the pair."""
    return aggregates.ratings_by_user(ratings(spark, data_dir))


def ratings_by_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, a map from user to the latest rating of the pair."""
    return aggregates.ratings_by_item(ratings(spark, data_dir))


def catalog_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of valid user and item feature rows."""
    return aggregates.catalog_counts(user_features(spark, data_dir), item_features(spark, data_dir))


def ratings_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the ratings feed."""
    return aggregates.ratings_profile(feeds.classify_rating_lines(read_table(spark, data_dir, "rating_lines")))


def cold_start_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and items counted by whether they have ratings, vectors or both."""
    return aggregates.cold_start_report(
        spark, ratings(spark, data_dir), user_features(spark, data_dir), item_features(spark, data_dir)
    )


def quarantine_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad lines of the three feeds by feed and reason."""
    return quality.quarantine_report(classified_feeds(spark, data_dir))


def feature_vector_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of both feature feeds: repeated and changed ids, zero vectors, bad lines."""
    c = classified_feeds(spark, data_dir)
    return quality.feature_vector_validation("user_features", c["user_features"], "user_id").unionByName(
        quality.feature_vector_validation("item_features", c["item_features"], "item_id")
    )


def validate_feed_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file's actual line count against its declared count."""
    tables = {
        "ratings": read_table(spark, data_dir, "rating_lines"),
        "item_features": read_table(spark, data_dir, "item_feature_lines"),
        "user_features": read_table(spark, data_dir, "user_feature_lines"),
    }
    return quality.validate_feed_manifest(read_table(spark, data_dir, "feed_files"), tables)


def rating_arrival_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, how long valid ratings took from being given to landing in a file."""
    classified = feeds.classify_rating_lines(read_table(spark, data_dir, "rating_lines"))
    valid = classified.where(classified["reason"].isNull())
    return latency.rating_arrival_lag(valid, read_table(spark, data_dir, "feed_files"))


READ_RATINGS_SQL = VALID_RATINGS_SQL
READ_ITEM_FEATURES_SQL = VALID_ITEM_FEATURES_SQL
READ_USER_FEATURES_SQL = VALID_USER_FEATURES_SQL

LATEST_RATINGS_SQL = f"""
SELECT user_id, item_id, arg_max(rating, seq) AS rating,
       (arg_max({{'t': rated_at}}, seq)).t AS rated_at, max(seq) AS seq, count(*) AS n_rows
FROM ({VALID_RATINGS_SQL}) GROUP BY user_id, item_id
"""

ITEM_MEAN_RATING_SQL = f"""
SELECT item_id, avg(rating) AS mean_rating, count(*) AS n_rows FROM ({VALID_RATINGS_SQL}) GROUP BY item_id
"""

# Rating maps exploded to one row per entry.
RATINGS_BY_USER_ENTRIES_SQL = f"""
SELECT user_id, item_id AS key, arg_max(rating, seq) AS value FROM ({VALID_RATINGS_SQL}) GROUP BY user_id, item_id
"""
RATINGS_BY_ITEM_ENTRIES_SQL = f"""
SELECT item_id, user_id AS key, arg_max(rating, seq) AS value FROM ({VALID_RATINGS_SQL}) GROUP BY item_id, user_id
"""

CATALOG_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({VALID_USER_FEATURES_SQL})) AS num_users,
       (SELECT count(*) FROM ({VALID_ITEM_FEATURES_SQL})) AS num_items
"""

RATINGS_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM rating_lines) AS lines, count(*) AS valid_rows,
       count(DISTINCT (user_id, item_id)) AS distinct_pairs, count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, count(*) FILTER (WHERE rating IN (1, 2, 3, 4, 5)) AS whole_ratings
FROM ({VALID_RATINGS_SQL})
"""

COLD_START_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({VALID_RATINGS_SQL})),
users AS (
  SELECT CASE WHEN a.id IS NOT NULL AND b.id IS NOT NULL THEN 'both'
              WHEN a.id IS NOT NULL THEN 'rated_only' ELSE 'featured_only' END AS status
  FROM (SELECT DISTINCT user_id AS id FROM r) a
  FULL OUTER JOIN (SELECT DISTINCT user_id AS id FROM ({VALID_USER_FEATURES_SQL})) b ON a.id = b.id),
items AS (
  SELECT CASE WHEN a.id IS NOT NULL AND b.id IS NOT NULL THEN 'both'
              WHEN a.id IS NOT NULL THEN 'rated_only' ELSE 'featured_only' END AS status
  FROM (SELECT DISTINCT item_id AS id FROM r) a
  FULL OUTER JOIN (SELECT DISTINCT item_id AS id FROM ({VALID_ITEM_FEATURES_SQL})) b ON a.id = b.id),
grid AS (SELECT * FROM (VALUES ('user'), ('item')) e(entity), (VALUES ('rated_only'), ('featured_only'), ('both')) s(status)),
counts AS (SELECT 'user' AS entity, status, count(*) AS ids FROM users GROUP BY status
           UNION ALL SELECT 'item', status, count(*) FROM items GROUP BY status)
SELECT g.entity, g.status, coalesce(c.ids, 0) AS ids FROM grid g LEFT JOIN counts c USING (entity, status)
"""

QUARANTINE_REPORT_SQL = f"""
SELECT feed, reason, count(*) AS lines, count(DISTINCT file_name) AS files FROM (
  SELECT 'ratings' AS feed, reason, file_name FROM ({CLASSIFIED_RATING_LINES_SQL}) WHERE reason IS NOT NULL
  UNION ALL SELECT 'item_features', reason, file_name FROM ({CLASSIFIED_ITEM_FEATURE_LINES_SQL}) WHERE reason IS NOT NULL
  UNION ALL SELECT 'user_features', reason, file_name FROM ({CLASSIFIED_USER_FEATURE_LINES_SQL}) WHERE reason IS NOT NULL
) GROUP BY feed, reason
"""


def _feature_validation_sql(feed: str, classified: str, id_col: str) -> str:
    return f"""
SELECT '{feed}' AS feed,
  (SELECT count(*) FROM ({classified}) WHERE reason IS NULL) AS valid_lines,
  (SELECT count(*) FROM ({classified}) WHERE reason IS NOT NULL) AS bad_lines,
  count(*) AS distinct_ids,
  count(*) FILTER (WHERE n > 1) AS repeated_ids,
  count(*) FILTER (WHERE n > 1 AND nv > 1) AS changed_ids,
  count(*) FILTER (WHERE list_bool_and(list_transform(cur, lambda x: x = 0))) AS zero_vectors
FROM (SELECT {id_col}_raw AS id, count(*) AS n, count(DISTINCT features_raw) AS nv,
             arg_max(features_raw, seq) AS cur
      FROM ({classified}) WHERE reason IS NULL GROUP BY 1)
"""


FEATURE_VECTOR_VALIDATION_SQL = (
    _feature_validation_sql("user_features", CLASSIFIED_USER_FEATURE_LINES_SQL, "user_id")
    + " UNION ALL "
    + _feature_validation_sql("item_features", CLASSIFIED_ITEM_FEATURE_LINES_SQL, "item_id")
)

VALIDATE_FEED_MANIFEST_SQL = """
WITH counted AS (
  SELECT file_name, 'ratings' AS line_feed, count(*) AS n FROM rating_lines GROUP BY 1
  UNION ALL SELECT file_name, 'item_features', count(*) FROM item_feature_lines GROUP BY 1
  UNION ALL SELECT file_name, 'user_features', count(*) FROM user_feature_lines GROUP BY 1),
files AS (SELECT file_name FROM feed_files UNION SELECT file_name FROM counted),
base AS (
  SELECT f.file_name, coalesce(m.feed, (SELECT min(line_feed) FROM counted c WHERE c.file_name = f.file_name)) AS feed,
         m.landed_at, m.declared_lines, m.file_name IS NOT NULL AS listed
  FROM files f LEFT JOIN feed_files m ON m.file_name = f.file_name)
SELECT b.file_name, b.feed, b.landed_at, b.declared_lines,
       coalesce((SELECT sum(n) FROM counted c WHERE c.file_name = b.file_name AND c.line_feed = b.feed), 0) AS actual_lines,
       CASE WHEN NOT listed THEN 'unlisted' WHEN declared_lines IS NULL THEN 'undeclared'
            WHEN declared_lines = coalesce((SELECT sum(n) FROM counted c WHERE c.file_name = b.file_name AND c.line_feed = b.feed), 0) THEN 'ok'
            WHEN declared_lines > coalesce((SELECT sum(n) FROM counted c WHERE c.file_name = b.file_name AND c.line_feed = b.feed), 0) THEN 'short'
            ELSE 'long' END AS status
FROM base b
"""

RATING_ARRIVAL_LAG_SQL = f"""
WITH c AS ({CLASSIFIED_RATING_LINES_SQL}),
j AS (SELECT c.file_name, (epoch(m.landed_at) - epoch(c.rated_at)) / 3600.0 AS lag_hours,
             CAST(timezone('UTC', m.landed_at) AS DATE) AS landed_day
      FROM c JOIN feed_files m ON m.file_name = c.file_name AND m.feed = 'ratings'
      WHERE c.reason IS NULL AND c.rated_at IS NOT NULL)
SELECT landed_day, count(DISTINCT file_name) AS files, count(*) AS ratings, avg(lag_hours) AS mean_lag_hours,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (WHERE lag_hours > 72) AS late_ratings
FROM j GROUP BY 1
"""
