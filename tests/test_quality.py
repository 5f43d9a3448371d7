"""Quality reports on small made-up feeds and manifests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from loomrec.operators import aggregates, quality
from loomrec.sources import feeds

T = datetime.datetime(2026, 2, 1)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, file_name string, line_no int, line string")


def test_manifest_statuses(spark):
    manifest = spark.createDataFrame(
        [("r/a.csv", "ratings", T, 2), ("r/b.csv", "ratings", T, None), ("r/c.csv", "ratings", T, 5),
         ("r/d.csv", "ratings", T, 1), ("r/gone.csv", "ratings", T, 3), ("i/x.csv", "item_features", T, 1)],
        "file_name string, feed string, landed_at timestamp, declared_lines bigint",
    )
    ratings = _lines(spark, [(1, "r/a.csv", 1, "1,2,3"), (2, "r/a.csv", 2, ""), (3, "r/b.csv", 1, "x"),
                             (4, "r/c.csv", 1, "1,2,3"), (5, "r/d.csv", 1, "1,2,3"), (6, "r/d.csv", 2, "1,2,4"),
                             (7, "r/new.csv", 1, "1,2,3")])
    items = _lines(spark, [(1, "i/x.csv", 1, "img_1.jpg,1")])
    users = _lines(spark, [(1, "u/y.csv", 1, "1,1.jpg")])
    out = {r.file_name: r for r in quality.validate_feed_manifest(
        manifest, {"ratings": ratings, "item_features": items, "user_features": users}).collect()}
    assert {k: (v.status, v.actual_lines) for k, v in out.items()} == {
        "r/a.csv": ("ok", 2), "r/b.csv": ("undeclared", 1), "r/c.csv": ("short", 1), "r/d.csv": ("long", 2),
        "r/gone.csv": ("short", 0), "i/x.csv": ("ok", 1), "r/new.csv": ("unlisted", 1), "u/y.csv": ("unlisted", 1),
    }
    assert out["r/new.csv"].feed == "ratings" and out["r/new.csv"].landed_at is None


def test_feature_validation_counts(spark):
    # Made-up 2-value user vectors: id 1 repeats unchanged, id 2 changes, id 3's current vector is zero.
    rows = [(1, "f", 1, "1,2,1.jpg"), (2, "f", 2, "1,2,1.jpg"), (3, "f", 3, "1,2,2.jpg"), (4, "f", 4, "3,2,2.jpg"),
            (5, "f", 5, "1,1,3.jpg"), (6, "f", 6, "0,0,3.jpg"), (7, "f", 7, "0,0,4.jpg"), (8, "f", 8, "4,4,4.jpg"),
            (9, "f", 9, "bad"), (10, "f", 10, "")]
    classified = feeds.classify_user_feature_lines(_lines(spark, rows), dimension=2)
    r = quality.feature_vector_validation("user_features", classified, "user_id").collect()[0]
    assert (r.valid_lines, r.bad_lines, r.distinct_ids, r.repeated_ids, r.changed_ids, r.zero_vectors) == (8, 2, 4, 4, 3, 1)


def test_cold_start_grid_and_profile(spark):
    ratings = spark.createDataFrame([(1, 1, 10, 3.0), (2, 1, 10, 3.5), (3, 2, 11, 0.0)], "seq bigint, user_id int, item_id int, rating double")
    users = spark.createDataFrame([(1, 1, [0.0]), (2, 3, [1.0])], "seq bigint, user_id int, features array<double>")
    items = spark.createDataFrame([(1, 12, [1.0])], "seq bigint, item_id int, features array<double>")
    grid = {(r.entity, r.status): r.ids for r in aggregates.cold_start_report(spark, ratings, users, items).collect()}
    assert grid == {("user", "both"): 1, ("user", "rated_only"): 1, ("user", "featured_only"): 1,
                    ("item", "both"): 0, ("item", "rated_only"): 2, ("item", "featured_only"): 1}
    lines = _lines(spark, [(1, "a", 1, "1,10,3"), (2, "a", 2, "1,10,3.5"), (3, "a", 3, "2,11,0"), (4, "a", 4, "oops")])
    p = aggregates.ratings_profile(feeds.classify_rating_lines(lines.withColumn("rated_at", F.lit(None).cast("timestamp")))).collect()[0]
    assert (p.lines, p.valid_rows, p.distinct_pairs, p.users, p.items, p.whole_ratings) == (4, 3, 2, 2, 2, 1)
    assert (p.min_rating, p.max_rating) == (0.0, 3.5)


def test_rating_arrival_lag(spark):
    from loomrec.operators.latency import rating_arrival_lag

    day = datetime.datetime(2026, 3, 10, 12)
    ratings = spark.createDataFrame(
        [("r/a.csv", day - datetime.timedelta(hours=2)), ("r/a.csv", day - datetime.timedelta(hours=100)),
         ("r/b.csv", day - datetime.timedelta(hours=1)), ("r/a.csv", None), ("r/unlisted.csv", day)],
        "file_name string, rated_at timestamp",
    )
    manifest = spark.createDataFrame(
        [("r/a.csv", "ratings", day, 3), ("r/b.csv", "ratings", day + datetime.timedelta(days=1), 1)],
        "file_name string, feed string, landed_at timestamp, declared_lines bigint",
    )
    rows = {r.landed_day: r for r in rating_arrival_lag(ratings, manifest).collect()}
    a, b = rows[datetime.date(2026, 3, 10)], rows[datetime.date(2026, 3, 11)]
    assert (a.files, a.ratings, a.late_ratings, a.max_lag_hours) == (1, 2, 1, 100.0)
    assert a.mean_lag_hours == 51.0
    assert (b.files, b.ratings, b.late_ratings, b.mean_lag_hours) == (1, 1, 0, 25.0)
