"""Text round trips, generated ratings and restartable batch loads on made-up feeds."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from loomrec.operators import aggregates
from loomrec.plans import activity, incremental, redelivery
from loomrec.sources import feeds
from loomrec.sources.text import read_rating_text, write_ratings

T0 = datetime.datetime(2026, 3, 1)


def _rating_lines(spark):
    """Five delivered files of made-up rating lines, with re-rates, a copy and bad lines."""
    files = [
        ["1,10,4", "2,10,3", "bad line", "1,11,2"],
        ["1,10,5", "3,12,1", ""],
        ["2,10,3", "2,10,3", "4,13,2.5"],
        ["user_id,item_id,rating", "1,10,1", "5,14,10"],
        ["3,12,4", "6,15,0"],
    ]
    rows, seq = [], 100
    for f, lines in enumerate(files):
        for n, line in enumerate(lines):
            seq += 1
            rows.append((seq, f"ratings/f{f}.csv", n + 1, line, T0 + datetime.timedelta(days=seq % 7)))
    return spark.createDataFrame(rows, "seq bigint, file_name string, line_no int, line string, rated_at timestamp")


def test_rating_text_round_trip(spark, tmp_path):
    rows = [(1, 2, 3.0), (1, 2, 3.0), (7, 8, 3.5), (9, 10, 1e-7), (11, 12, -1.0), (13, 14, 10.0), (15, 16, 0.1 + 0.2)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    path = str(tmp_path / "out")
    write_ratings(df, path)
    write_ratings(df, path)  # replaces the earlier output
    back = sorted(tuple(r) for r in read_rating_text(spark, path).collect())
    assert back == sorted(rows)


def test_incremental_ingest_survives_stop_and_crash(spark, tmp_path):
    lines = _rating_lines(spark)
    store = str(tmp_path / "store")
    assert incremental.ingest_rating_batches(spark, lines, store, batch_files=2, max_batches=1) == 1

    class Stop(Exception):
        pass

    def crash_after_write(batch, batch_lines):
        batch_lines.select("seq").write.mode("overwrite").parquet(f"{store}/ratings/batch={batch}")
        raise Stop()

    with pytest.raises(Stop):
        incremental.run_batches(spark, lines, store, crash_after_write, batch_files=2)
    assert incremental.ingest_rating_batches(spark, lines, store, batch_files=2) == 2
    assert incremental.ingest_rating_batches(spark, lines, store, batch_files=2) == 0
    got = sorted(tuple(r) for r in incremental.committed(spark, store, "ratings").select("seq", "user_id", "item_id", "rating").collect())
    want = sorted(tuple(r) for r in feeds.read_ratings(lines).select("seq", "user_id", "item_id", "rating").collect())
    assert got == want


def test_merge_latest_equals_batch_latest_and_ignores_replays(spark, tmp_path):
    lines = _rating_lines(spark)
    store = str(tmp_path / "merge")
    incremental.merge_rating_batches(spark, lines, store, batch_files=1, max_batches=2)
    incremental.merge_rating_batches(spark, lines, store, batch_files=3)
    current = incremental.current_snapshot(spark, store, "current")
    want = aggregates.latest_ratings(feeds.read_ratings(lines)).select("user_id", "item_id", "rating", "seq")
    assert sorted(map(tuple, current.select("user_id", "item_id", "rating", "seq").collect())) == sorted(map(tuple, want.collect()))
    # Merging an old file again as a new batch leaves the table unchanged.
    replay_store = str(tmp_path / "replay")
    incremental.merge_rating_batches(spark, lines, replay_store, batch_files=10)
    old = lines.where(F.col("file_name") == "ratings/f0.csv").withColumn("file_name", F.lit("ratings/f0.redo.csv"))
    incremental.merge_rating_batches(spark, old, replay_store, batch_files=10)
    replayed = incremental.current_snapshot(spark, replay_store, "current")
    assert sorted(map(tuple, replayed.select("user_id", "item_id", "rating", "seq").collect())) == sorted(map(tuple, want.collect()))


def test_folders_hold_every_batch_once():
    def held(batch: int) -> list[int]:
        own = [batch]
        for earlier in incremental.folders(batch, batch + 1 - ((batch + 1) & -(batch + 1))):
            own += held(earlier)
        return own

    for stop in range(70):
        assert sorted(b for f in incremental.folders(stop) for b in held(f)) == list(range(stop))
        assert len(incremental.folders(stop)) <= 7


@pytest.mark.parametrize("batch_files", [1, 2])
def test_batches_of_any_size_add_up(spark, tmp_path, batch_files):
    lines = _rating_lines(spark)
    want = sorted((r.item_id, r.n) for r in feeds.read_ratings(lines).groupBy("item_id").agg(F.count("*").alias("n")).collect())
    incremental.fold_item_sum_batches(spark, lines, str(tmp_path), batch_files=batch_files)
    assert sorted((r.item_id, r.n_rows) for r in incremental.current_snapshot(spark, str(tmp_path), "sums").collect()) == want


def test_item_sums_fold_each_file_once(spark, tmp_path):
    lines = _rating_lines(spark)
    store = str(tmp_path / "sums")
    incremental.fold_item_sum_batches(spark, lines, store, batch_files=2, max_batches=1)
    incremental.fold_item_sum_batches(spark, lines, store, batch_files=2)
    incremental.fold_item_sum_batches(spark, lines, store, batch_files=2)
    got = {r.item_id: (r.rating_sum, r.n_rows) for r in incremental.current_snapshot(spark, store, "sums").collect()}
    want = {r.item_id: (r.s, r.n) for r in feeds.read_ratings(lines).groupBy("item_id").agg(F.sum("rating").alias("s"), F.count("*").alias("n")).collect()}
    assert got == want


BACKLOG_LOADS = [
    activity.fold_visit_batches,
    incremental.merge_rating_batches,
    redelivery.load_deliveries,
    incremental.fold_item_sum_batches,
    incremental.ingest_rating_batches,
]


@pytest.mark.parametrize("load", BACKLOG_LOADS)
def test_a_backlog_takes_few_batches(spark, tmp_path, load):
    """Forty made-up files of one line, loaded with a stop after the first batch."""
    lines = spark.range(40).selectExpr("id AS seq", "concat('f', id, '.csv') AS file_name", "1 AS line_no", "concat(id, ',1,3') AS line", "timestamp'2026-03-01' AS rated_at")
    assert load(spark, lines, str(tmp_path), batch_files=4, max_batches=1) == 1
    assert load(spark, lines, str(tmp_path), batch_files=4) == 4
    log = incremental.committed_log(spark, str(tmp_path))
    assert [r.n for r in log.groupBy("batch").agg(F.count("*").alias("n")).orderBy("batch").collect()] == [20, 10, 5, 4, 1]


def test_feature_text_feeds_keep_line_order(spark, tmp_path):
    from loomrec.operators.aggregates import current_features
    from loomrec.sources.text import read_feed_lines, read_item_features_text, read_ratings_text_feed, read_user_features_text

    folder = tmp_path / "items"
    folder.mkdir()
    # Made-up item feature files of 2 values; the later line for item 7 must win.
    (folder / "a.csv").write_text("img_00000007.jpg,1,0\nimg_00000008.jpg,0,1\nbroken\n")
    (folder / "b.csv").write_text("back_7.png,0,2\n")
    items = read_item_features_text(spark, str(folder), dimension=2)
    assert items.count() == 3
    cur = {r.item_id: list(r.features) for r in current_features(items, "item_id").collect()}
    assert cur == {7: [0.0, 2.0], 8: [0.0, 1.0]}
    assert [r.line for r in read_feed_lines(spark, str(folder)).orderBy("seq").collect()] == [
        "img_00000007.jpg,1,0", "img_00000008.jpg,0,1", "broken", "back_7.png,0,2"
    ]
    users = tmp_path / "users.csv"
    users.write_text(",".join(["0.5"] * 16) + ",000042.jpg\n")
    assert [r.user_id for r in read_user_features_text(spark, str(users)).collect()] == [42]
    ratings = tmp_path / "ratings.csv"
    ratings.write_text("000001,00000007,4\n1,7,5\nuser_id,item_id,rating\n")
    rows = read_ratings_text_feed(spark, str(ratings)).orderBy("seq").collect()
    assert [(r.user_id, r.item_id, r.rating) for r in rows] == [(1, 7, 4.0), (1, 7, 5.0)]
