"""Incremental, restartable loads of the feeds, one batch of delivered files at a time.

Files are taken in order of their smallest ``seq`` (delivery order). Every batch writes its
outputs into folders named after the batch number, replacing whatever an interrupted attempt
at the same batch left there, and only then records its files in the ``loaded_files`` log. The log
entry is the commit: a restart resumes after the last committed batch, an interrupted batch is
simply redone, and a rerun with no new files changes nothing. Readers only see committed
batches.

Stores:

* ``ratings``: valid rows appended per batch;
* ``current``: the latest row per pair or id, in folders that each hold the changes of one or more
  batches (a row counts only while none has a greater ``seq``, so a repeated or late batch
  changes nothing);
* ``sums``: per-item rating sums and counts, in folders likewise;
* ``quarantine``: bad lines with their reason, per batch. A repair is a batch without files; it writes
  all lines that are still bad, so earlier folders no longer count.

Every second batch writes its own changes alone, every fourth folds in those of the one before, and
so on in powers of two. A load of n batches so rewrites a row log2(n) times at most, and
readers merge at most log2(n) + 1 folders. No folder is ever removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.session import materialize, run_dir
from loomrec.sources import feeds
from loomrec.sources.tables import read_table

# Files of a batch while no more than twice as many are pending.
BATCH_FILES = 16
# What the ``ratings`` table of a store holds.
RATING_COLUMNS = ["seq", "file_name", "user_id", "item_id", "rating", "rated_at"]


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_log(spark: SparkSession, store: str) -> DataFrame | None:
    """``file_name, first_seq, batch`` of every committed batch, or None before the first.

    A repair has a single row without file.
    """
    return read_or_none(spark, f"{store}/loaded_files")


def write_batch(df: DataFrame, path: str, batch: int) -> None:
    """Write the folder of ``batch``, in place of what an interrupted attempt left there."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def committed(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """Rows of ``table`` written by committed batches only."""
    log = committed_log(spark, store)
    rows = read_or_none(spark, f"{store}/{table}")
    if log is None or rows is None:
        return None
    return rows.join(log.select("batch").distinct(), "batch", "left_semi")


def committed_quarantine(spark: SparkSession, store: str) -> DataFrame | None:
    """The bad lines of committed batches that no repair has recovered."""
    lines = committed(spark, store, "quarantine")
    if lines is None:
        return None
    repairs = committed_log(spark, store).where(F.col("file_name").isNull())
    since = repairs.agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    return lines.where(F.col("batch") >= since).drop("batch")


def commit_repair(spark: SparkSession, store: str, batch: int) -> None:
    """Make the folders that a repair wrote as ``batch`` count."""
    entry = spark.createDataFrame([(None, None)], "file_name string, first_seq bigint")
    write_batch(entry.coalesce(1), f"{store}/loaded_files", batch)


def last_batch(spark: SparkSession, store: str) -> int:
    """Number of the last committed batch, -1 when none."""
    log = committed_log(spark, store)
    if log is None:
        return -1
    value = log.agg(F.max("batch")).collect()[0][0]
    return -1 if value is None else int(value)


def run_batches(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    apply_batch: Callable[[int, DataFrame], None],
    batch_files: int = BATCH_FILES,
    max_batches: int | None = None,
) -> int:
    """Apply ``apply_batch(batch, lines_of_batch)`` to pending files in delivery order.

    A batch takes ``batch_files`` files, or half of the pending ones where that is more: every batch passes
    over the feed, so a backlog of n files must not take n / ``batch_files`` of them. Stops when no file is
    pending or after ``max_batches`` batches. Returns the batches run.
    """
    # One row per delivered file, computed once per run rather than once per batch.
    order = materialize(lines.groupBy("file_name").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))
    done = 0
    while max_batches is None or done < max_batches:
        log = committed_log(spark, store)
        pending = order if log is None else order.join(log.select("file_name"), "file_name", "left_anti")
        size = max(batch_files, pending.count() // 2)
        files = materialize(pending.orderBy("first_seq", "file_name").limit(size))
        first, last = files.agg(F.min("first_seq"), F.max("last_seq")).first()
        if first is None:
            break
        batch = last_batch(spark, store) + 1
        # Literal bounds let the Parquet scan skip row groups that hold only earlier or later lines.
        near = lines.where(F.col("seq").between(first, last))
        apply_batch(batch, near.join(files.select("file_name"), "file_name", "left_semi").select(lines.columns))
        # The commit is a single file, so it is there whole or not at all.
        write_batch(files.select("file_name", "first_seq").coalesce(1), f"{store}/loaded_files", batch)
        done += 1
    return done


def _quarantine(classified: DataFrame, store: str, batch: int) -> None:
    write_batch(feeds.quarantined(classified), f"{store}/quarantine", batch)


def folders(stop: int, start: int = 0) -> list[int]:
    """The batches whose folders together hold the changes of batches ``start`` to ``stop - 1``.

    The folder of batch b holds as many batches up to b as the greatest power of two that divides b + 1.
    """
    found = []
    while stop > start:
        found.append(stop - 1)
        stop -= stop & -stop
    return found


def _merged(rows: DataFrame) -> DataFrame:
    """One row per key: summed up where the rows hold sums, the latest otherwise."""
    if "rating_sum" in rows.columns:
        return rows.groupBy("item_id").agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n_rows").alias("n_rows"))
    key = [c for c in ("user_id", "item_id") if c in rows.columns]
    return feeds.latest_by_key(rows, key, [c for c in rows.columns if c not in (*key, "seq")])


def write_changes(
    spark: SparkSession, fresh: DataFrame, path: str, batch: int, merge: Callable[[DataFrame], DataFrame] = _merged
) -> None:
    """Write the changes of ``batch``, merged with those of the batches that its folder takes over.

    ``merge`` brings rows of several batches together; the order and grouping of batches must not matter.
    """
    size = (batch + 1) & -(batch + 1)
    for earlier in folders(batch, batch + 1 - size):
        fresh = fresh.unionByName(spark.read.parquet(f"{path}/batch={earlier}"))
    write_batch(merge(fresh), path, batch)


def ingest_rating_batches(spark: SparkSession, rating_lines: DataFrame, store: str, **kw) -> int:
    """Append each batch's valid ratings to ``ratings`` and its bad lines to ``quarantine``."""

    def apply(batch: int, lines: DataFrame) -> None:
        classified = feeds.parsed_once(feeds.classify_rating_lines(lines))
        valid = classified.where(F.col("reason").isNull()).select(RATING_COLUMNS)
        write_batch(valid, f"{store}/ratings", batch)
        _quarantine(classified, store, batch)

    return run_batches(spark, rating_lines, store, apply, **kw)


def merge_rating_batches(spark: SparkSession, rating_lines: DataFrame, store: str, **kw) -> int:
    """Upsert each batch into ``current``, keyed by (user_id, item_id); greatest ``seq`` wins."""

    def apply(batch: int, lines: DataFrame) -> None:
        classified = feeds.parsed_once(feeds.classify_rating_lines(lines))
        valid = classified.where(F.col("reason").isNull()).select("seq", "user_id", "item_id", "rating", "rated_at")
        write_changes(spark, valid, f"{store}/current", batch)
        _quarantine(classified, store, batch)

    return run_batches(spark, rating_lines, store, apply, **kw)


def upsert_feature_batches(spark: SparkSession, feature_lines: DataFrame, store: str, id_col: str, **kw) -> int:
    """Upsert each batch of feature lines into ``current``, keyed by ``id_col``; bad lines never replace."""
    classify = feeds.classify_item_feature_lines if id_col == "item_id" else feeds.classify_user_feature_lines

    def apply(batch: int, lines: DataFrame) -> None:
        classified = feeds.parsed_once(classify(lines))
        valid = classified.where(F.col("reason").isNull()).select("seq", id_col, "features")
        write_changes(spark, valid, f"{store}/current", batch)
        _quarantine(classified, store, batch)

    return run_batches(spark, feature_lines, store, apply, **kw)


def fold_item_sum_batches(spark: SparkSession, rating_lines: DataFrame, store: str, **kw) -> int:
    """Add each batch's valid ratings to stored per-item ``rating_sum`` and ``n_rows``."""

    def apply(batch: int, lines: DataFrame) -> None:
        classified = feeds.parsed_once(feeds.classify_rating_lines(lines))
        fresh = (
            classified.where(F.col("reason").isNull())
            .groupBy("item_id")
            .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_rows"))
        )
        write_changes(spark, fresh, f"{store}/sums", batch)
        _quarantine(classified, store, batch)

    return run_batches(spark, rating_lines, store, apply, **kw)


def current_snapshot(
    spark: SparkSession, store: str, table: str, merge: Callable[[DataFrame], DataFrame] = _merged
) -> DataFrame | None:
    """The table as of the last committed batch."""
    paths = [f"{store}/{table}/batch={batch}" for batch in folders(last_batch(spark, store) + 1)]
    return merge(spark.read.parquet(*paths)) if paths else None


def stop_resume_rerun(run: Callable[..., int], store: str, batch_files: int) -> None:
    """Run two batches, stop, resume to the end, then rerun with nothing new."""
    run(store=store, batch_files=batch_files, max_batches=2)
    run(store=store, batch_files=batch_files)
    run(store=store, batch_files=batch_files)


def incremental_rating_ingest_job(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Load the ratings feed batch by batch (stopping once and resuming); return the final ratings table."""
    store = store or run_dir(spark, "incremental_rating_ingest")
    lines = read_table(spark, data_dir, "rating_lines")
    stop_resume_rerun(lambda **kw: ingest_rating_batches(spark, lines, **kw), store, batch_files)
    return committed(spark, store, "ratings").select("seq", "user_id", "item_id", "rating", "rated_at")


def merge_latest_ratings_job(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Keep the current-ratings table up to date batch by batch; return it after all files."""
    store = store or run_dir(spark, "merge_latest_ratings")
    lines = read_table(spark, data_dir, "rating_lines")
    stop_resume_rerun(lambda **kw: merge_rating_batches(spark, lines, **kw), store, batch_files)
    return current_snapshot(spark, store, "current").select("user_id", "item_id", "rating", "rated_at", "seq")


def _upsert_features_job(spark, data_dir, store, batch_files, table, id_col) -> DataFrame:
    store = store or run_dir(spark, f"upsert_{table}")
    lines = read_table(spark, data_dir, table)
    stop_resume_rerun(lambda **kw: upsert_feature_batches(spark, lines, id_col=id_col, **kw), store, batch_files)
    return current_snapshot(spark, store, "current").select(id_col, "features", "seq")


def upsert_item_features_job(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_files: int = 4
) -> DataFrame:
    """Keep the current item feature table up to date batch by batch; return it after all files."""
    return _upsert_features_job(spark, data_dir, store, batch_files, "item_feature_lines", "item_id")


def upsert_user_features_job(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_files: int = 4
) -> DataFrame:
    """Keep the current user feature table up to date batch by batch; return it after all files."""
    return _upsert_features_job(spark, data_dir, store, batch_files, "user_feature_lines", "user_id")


def incremental_item_mean_job(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Fold rating batches into stored per-item sums; return ``item_id, mean_rating, n_rows``."""
    store = store or run_dir(spark, "incremental_item_mean")
    lines = read_table(spark, data_dir, "rating_lines")
    stop_resume_rerun(lambda **kw: fold_item_sum_batches(spark, lines, **kw), store, batch_files)
    sums = current_snapshot(spark, store, "sums")
    return sums.select(
        "item_id", (F.col("rating_sum") / F.col("n_rows")).alias("mean_rating"), F.col("n_rows").cast("bigint")
    )


def _current_sql(valid_sql: str, key: str, values: list[str]) -> str:
    picked = ", ".join(f"(arg_max({{'v': {v}}}, seq)).v AS {v}" for v in values)
    return f"SELECT {key}, {picked}, max(seq) AS seq FROM ({valid_sql}) GROUP BY {key}"


# After all batches the current tables equal the latest valid row per key over the whole feed.
MERGE_LATEST_RATINGS_SQL = _current_sql(feeds.VALID_RATINGS_SQL, "user_id, item_id", ["rating", "rated_at"])
UPSERT_ITEM_FEATURES_SQL = _current_sql(feeds.VALID_ITEM_FEATURES_SQL, "item_id", ["features"])
UPSERT_USER_FEATURES_SQL = _current_sql(feeds.VALID_USER_FEATURES_SQL, "user_id", ["features"])
