"""A ratings table without double deliveries: a file delivered again replaces its first delivery.

A file named ``<name>.redo.csv`` is a new delivery of ``<name>.csv``. Once it is there, with good lines or
bad, no line of the replaced file counts, whichever of the two arrived first. Readers leave out the
lines of replaced files at once; they also leave the stored tables whenever folders are brought together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.plans import incremental
from loomrec.session import materialize, run_dir
from loomrec.sources import feeds
from loomrec.sources.tables import read_table

# How the name of a new delivery ends; a plain ending in its place gives the name of the replaced file.
AGAIN, PLAIN = ".redo.csv", ".csv"


def without_replaced(delivered: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Drops rows of files that one of the ``delivered`` ones (``file_name``) replaces."""
    again = delivered.where(F.endswith("file_name", F.lit(AGAIN)))
    stem = F.expr(f"left(file_name, length(file_name) - {len(AGAIN)})")
    replaced = again.select(F.concat(stem, F.lit(PLAIN)).alias("file_name")).distinct()
    return lambda rows: rows.join(replaced, "file_name", "left_anti")


def load_deliveries(spark: SparkSession, rating_lines: DataFrame, store: str, **kw) -> int:
    """Add each batch's lines to the stored ``ratings`` and ``quarantine`` and withdraw those of replaced files."""

    def apply(batch: int, lines: DataFrame) -> None:
        classified = feeds.parsed_once(feeds.classify_rating_lines(lines))
        delivered = classified.select("file_name").distinct()
        log = incremental.committed_log(spark, store)
        merge = without_replaced(materialize(delivered if log is None else delivered.union(log.select("file_name"))))
        good = classified.where(F.col("reason").isNull()).select(incremental.RATING_COLUMNS)
        incremental.write_changes(spark, good, f"{store}/ratings", batch, merge)
        incremental.write_changes(spark, feeds.quarantined(classified), f"{store}/quarantine", batch, merge)

    return incremental.run_batches(spark, rating_lines, store, apply, **kw)


def current_lines(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """The ``ratings`` or ``quarantine`` rows of all files that no other has replaced; None before the first batch."""
    log = incremental.committed_log(spark, store)
    return None if log is None else incremental.current_snapshot(spark, store, table, without_replaced(log))


def replace_redelivered_files_job(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_files: int = incremental.BATCH_FILES
) -> DataFrame:
    """Load the ratings feed batch by batch; files delivered again replace their first delivery.

    Columns: ``seq, file_name, user_id, item_id, rating, rated_at``.
    """
    store = store or run_dir(spark, "replace_redelivered_files")
    lines = read_table(spark, data_dir, "rating_lines")
    incremental.stop_resume_rerun(lambda **kw: load_deliveries(spark, lines, **kw), store, batch_files)
    return current_lines(spark, store, "ratings").select(incremental.RATING_COLUMNS)


REPLACE_REDELIVERED_FILES_SQL = f"""
SELECT seq, file_name, user_id_raw AS user_id, item_id_raw AS item_id, rating_raw AS rating, rated_at
FROM ({feeds.CLASSIFIED_RATING_LINES_SQL}) WHERE reason IS NULL AND file_name NOT IN
  (SELECT left(file_name, length(file_name) - {len(AGAIN)}) || '{PLAIN}' FROM rating_lines WHERE suffix(file_name, '{AGAIN}'))
"""
