"""Recovery of quarantined rating lines that were damaged only in encoding or separator.

A repair works on a store that :func:`loomrec.plans.incremental.ingest_rating_batches` fills, and is a
batch of its own there. It writes the recovered rows to ``ratings`` and all lines that stay bad to a
new ``quarantine`` folder, which takes the place of the earlier ones; only then is the batch committed.
A repair that stops between the two writes has changed nothing that readers see, and the next one
starts over, so no line is ever in both tables or in neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.functions.fields import ASCII_DIGITS
from loomrec.plans import incremental
from loomrec.session import materialize, run_dir
from loomrec.sources import feeds
from loomrec.sources.tables import read_table

# The digits 0 to 9 in full-width form, as some input methods write them.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
BYTE_ORDER_MARK = "\ufeff"


def repaired_line(line: Column) -> Column:
    """``line`` with plain digits and commas: no byte-order marks, full-width digits or semicolons."""
    # A character without a counterpart in the second list is removed.
    return F.translate(line, FULL_WIDTH_DIGITS + ";" + BYTE_ORDER_MARK, ASCII_DIGITS + ",")


def repair_rating_batches(spark: SparkSession, store: str) -> int:
    """Move the quarantined lines of ``store`` that can be repaired to its ratings; return their number.

    With nothing to recover, a rerun included, the store stays as it is.
    """
    waiting = incremental.committed_quarantine(spark, store)
    if waiting is None:
        return 0
    given = waiting.withColumnsRenamed({"line": "given_line", "reason": "given_reason"})
    # Both tables take their rows from here, so every line is parsed once.
    parsed = materialize(feeds.classify_rating_lines(given.withColumn("line", repaired_line(F.col("given_line")))))
    recovered = parsed.where(F.col("reason").isNull())
    count = recovered.count()
    if count:
        batch = incremental.last_batch(spark, store) + 1
        incremental.write_batch(recovered.select(incremental.RATING_COLUMNS), f"{store}/ratings", batch)
        bad = parsed.where(F.col("reason").isNotNull()).drop("line", "reason")
        bad = bad.withColumnsRenamed({"given_line": "line", "given_reason": "reason"})
        incremental.write_batch(bad.select(waiting.columns), f"{store}/quarantine", batch)
        incremental.commit_repair(spark, store, batch)
    return count


def recovered_ratings(spark: SparkSession, store: str) -> DataFrame:
    """The rating rows that repairs have added to ``store``."""
    repairs = incremental.committed_log(spark, store).where(F.col("file_name").isNull()).select("batch")
    return incremental.committed(spark, store, "ratings").join(repairs, "batch", "left_semi").select(incremental.RATING_COLUMNS)


def repair_quarantined_ratings_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the ratings feed, repair its quarantine and return the recovered rows.

    Columns: ``seq, file_name, user_id, item_id, rating, rated_at``. The repair runs twice; the second run
    finds nothing left to recover.
    """
    store = store or run_dir(spark, "repair_quarantined_ratings")
    incremental.ingest_rating_batches(spark, read_table(spark, data_dir, "rating_lines"), store, batch_files=1000)
    for _ in range(2):
        repair_rating_batches(spark, store)
    return recovered_ratings(spark, store)


# Lines that only the repair makes valid.
_REPAIRED_LINES_SQL = f"""
SELECT * REPLACE (translate(line, '{FULL_WIDTH_DIGITS};' || chr(65279), '{ASCII_DIGITS},') AS line)
FROM ({feeds.CLASSIFIED_RATING_LINES_SQL}) WHERE reason IS NOT NULL
"""
REPAIR_QUARANTINED_RATINGS_SQL = f"""
WITH repaired AS ({_REPAIRED_LINES_SQL})
SELECT seq, file_name, user_id_raw AS user_id, item_id_raw AS item_id, rating_raw AS rating, rated_at
FROM ({feeds.CLASSIFIED_RATING_LINES_SQL.replace("FROM rating_lines", "FROM (SELECT seq, file_name, line_no, line, rated_at FROM repaired)")})
WHERE reason IS NULL
"""
