"""Stored item-CF predictions that follow the ratings feed without scoring every request again.

A store holds the current ratings, sums per item, the predictions and, for each refresh, what it
changed. A request is scored again only if new ratings can affect it: its user has rated since the
last refresh, or its item was rated and the prediction rests on the item's mean or its absence.
The ``refreshes`` log entry is the commit of a refresh; one that stopped earlier is simply redone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.operators import neighborhood
from loomrec.plans import incremental
from loomrec.plans.catalog import current_item_features
from loomrec.plans.recommend import PREDICT_ITEM_CF_SQL
from loomrec.session import materialize, run_dir
from loomrec.sources import feeds
from loomrec.sources.tables import read_table

# A prediction that moved by no more than this has not changed.
TOLERANCE = 1e-9
# When the first predictions of the job were made.
PREDICTED_AT = datetime(2026, 7, 1, tzinfo=timezone.utc)

_PREDICTION = ["request_id", "user_id", "item_id", "prediction", "source"]
_CHANGE = ["request_id", "user_id", "item_id", "old_prediction", "old_source", "new_prediction", "new_source"]


def load_rating_changes(spark: SparkSession, rating_lines: DataFrame, store: str, **kw) -> int:
    """Fold each batch's ratings into ``current`` and ``sums`` and note in ``rated`` which pairs it holds."""

    def apply(batch: int, lines: DataFrame) -> None:
        classified = feeds.parsed_once(feeds.classify_rating_lines(lines))
        valid = classified.where(F.col("reason").isNull())
        sums = valid.select("item_id", F.col("rating").alias("rating_sum"), F.lit(1).cast("bigint").alias("n_rows"))
        incremental.write_changes(spark, valid.select("seq", "user_id", "item_id", "rating"), f"{store}/current", batch)
        incremental.write_changes(spark, sums, f"{store}/sums", batch)
        incremental.write_batch(valid.select("user_id", "item_id").distinct(), f"{store}/rated", batch)
        incremental.write_batch(feeds.quarantined(classified), f"{store}/quarantine", batch)

    return incremental.run_batches(spark, rating_lines, store, apply, **kw)


def _last_refresh(spark: SparkSession, store: str) -> tuple[int, int]:
    """Number of the last committed refresh and the last rating batch that it took in; -1 when none."""
    log = incremental.read_or_none(spark, f"{store}/refreshes")
    last = None if log is None else log.agg(F.max(F.struct("batch", "rating_batch"))).first()[0]
    return (-1, -1) if last is None else (int(last.batch), int(last.rating_batch))


def _newest(predictions: DataFrame) -> DataFrame:
    return feeds.latest_by_key(predictions, ["request_id"], _PREDICTION[1:], "refresh")


def stored_predictions(spark: SparkSession, store: str) -> DataFrame | None:
    """``request_id, user_id, item_id, prediction, source`` as of the last refresh; None before the first."""
    paths = [f"{store}/predictions/batch={batch}" for batch in incremental.folders(_last_refresh(spark, store)[0] + 1)]
    return _newest(spark.read.parquet(*paths)).select(_PREDICTION) if paths else None


def _to_score(spark: SparkSession, requests: DataFrame, store: str, since: int) -> DataFrame:
    """Requests without a stored prediction, and those that ratings of batches after ``since`` can affect."""
    given = neighborhood.distinct_requests(requests)
    stored = stored_predictions(spark, store)
    if stored is None:
        return given.withColumns({"old_prediction": F.lit(None).cast("double"), "old_source": F.lit(None).cast("string")})
    stored = stored.select("request_id", F.col("prediction").alias("old_prediction"), F.col("source").alias("old_source"))
    rated = incremental.committed(spark, store, "rated").where(F.col("batch") > since)
    users = rated.select("user_id").distinct().withColumn("user_rated", F.lit(True))
    items = rated.select("item_id").distinct().withColumn("item_rated", F.lit(True))
    found = given.join(stored, "request_id", "left").join(users, "user_id", "left").join(items, "item_id", "left")
    by_item = F.col("item_rated") & F.col("old_source").isin("item_mean", "default")
    affected = F.col("old_source").isNull() | F.col("user_rated") | by_item
    return found.where(affected).select("request_id", "user_id", "item_id", "old_prediction", "old_source")


def refresh_predictions(
    spark: SparkSession, requests: DataFrame, item_current: DataFrame, store: str, dimension: int = feeds.ITEM_DIMENSION
) -> DataFrame:
    """Bring the predictions of ``store`` up to date with its ratings and return what changed.

    One row per request whose source differs or whose prediction moved by more than ``TOLERANCE``:
    ``request_id, user_id, item_id, old_prediction, old_source, new_prediction, new_source``. The old values
    are null for a request seen for the first time. With nothing new the store stays as it is.

    ``item_current`` holds the item vectors (``item_id, features``). They are taken to be those of the
    earlier refreshes: a new vector alone does not cause a request to be scored again.
    """
    refresh, since = _last_refresh(spark, store)
    rating_batch = incremental.last_batch(spark, store)
    if rating_batch < 0:
        raise ValueError(f"no ratings have been loaded into {store}")
    asked = materialize(_to_score(spark, requests, store, since))
    latest = incremental.current_snapshot(spark, store, "current")
    sums = incremental.current_snapshot(spark, store, "sums")
    means = sums.select("item_id", (F.col("rating_sum") / F.col("n_rows")).alias("mean_rating"))
    scored = neighborhood.predict_item_cf(asked, latest, means, item_current, dimension)
    scored = scored.select("request_id", F.col("prediction").alias("new_prediction"), F.col("source").alias("new_source"))
    moved = F.abs(F.col("new_prediction") - F.col("old_prediction")) > TOLERANCE
    differs = ~F.col("new_source").eqNullSafe(F.col("old_source")) | moved
    changed = materialize(asked.join(scored, "request_id").where(differs).select(_CHANGE))
    if rating_batch > since or not changed.isEmpty():
        new = changed.withColumnsRenamed({"new_prediction": "prediction", "new_source": "source"})
        new = new.select(*_PREDICTION, F.lit(refresh + 1).alias("refresh"))
        incremental.write_changes(spark, new, f"{store}/predictions", refresh + 1, _newest)
        incremental.write_batch(changed, f"{store}/changes", refresh + 1)
        entry = spark.range(1).select(F.lit(rating_batch).alias("rating_batch"))
        incremental.write_batch(entry.coalesce(1), f"{store}/refreshes", refresh + 1)
    return changed


def refresh_stored_predictions_job(
    spark: SparkSession, data_dir: str, store: str | None = None, predicted_at: datetime = PREDICTED_AT
) -> DataFrame:
    """Predict all requests from the rating files landed before ``predicted_at``, load the others and refresh.

    Returns the changes of the refresh (see :func:`refresh_predictions`). Files without a known landing
    time count as later ones.
    """
    store = store or run_dir(spark, "refresh_stored_predictions")
    lines, requests = read_table(spark, data_dir, "rating_lines"), read_table(spark, data_dir, "score_requests")
    items = materialize(current_item_features(spark, data_dir))
    landed = read_table(spark, data_dir, "feed_files").where(F.col("landed_at") < F.lit(predicted_at)).select("file_name")
    load_rating_changes(spark, lines.join(landed, "file_name", "left_semi"), store, batch_files=1000)
    refresh_predictions(spark, requests, items, store)
    load_rating_changes(spark, lines, store, batch_files=1000)
    return refresh_predictions(spark, requests, items, store)


_EARLIER_LINES_SQL = f"""FROM (SELECT * FROM rating_lines WHERE file_name IN
  (SELECT file_name FROM feed_files WHERE landed_at < TIMESTAMP '{PREDICTED_AT:%Y-%m-%d %H:%M:%S}'))"""
REFRESH_STORED_PREDICTIONS_SQL = f"""
SELECT request_id, n.user_id, n.item_id, o.prediction AS old_prediction, o.source AS old_source,
       n.prediction AS new_prediction, n.source AS new_source
FROM ({PREDICT_ITEM_CF_SQL}) n JOIN ({PREDICT_ITEM_CF_SQL.replace("FROM rating_lines", _EARLIER_LINES_SQL)}) o USING (request_id)
WHERE o.source <> n.source OR abs(o.prediction - n.prediction) > {TOLERANCE}
"""
