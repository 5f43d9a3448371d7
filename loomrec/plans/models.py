"""ALS jobs: train, score, persist, evaluate and recommend, plus the combined scoring job.

Jobs that persist a model take an optional ``model_path``; without one they use a new folder
under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import math
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomrec.operators import aggregates, als, evaluation, fold_in, neighborhood
from loomrec.plans.catalog import current_item_features, current_user_features, ratings
from loomrec.session import materialize, run_dir
from loomrec.sources.feeds import ITEM_DIMENSION, USER_DIMENSION, classify_rating_lines
from loomrec.sources.tables import read_table

# Settings that a search tries: every rank with every regularisation strength.
RANKS, REG_PARAMS = (5, 10, 20), (0.01, 0.1, 1.0)
# Models that a search trains at the same time.
PARALLEL_FITS = 3
# Ratings that a block of such a model holds at most, about, and iterations after which shuffle files go.
BLOCK_RATINGS, KEPT_ITERATIONS = 1 << 24, 3

# When the last full training of the shop's model took place.
LAST_TRAINING = "2026-06-01T00:00:00Z"


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def train_als_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of an ALS model fitted on every valid rating row: ``side, id, features``."""
    return als.factor_rows(als.train_als(ratings(spark, data_dir)))


def predict_als_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS score of each distinct request whose user and item both have factors."""
    model = als.train_als(ratings(spark, data_dir))
    return als.predict_als(model, _requests(spark, data_dir))


def predict_als_strict_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every known request with the model saved at ``model_path``; any unknown id is an error.

    Without a path the job trains and saves a model first, then scores from the saved copy.
    """
    if model_path is None:
        model_path = f"{run_dir(spark, 'predict_als_strict')}/model"
        als.save_als_model(als.train_als(ratings(spark, data_dir)), model_path)
    return als.predict_als_strict(None, read_table(spark, data_dir, "known_requests"), model_path)


def save_als_model_job(spark: SparkSession, data_dir: str, model_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Train, save to ``model_path`` and return the saved factors read back from it."""
    path = model_path or f"{run_dir(spark, 'save_als_model')}/model"
    als.save_als_model(als.train_als(ratings(spark, data_dir)), path, overwrite=overwrite)
    return als.factor_rows(ALSModel.load(path))


def load_als_model_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Factors of the model restored from ``model_path`` (trained and saved first when not given)."""
    if model_path is None:
        model_path = f"{run_dir(spark, 'load_als_model')}/model"
        als.save_als_model(als.train_als(ratings(spark, data_dir)), model_path)
    return als.factor_rows(als.load_als_model(model_path))


def training_mse_als_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MSE of ALS with every rating row joined to every prediction row of its pair."""
    r = materialize(ratings(spark, data_dir).select("user_id", "item_id", "rating"))
    return als.training_mse(als.train_als(r), r)


def als_holdout_mse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS error on each user's latest rating, held out of training, beside an item-mean baseline."""
    train, test = evaluation.hold_out_latest(ratings(spark, data_dir))
    train = materialize(train)
    return evaluation.holdout_mse(als.train_als(train), train, test)


def recommend_top_items_als_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best-scoring items that the user has never rated."""
    r = materialize(ratings(spark, data_dir))
    return als.recommend_top_items(als.train_als(r), r, k)


def train_evaluate_save_als(
    spark: SparkSession, rating_rows: DataFrame, model_path: str
) -> tuple[ALSModel, DataFrame]:
    """Fit, report training MSE, save (replacing an earlier model) and reload.

    Returns the reloaded model and one row ``mse, pairs, users, items``.
    """
    model = als.train_als(rating_rows)
    mse = als.training_mse(model, rating_rows).collect()[0]
    als.save_als_model(model, model_path, overwrite=True)
    reloaded = als.load_als_model(model_path)
    users, items = reloaded.userFactors.count(), reloaded.itemFactors.count()
    report = spark.createDataFrame(
        [(mse.mse, mse.pairs, users, items)], "mse double, pairs bigint, users bigint, items bigint"
    )
    return reloaded, report


def train_evaluate_save_als_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The training job: fit on all ratings, report training error, save and reload the model."""
    path = model_path or f"{run_dir(spark, 'train_evaluate_save_als')}/model"
    rows = ratings(spark, data_dir).select("user_id", "item_id", "rating")
    _, report = train_evaluate_save_als(spark, materialize(rows), path)
    return report


def score_all_methods(
    requests: DataFrame,
    rating_rows: DataFrame,
    user_current: DataFrame,
    item_current: DataFrame,
    model: ALSModel,
) -> DataFrame:
    """User CF, item CF and ALS side by side for each distinct request.

    ``als`` is null when the user id is null or either id has no factors.
    """
    pairs = materialize(aggregates.pair_summary(rating_rows))
    latest, means = pairs.drop("rating_sum"), aggregates.item_mean_from_pairs(pairs)
    user_cf = neighborhood.predict_user_cf(requests, latest, means, user_current, USER_DIMENSION)
    item_cf = neighborhood.predict_item_cf(requests, latest, means, item_current, ITEM_DIMENSION)
    scored = als.predict_als(model, requests)
    return (
        user_cf.select("request_id", "user_id", "item_id", F.col("prediction").alias("user_cf"))
        .join(item_cf.select("request_id", F.col("prediction").alias("item_cf")), "request_id")
        .join(scored.select("request_id", F.col("prediction").alias("als")), "request_id", "left")
    )


def predict_all_methods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS, then score every distinct request by user CF, item CF and ALS."""
    r = materialize(ratings(spark, data_dir))
    model = als.train_als(r)
    users = materialize(current_user_features(spark, data_dir))
    items = materialize(current_item_features(spark, data_dir))
    return score_all_methods(_requests(spark, data_dir), r, users, items, model)


def compare_methods_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of user CF, item CF, ALS and the item mean on the same held-out ratings.

    Each user's latest pair is held out whole. One row ``pairs, user_cf_mse, item_cf_mse, als_mse,
    item_mean_mse``; the errors are null if no pair can be tested.
    """
    train, test = evaluation.hold_out_known(ratings(spark, data_dir))
    test = materialize(test)
    if test.isEmpty():
        none = "pairs bigint, user_cf_mse double, item_cf_mse double, als_mse double, item_mean_mse double"
        return spark.createDataFrame([(0, None, None, None, None)], none)
    users = materialize(current_user_features(spark, data_dir))
    items = materialize(current_item_features(spark, data_dir))
    requests = test.select(F.col("seq").alias("request_id"), *(F.col(c).cast("bigint").alias(c) for c in ("user_id", "item_id")))
    scored = (
        score_all_methods(requests, train, users, items, als.train_als(train))
        .join(test.select(F.col("seq").alias("request_id"), "rating"), "request_id")
        .join(aggregates.item_mean_rating(train).select("item_id", F.col("mean_rating").alias("item_mean")), "item_id")
    )
    methods = ("user_cf", "item_cf", "als", "item_mean")
    return scored.agg(F.count(F.lit(1)).alias("pairs"), *(F.avg(F.pow(F.col("rating") - F.col(m), 2)).alias(f"{m}_mse") for m in methods))


def top_items_hit_rate_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How many users find their held-out item in their ALS list, and in a list of the most-rated items.

    Lists hold ``k`` items that the user has not rated in training. One row ``users, als_hits,
    most_rated_hits``.
    """
    train, test = evaluation.hold_out_known(ratings(spark, data_dir))
    test = materialize(test)
    if test.isEmpty():
        return spark.createDataFrame([(0, 0, 0)], "users bigint, als_hits bigint, most_rated_hits bigint")
    listed = als.recommend_top_items(als.train_als(train), train, k).select("user_id", "item_id")
    als_hits = test.join(listed, ["user_id", "item_id"], "left_semi")
    popular = evaluation.most_rated_hits(train, test, k)
    counts = [rows.agg(F.count(F.lit(1)).alias(name)) for rows, name in ((test, "users"), (als_hits, "als_hits"), (popular, "most_rated_hits"))]
    return counts[0].join(counts[1]).join(counts[2])


def try_als_settings(train: DataFrame, test: DataFrame, settings: list[tuple[int, float]]) -> list[tuple[int, float, int, float | None]]:
    """``(rank, reg_param, pairs, mse)`` of each setting: a model of ``train`` scores the ``test`` rows.

    All models read the same ``train``, which should be stored. A few are trained at a time, so that the
    cluster has work while one of them waits for its last tasks. Together they have about one block for each
    task that the cluster runs at once, as every iteration sends almost all factors to every block. A single
    setting gets the usual blocks.
    """
    blocks = None
    if len(settings) > 1:
        share = train.sparkSession.sparkContext.defaultParallelism / min(PARALLEL_FITS, len(settings))
        blocks = math.ceil(max(share, train.count() / BLOCK_RATINGS))

    def attempt(setting: tuple[int, float]) -> tuple[int, float, int, float | None]:
        rank, reg_param = setting
        scored = als.train_als(train, rank=rank, reg_param=reg_param, num_blocks=blocks, checkpoint_interval=KEPT_ITERATIONS).transform(test)
        error = F.avg(F.pow(F.col("rating") - F.col("prediction").cast("double"), 2))
        return (rank, reg_param, *scored.agg(F.count(F.lit(1)), error).first())

    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(inheritable_thread_target(train.sparkSession)(attempt), settings, chunksize=1)


def select_als_parameters(rating_rows: DataFrame, model_path: str) -> DataFrame:
    """Save a model of all ratings with the rank and regularisation that predict held-out ratings best.

    Each user's latest pair is held out whole. One row for each setting tried: ``rank, reg_param, pairs,
    mse, chosen``. Of equal errors the smaller rank, then the weaker regularisation is chosen; where no pair
    can be tested, the usual setting. An earlier model at ``model_path`` is replaced.
    """
    train, test = evaluation.hold_out_known(rating_rows)
    test = materialize(test)
    settings = list(product(RANKS, REG_PARAMS))
    if test.isEmpty():
        tried, best = [(*s, 0, None) for s in settings], (als.RANK, als.REG_PARAM)
    else:
        tried = try_als_settings(train, test, settings)
        best = min(tried, key=lambda t: (t[3], t[0], t[1]))[:2]
    als.save_als_model(als.train_als(rating_rows, rank=best[0], reg_param=best[1]), model_path, overwrite=True)
    rows = [(*t, t[:2] == best) for t in tried]
    return rating_rows.sparkSession.createDataFrame(rows, "rank int, reg_param double, pairs bigint, mse double, chosen boolean")


def select_als_parameters_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Try nine ALS settings on held-out ratings, then train on all ratings with the best and save that model."""
    path = model_path or f"{run_dir(spark, 'select_als_parameters')}/model"
    return select_als_parameters(materialize(ratings(spark, data_dir)), path)


def update_als_users_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, trained_at: str = LAST_TRAINING) -> DataFrame:
    """Give users who rated since the last training up-to-date factors: ``user_id, n_ratings, new_user, features``.

    The model of all rating files that had landed by ``trained_at`` is saved as ``trained``, the one with
    the new user factors as ``updated``, both under ``out_dir``. ``new_user`` marks users whom the
    first does not know.
    """
    out = out_dir or run_dir(spark, "update_als_users")
    lines = classify_rating_lines(read_table(spark, data_dir, "rating_lines")).where(F.col("reason").isNull())
    landed = read_table(spark, data_dir, "feed_files").where(F.col("landed_at") < F.lit(trained_at).cast("timestamp"))
    known = landed.select("file_name", F.lit(True).alias("known")).distinct()
    rows = lines.join(known, "file_name", "left").select("user_id", "item_id", "rating", F.coalesce("known", F.lit(False)).alias("known"))
    rows = materialize(rows)
    als.save_als_model(als.train_als(rows.where("known")), f"{out}/trained", overwrite=True)
    model = als.load_als_model(f"{out}/trained")
    updated, fitted = fold_in.update_users(model, rows, rows.where("not known"))
    als.save_als_model(updated, f"{out}/updated", overwrite=True)
    had_factors = model.userFactors.select(F.col("id").alias("user_id"), F.lit(False).alias("new_user"))
    return fitted.join(had_factors, "user_id", "left").select(
        "user_id", "n_ratings", F.coalesce("new_user", F.lit(True)).alias("new_user"), "features"
    )
