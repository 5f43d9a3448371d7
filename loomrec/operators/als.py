"""ALS matrix factorisation: training, scoring, persistence, training error and top-N lists.

Training uses Spark ML's explicit-feedback ALS with rank 10, 10 iterations and regularisation
0.01 (the older RDD API's default; the DataFrame API would use 0.1). Every valid rating row is a
training row, so a pair rated k times weighs k times.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.operators.pairing import BLOCK_ROWS, dot_scores, top_k

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.01
NO_MODEL_MESSAGE = "No model found!"
INT_MIN, INT_MAX = -2147483648, 2147483647
# The greatest single-precision number.
SINGLE_MAX = 3.4028234663852886e38


def train_als(
    ratings: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = 0,
    num_blocks: int | None = None,
    checkpoint_interval: int = 10,
) -> ALSModel:
    """Fit explicit-feedback ALS on ``user_id, item_id, rating`` rows; factors may be negative.

    Spark ML checkpoints the factor lineage every ``checkpoint_interval`` iterations into the session's
    checkpoint folder, so a lost executor does not replay the whole fit, and then removes the shuffle
    files of the iterations before. Without ``num_blocks`` the user factors are cut into as many blocks
    as the cluster runs tasks at once (at least 10, at most 1000), so a large cluster is not limited to
    Spark ML's default of 10, and the item factors into half as many: in every iteration almost every
    user's factors go to each item block. The split decides the random start, so give ``num_blocks``,
    for both, to get the same factors on clusters of different sizes.

    Spark ML computes in single precision; a rating beyond its range stops the fit with an error.
    """
    if num_blocks is None:
        user_blocks = max(10, min(ratings.sparkSession.sparkContext.defaultParallelism, 1000))
        item_blocks = user_blocks // 2
    else:
        user_blocks = item_blocks = num_blocks
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        nonnegative=False,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        coldStartStrategy="nan",
        seed=seed,
        checkpointInterval=checkpoint_interval,
    )
    als = als.setNumUserBlocks(user_blocks).setNumItemBlocks(item_blocks)
    line = F.concat_ws(",", "user_id", "item_id", "rating")
    too_large = F.raise_error(F.concat(F.lit("rating beyond single precision: "), line))
    rating = F.when(F.abs("rating") > SINGLE_MAX, too_large).otherwise(F.col("rating")).alias("rating")
    return als.fit(ratings.select("user_id", "item_id", rating))


def factor_rows(model: ALSModel) -> DataFrame:
    """``side, id, features`` for both factor tables of a model."""
    return model.userFactors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    )


def _scored_columns(scored: DataFrame) -> DataFrame:
    """Request columns with their original 64-bit id types and the prediction as a double."""
    return scored.select(
        "request_id",
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def predict_als(model: ALSModel, requests: DataFrame) -> DataFrame:
    """Raw factor dot product per distinct request; null or unknown ids give no row."""
    req = requests.select("request_id", "user_id", "item_id").dropDuplicates(["request_id"])
    # ALS ids are 32-bit; an id outside that range, or a null user, cannot have factors.
    known = req.where(F.col("user_id").between(INT_MIN, INT_MAX) & F.col("item_id").between(INT_MIN, INT_MAX))
    scored = model.copy({model.coldStartStrategy: "drop"}).transform(known)
    return _scored_columns(scored)


def load_als_model(path: str) -> ALSModel:
    """Restore a saved model; any failure to load is ``RuntimeError('No model found!')``."""
    try:
        return ALSModel.load(path)
    except Exception as exc:
        raise RuntimeError(NO_MODEL_MESSAGE) from exc


def save_als_model(model: ALSModel, path: str, overwrite: bool = False) -> None:
    """Write the model to ``path``; an existing path fails unless ``overwrite`` is asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def predict_als_strict(model: ALSModel | None, requests: DataFrame, model_path: str | None = None) -> DataFrame:
    """Score every distinct request, loading the saved model when none is given.

    Fails with ``RuntimeError('No model found!')`` when no model loads, and with ``ValueError``
    naming an id when a request has a null user or an id without factors.
    """
    if model is None:
        if model_path is None:
            raise RuntimeError(NO_MODEL_MESSAGE)
        model = load_als_model(model_path)
    req = requests.select("request_id", "user_id", "item_id").dropDuplicates(["request_id"])
    users = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), F.lit(True).alias("_u"))
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"), F.lit(True).alias("_i"))
    checked = req.join(users, "user_id", "left").join(items, "item_id", "left")
    bad = checked.where(F.col("_u").isNull() | F.col("_i").isNull()).select(
        "request_id", "user_id", "item_id", F.col("_u").isNull().alias("user_unknown")
    )
    first = bad.limit(1).collect()
    if first:
        r = first[0]
        if r.user_id is None:
            raise ValueError(f"request {r.request_id} has no user id")
        which = f"user id {r.user_id}" if r.user_unknown else f"item id {r.item_id}"
        raise ValueError(f"request {r.request_id}: {which} has no ALS factors")
    scored = model.copy({model.coldStartStrategy: "nan"}).transform(req)
    return _scored_columns(scored)


def repeated_pair_mse(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """MSE of ``rating`` against ``prediction`` with every rating row joined to every prediction row of its pair.

    A pair with k rating rows and one prediction per row gives k² joined rows. All k predictions
    of a pair are equal, so the k² squared errors sum to k·Σ c·(r − p)² over the pair's distinct
    ratings r with counts c. Aggregating that per pair avoids building the k² rows, which a
    much-repeated pair (a shared account re-rating one item) would make enormous.

    ``predictions`` holds one ``prediction`` per distinct ``user_id, item_id``.
    Returns one row ``mse, pairs``; ``pairs`` is Σ k².
    """
    by_value = ratings.groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    scored = by_value.join(predictions.select("user_id", "item_id", "prediction"), ["user_id", "item_id"])
    per_pair = scored.groupBy("user_id", "item_id").agg(
        F.sum("c").alias("k"),
        F.sum(F.col("c") * F.pow(F.col("rating") - F.col("prediction"), 2)).alias("sse"),
    )
    return per_pair.agg(
        F.try_divide(F.sum(F.col("k") * F.col("sse")), F.sum(F.col("k") * F.col("k"))).alias("mse"),
        F.coalesce(F.sum(F.col("k") * F.col("k")), F.lit(0)).cast("bigint").alias("pairs"),
    )


def training_mse(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """Training-set MSE with the repeated-pair weighting of scoring every rating row: ``mse, pairs``."""
    pairs = ratings.select("user_id", "item_id").distinct()
    preds = model.copy({model.coldStartStrategy: "drop"}).transform(pairs)
    return repeated_pair_mse(ratings, preds.select("user_id", "item_id", F.col("prediction").cast("double").alias("prediction")))


def recommend_top_items(model: ALSModel, ratings: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each user's ``k`` highest-scoring items among those they never rated: ``user_id, rank, item_id, score``.

    Each task holds a block of users with the pairs they rated, scores all items for them in small
    matrices as the items pass by and keeps each user's best ``k`` (see :mod:`loomrec.operators.pairing`).
    """
    users = model.userFactors.select(F.col("id"), F.col("features").cast("array<double>").alias("v"))
    items = model.itemFactors.select(F.col("id"), F.col("features").cast("array<double>").alias("v"))
    rated = ratings.select(F.col("user_id").alias("a"), F.col("item_id").alias("b")).distinct()
    top = top_k(users, items, dot_scores, k, block_rows, excluded=rated)
    # ALS ids are 32-bit by construction.
    return top.select(
        F.col("a").cast("int").alias("user_id"), "rank", F.col("b").cast("int").alias("item_id"), "score"
    )
