"""New ALS factors for some users, from the factors that their items already have.

With the item factors fixed, a user's factors are the answer to a small least-squares problem of their
own, so users who rated since the last training, new ones included, need no new training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.operators.als import REG_PARAM


def fitted_users(ratings: DataFrame, item_factors: DataFrame, rank: int, reg_param: float = REG_PARAM) -> DataFrame:
    """Factors of every user of ``ratings`` who rated an item with factors: ``user_id, n_ratings, features``.

    ``features`` is the x with the least ``sum((rating - x·y)²) + reg_param * n_ratings * |x|²`` over the
    user's ratings of such items, y being the item's ``features`` in ``item_factors`` (with ``id``).

    Repeated pairs are summed up first, so a user has one row for each item at most. These rows meet before
    they are added up: most users rated far fewer items than they have sums, ``rank * (rank + 3) / 2``, and
    every task would send its own sums of them.
    """
    pairs = ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    items = item_factors.select(F.col("id").alias("item_id"), "features")
    met = pairs.join(items, "item_id").repartition("user_id").withColumn("y", F.col("features").cast("array<double>"))
    y, places = F.col("y"), [(i, j) for i in range(rank) for j in range(i, rank)]
    squares = [F.sum(F.col("n") * y[i] * y[j]).alias(f"s{i}_{j}") for i, j in places]
    products = [F.sum(F.col("total") * y[i]).alias(f"p{i}") for i in range(rank)]
    sums = met.groupBy("user_id").agg(F.sum("n").alias("n_ratings"), *squares, *products)
    rows, columns = np.array(places).T

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, *values = (batch.column(i).to_numpy() for i in range(1, batch.num_columns))
            left = np.zeros((batch.num_rows, rank, rank))
            left[:, rows, columns] = left[:, columns, rows] = np.column_stack(values[: len(places)])
            left[:, range(rank), range(rank)] += reg_param * n[:, None]
            found = np.linalg.solve(left, np.column_stack(values[len(places) :])[:, :, None])
            features = pa.FixedSizeListArray.from_arrays(pa.array(found.astype(np.float32).ravel()), rank)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), features.cast(pa.list_(pa.float32()))], ["user_id", "n_ratings", "features"])

    return sums.mapInArrow(solve, "user_id int, n_ratings bigint, features array<float>")


def with_user_factors(model: ALSModel, user_factors: DataFrame) -> ALSModel:
    """``model`` with the given user factors (``id, features``); item factors and settings stay."""
    jvm, given = user_factors.sparkSession._jvm, model._java_obj
    changed = jvm.org.apache.spark.ml.recommendation.ALSModel(given.uid(), given.rank(), user_factors._jdf, given.itemFactors())
    return ALSModel._from_java(given.copyValues(changed, jvm.org.apache.spark.ml.param.ParamMap()))


def update_users(model: ALSModel, ratings: DataFrame, rated_since: DataFrame, reg_param: float = REG_PARAM) -> tuple[ALSModel, DataFrame]:
    """``model`` with new factors for the users of ``rated_since``, and these factors.

    ``ratings`` holds all ratings, those that the model knows included; ``rated_since`` the ``user_id`` of
    those who rated since. The second result has ``user_id, n_ratings, features`` of each user who rated an
    item that the model knows. All other users keep their factors.
    """
    theirs = ratings.join(rated_since.select("user_id").distinct(), "user_id", "left_semi")
    fitted = fitted_users(theirs, model.itemFactors, model.rank, reg_param)
    changed = fitted.select(F.col("user_id").alias("id"), "features")
    return with_user_factors(model, model.userFactors.join(changed, "id", "left_anti").unionByName(changed)), fitted
