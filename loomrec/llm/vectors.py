"""Embedding vectors as whole numbers: which rows are usable, and their components as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows whose vector has no null or non-finite component.

    Rows without a vector or without an id go too.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    found = vectors.where(F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull())
    return found.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def whole_numbers(vectors: pa.Array, scale: int, limit: int, width: int = 0) -> np.ndarray:
    """``floor(scale * x)`` of every component of every vector, one row each.

    There are ``width`` columns, or more if a vector is longer; vectors that are shorter count as if
    they had zeros behind. A component beyond ``limit`` is an error, as later sums could overflow.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > limit:
        raise OverflowError(f"a vector component is beyond {limit / scale}: exact sums could overflow")
    out = np.zeros((len(lengths), max(width, lengths.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values.astype(np.int64)
    return out
