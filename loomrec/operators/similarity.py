"""Rescaled cosine similarity between feature vectors, computed block by block.

``sim(a, b) = (a·b / (|a| |b|) + 1) / 2``: 1 for the same direction, 0.5 for orthogonal, 0 for
opposite, null when either vector is all zeros.

Exact all-pairs work is quadratic. It is done in small matrices (see :mod:`loomrec.operators.pairing`), of
which only what the caller asks for is kept: every pair, the pairs above a threshold, or each id's best ``k``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomrec.functions.vectors import norm, unit
from loomrec.operators.pairing import BLOCK_ROWS, Tile, marked, score_all, top_k
from loomrec.operators.pairing import best_per_row as _best_per_row
from loomrec.session import materialize

# Block tasks run in Python workers; ship this module's code with them so that executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unit_vectors(current: DataFrame, id_col: str, dimension: int) -> DataFrame:
    """``id, unit`` for every id; ``unit`` is null for a zero vector."""
    with_norm = current.select(F.col(id_col).alias("id"), "features", norm(F.col("features"), dimension).alias("_norm"))
    return with_norm.select("id", unit(F.col("features"), F.col("_norm")).alias("unit"))


def _similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every left with every right unit vector; NaN where one has no direction."""
    found = (a / 2) @ b.T
    found += 0.5
    return found


def _pair_rows(a: np.ndarray, b: np.ndarray, similarity: np.ndarray) -> pa.RecordBatch:
    columns = pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(similarity, from_pandas=True)
    return pa.RecordBatch.from_arrays(list(columns), ["a", "b", "similarity"])


def _all_pairs(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
    for _, a_ids, b_ids, found, _ in tiles:
        same = (a_ids[:, None] == b_ids) & ~np.isnan(found)
        found = np.where(same, 1.0, np.clip(found, 0.0, 1.0))
        yield _pair_rows(np.repeat(a_ids, len(b_ids)), np.tile(b_ids, len(a_ids)), found.ravel())


def _pairs_from(threshold: float):
    def run(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
        for _, a_ids, b_ids, found, own in tiles:
            rows, places = marked(found >= threshold)
            a, b = a_ids[rows], b_ids[places]
            # Within a block each pair comes up both ways.
            keep = ~own[places] | (a < b)
            yield _pair_rows(np.minimum(a, b)[keep], np.maximum(a, b)[keep], found[rows, places][keep])

    return run


PAIR_SCHEMA = "a int, b int, similarity double"


def all_pairs_similarity(
    current: DataFrame, id_col: str, dimension: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Similarity of every ordered pair of ids having a vector, diagonal included: n² rows.

    ``current`` holds one vector per id (``<id_col>, features``). Pairs with a zero vector are
    kept with a null similarity.
    """
    none = F.array_repeat(F.lit(float("nan")), dimension)
    vectors = materialize(unit_vectors(current, id_col, dimension).select("id", F.coalesce("unit", none).alias("v")))
    return score_all(vectors, vectors, _similarities, _all_pairs, PAIR_SCHEMA, block_rows)


def _directions(current: DataFrame, id_col: str, dimension: int) -> DataFrame:
    """``id, v`` of the vectors that are not zero, computed once."""
    return materialize(unit_vectors(current, id_col, dimension).where(F.col("unit").isNotNull()).select("id", F.col("unit").alias("v")))


def pairs_above_threshold(
    current: DataFrame, id_col: str, dimension: int, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Unordered pairs of distinct ids (a < b) whose similarity is at least ``threshold``."""
    vectors = _directions(current, id_col, dimension)
    return score_all(vectors, vectors, _similarities, _pairs_from(threshold), PAIR_SCHEMA, block_rows, once=True)


def rank_candidates(candidates: DataFrame, k: int, key: str = "a", other: str = "b", score: str = "similarity") -> DataFrame:
    """Keep each key's best ``k`` candidates, ranked by score descending, then smaller id."""
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(other).asc())
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k_neighbors(
    current: DataFrame, id_col: str, dimension: int, k: int = 20, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Each non-zero id's ``k`` most similar other non-zero ids: ``a, rank, b, similarity``."""
    vectors = _directions(current, id_col, dimension)
    # No id is its own neighbour.
    itself = vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))
    top = top_k(vectors, vectors, _similarities, k, block_rows, excluded=itself)
    return top.select(F.col("a").cast("int").alias("a"), "rank", F.col("b").cast("int").alias("b"), F.col("score").alias("similarity"))
