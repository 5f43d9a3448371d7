"""Exact k-means over whole numbers, with Ptolemy's inequality to spare distances.

For a vector x, a centroid c and two pivots p and q, ``d(x,c) * d(p,q) >= |d(x,p) * d(c,q) - d(x,q) * d(c,p)|``.
The distances of all vectors to the pivots are kept with them, so after each move of the centroids a
few products tell which of them may be nearest to a vector. Only these are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.llm.vectors import usable_vectors, whole_numbers
from loomrec.session import materialize

#: Pivots are the first centroids, taken in pairs; so many at most.
PIVOTS = 8
#: Share by which a bound is lowered, far above the rounding errors of the products behind it.
SLACK = 1e-12
#: Components may reach this size, so that squared distances of a thousand dimensions fit 62 bits.
LIMIT = 1 << 24
#: Vectors that a task compares at once.
CHUNK_ROWS = 4096


def distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``one`` to the same row of ``two``."""
    apart = one - two
    return np.einsum("ij,ij->i", apart, apart)


def to_each(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of every row of ``points`` to every row of ``others``."""
    return np.sqrt(np.stack([distances(points, other) for other in others], axis=1).astype(np.float64))


@dataclass
class Centroids:
    """Centroids, with their distances to the pivots."""

    points: np.ndarray
    pivots: np.ndarray

    def __post_init__(self):
        self.reach = to_each(self.points, self.pivots)
        between = to_each(self.pivots, self.pivots)
        self.pairs = [(p, p + 1, between[p, p + 1]) for p in range(0, len(self.pivots) - 1, 2) if between[p, p + 1] > 0]

    def at_least(self, reach: np.ndarray) -> np.ndarray:
        """Lower bounds of the distances to all centroids, from the vectors' distances to the pivots."""
        bound = np.zeros((len(reach), len(self.points)))
        for p, q, between in self.pairs:
            one, two = reach[:, p, None] * self.reach[:, q], reach[:, q, None] * self.reach[:, p]
            np.maximum(bound, (np.abs(one - two) - SLACK * (one + two)) / between, out=bound)
        return bound

    def nearest(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid, the smaller number of equally near ones."""
        bound = self.at_least(reach)
        likely = bound.argmin(axis=1)
        known = distances(points, self.points[likely])
        near = bound * (1 - SLACK) <= np.sqrt(known.astype(np.float64))[:, None]
        near[np.arange(len(points)), likely] = True
        rows, columns = np.nonzero(near)
        exact = np.full(bound.shape, np.iinfo(np.int64).max)
        exact[rows, columns] = distances(points[rows], self.points[columns])
        cluster = exact.argmin(axis=1)
        return cluster, exact[np.arange(len(points)), cluster]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(start, CHUNK_ROWS)


_ASSIGNED = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])
_SUMS = pa.schema([("cluster", pa.int32()), ("place", pa.int32()), ("total", pa.int64())])


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimension: int = 64, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """The nearest centroid of each vector after ``rounds`` moves, and the centroids.

    ``vectors`` holds ``vec_id`` and ``embedding``; components count as ``floor(scale * x)``. The first centroids
    are the ``k`` vectors whose ids, with ``seed``, have the least SHA-256. Each round moves a centroid to the
    mean of its vectors, rounded down; one without vectors stays. Returns ``vec_id, cluster, distance``
    (squared) and the final centroids by number.

    Vectors that are null, have another length than ``dimension`` or hold a null or non-finite component
    are left out. Repeated rows count and are returned each; with fewer than ``k`` vectors there are fewer
    centroids, and an empty table gives no rows. Other columns are not read. Components beyond
    ``LIMIT / scale`` are an error.

    The Spark driver and the tasks hold the centroids, ``k * dimension`` numbers, but never the vectors.
    """
    usable = usable_vectors(vectors).where(F.size("embedding") == dimension)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order, "vec_id", "embedding").limit(k).toArrow().column("embedding").combine_chunks()
    points = whole_numbers(first, scale, LIMIT, dimension)
    if not len(points):
        return usable.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), []
    pivots = points[:PIVOTS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            reach = to_each(whole_numbers(batch.column("embedding"), scale, LIMIT), pivots)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(reach.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "embedding", "reach"])

    def assign(batch: pa.RecordBatch, centroids: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = whole_numbers(batch.column("embedding"), scale, LIMIT)
        reach = batch.column("reach").flatten().to_numpy().reshape(len(values), -1)
        return values, *centroids.nearest(values, reach)

    measured = materialize(usable.mapInArrow(measure, "vec_id long, embedding array<double>, reach array<double>"))
    for _ in range(rounds):
        centroids = Centroids(points, pivots)

        def add(batches: Iterator[pa.RecordBatch], centroids: Centroids = centroids) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids.points), dimension + 1), dtype=np.int64)
            for batch in _slices(batches):
                values, cluster, _ = assign(batch, centroids)
                np.add.at(sums, cluster, np.column_stack([values, np.ones_like(cluster)]))
            at = np.indices(sums.shape, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at[0].ravel()), pa.array(at[1].ravel()), pa.array(sums.ravel())], schema=_SUMS)

        added = measured.mapInArrow(add, "cluster int, place int, total long").groupBy("cluster", "place")
        sums = {(r.cluster, r.place): int(r.total) for r in added.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
        moved = points.copy()
        for cluster in range(len(points)):
            if size := sums[cluster, dimension]:
                moved[cluster] = [sums[cluster, place] // size for place in range(dimension)]
        if np.array_equal(moved, points):
            break
        points = moved
    final = Centroids(points, pivots)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            _, cluster, distance = assign(batch, final)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], schema=_ASSIGNED)

    return measured.mapInArrow(label, "vec_id long, cluster int, distance long"), points.tolist()
