"""Vector arithmetic on ``array<double>`` columns.

Vectors of a feed have a fixed, known length, so dot products and norms are written as sums of
element products. Spark compiles such plain arithmetic into whole-stage code, unlike the
interpreted higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree, which keeps generated code shallow."""
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def dot(a: Column, b: Column, dimension: int) -> Column:
    """a·b for two vectors of length ``dimension``."""
    return _balanced_sum([a[k] * b[k] for k in range(dimension)])


def norm(a: Column, dimension: int) -> Column:
    """Euclidean length of a vector."""
    return F.sqrt(dot(a, a, dimension))


def unit(a: Column, length: Column) -> Column:
    """The vector divided by its precomputed ``length``, or null for a zero vector.

    The length is a column of its own so that it is evaluated once per row.
    """
    return F.when(length > 0, F.transform(a, lambda x: x / length))


def scaled_sums(vec: Column, weight: Column, dimension: int, prefix: str) -> list[Column]:
    """Aggregates ``sum(weight * vec[k])`` for every k, named ``<prefix><k>``."""
    return [F.sum(vec[k] * weight).alias(f"{prefix}{k}") for k in range(dimension)]


def gather(prefix: str, dimension: int) -> Column:
    """Re-assemble columns ``<prefix>0..`` into one vector."""
    return F.array(*[F.col(f"{prefix}{k}") for k in range(dimension)])


def is_zero(a: Column) -> Column:
    """True when every element is 0."""
    return F.forall(a, lambda x: x == 0)
