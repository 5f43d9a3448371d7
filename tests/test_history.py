"""Vectors as they were when ratings arrived, against a plain search."""

from __future__ import annotations

import random

import pytest

from loomrec.operators.history import ratings_with_vector_at_arrival


@pytest.mark.parametrize("stretch", [1, 7, 50, 10_000])
def test_latest_earlier_vector_is_taken(spark, stretch):
    """Made-up feeds: item 1 is rated most, and some items have no vector or get one late."""
    rng = random.Random(stretch)
    ratings, vectors = [], []
    for seq in rng.sample(range(1000), 400):
        item = 1 if rng.random() < 0.4 else rng.randint(2, 9)
        if rng.random() < 0.2 and item != 9:
            vectors.append((seq, item, [float(seq), 0.0]))
        else:
            ratings.append((seq, rng.randint(1, 5), item, 3.0))
    found = ratings_with_vector_at_arrival(
        spark.createDataFrame(ratings, "seq bigint, user_id int, item_id int, rating double"),
        spark.createDataFrame(vectors, "seq bigint, item_id int, features array<double>"),
        stretch,
    ).collect()
    assert len(found) == len(ratings)
    expected = set()
    for seq, user, item, rating in ratings:
        at = max((s for s, i, _ in vectors if i == item and s < seq), default=None)
        expected.add((seq, user, item, rating, at, None if at is None else (float(at), 0.0)))
    assert {(*r[:5], r.features and tuple(r.features)) for r in found} == expected
