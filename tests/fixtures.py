"""A small hand-computed data set: ratings, 2-dimensional user and item vectors, requests.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime

RATINGS = [  # seq, user, item, rating
    (1, 1, 10, 5.0),
    (2, 2, 10, 3.0),
    (3, 2, 20, 1.0),  # superseded by seq 5
    (4, 3, 20, 2.0),
    (5, 2, 20, 4.0),  # same pair again: the latest wins
    (6, 4, 40, 2.0),  # user 4 and item 40 point away from user 1 and item 10
    (7, 6, 20, 5.0),  # user 6 has no vector
    (8, 3, 60, 3.0),  # item 60 has no vector
    (9, 7, 50, 1.0),  # user 7 has a zero vector
]
USERS = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [3.0, 4.0], 4: [-1.0, 0.0], 5: [4.0, 3.0], 7: [0.0, 0.0]}
ITEMS = {10: [1.0, 0.0], 20: [0.0, 1.0], 30: [3.0, 4.0], 40: [-1.0, 0.0], 50: [4.0, 3.0]}

# (user, item): (user CF prediction, source), (item CF prediction, source)
EXPECTED = {
    (1, 10): ((5.0, "observed"), (5.0, "observed")),
    (2, 20): ((4.0, "observed"), (4.0, "observed")),
    (1, 20): ((3.6 / 1.3, "neighbors"), (5.0, "neighbors")),
    (5, 10): ((6.9 / 1.7, "neighbors"), (4.0, "item_mean")),
    (2, 30): ((0.0, "default"), (6.0 / 1.7, "neighbors")),
    (1, 40): ((2.0, "item_mean"), (2.0, "item_mean")),
    (6, 10): ((4.0, "item_mean"), (5.0, "neighbors")),
    (2, 60): ((3.0, "neighbors"), (3.0, "item_mean")),
    (9, 20): ((3.0, "item_mean"), (3.0, "item_mean")),
    (1, 99): ((0.0, "default"), (0.0, "default")),
    (1, 50): ((1.0, "item_mean"), (5.0, "neighbors")),
}

T0 = datetime.datetime(2026, 1, 1)


def ratings_frame(spark):
    rows = [(s, u, i, r, T0 + datetime.timedelta(hours=s)) for s, u, i, r in RATINGS]
    return spark.createDataFrame(rows, "seq bigint, user_id int, item_id int, rating double, rated_at timestamp")


def vectors_frame(spark, vectors: dict, id_col: str):
    rows = [(k, v, k) for k, v in vectors.items()]
    return spark.createDataFrame(rows, f"{id_col} int, features array<double>, seq bigint")


def requests_frame(spark):
    rows = [(n, u, i) for n, (u, i) in enumerate(EXPECTED)]
    rows.append((len(rows), None, 10))  # anonymous session
    rows.append(rows[0])  # re-delivered copy of request 0
    return spark.createDataFrame(rows, "request_id bigint, user_id bigint, item_id bigint")
