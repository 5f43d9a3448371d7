"""Stored predictions: equal to scoring everything again, with only affected requests scored."""

from __future__ import annotations

import pytest
from loomrec.plans import refresh
from tests.compare import assert_same, duck

# Made-up rating files in order of arrival, and the requests that the ratings of each can affect.
FILES = [
    (["1,10,5", "2,10,3", "3,20,2", "3,60,3", "bad"], None),
    (["1,20,4", "1,20,4"], {0, 1, 2, 5}),  # user 1 rates an item; item 20 has a new mean
    (["4,99,2"], {3}),  # an unknown item gets its first rating
    (["2,10,3"], {4}),  # nothing new: the same rating again, and item 10 is not scored by its mean
    (["bad"], set()),
]
REQUESTS = [(0, 1, 10), (1, 1, 30), (2, 1, 20), (3, 9, 99), (4, 2, 30), (5, None, 20), (6, 3, 10), (6, 3, 10)]


def lines(spark, files: int):
    rows = [(10 * f + i, f"r/{f}.csv", i, text, None) for f, (texts, _) in enumerate(FILES[:files]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "seq bigint, file_name string, line_no int, line string, rated_at timestamp")


def by_request(predictions):
    found = predictions.collect()
    assert len({r.request_id for r in found}) == len(found)
    return {r.request_id: (r.user_id, r.item_id, pytest.approx(r.prediction, abs=1e-9), r.source) for r in found}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert assert_same(refresh.refresh_stored_predictions_job(spark, data), duck(data), refresh.REFRESH_STORED_PREDICTIONS_SQL) > 0
