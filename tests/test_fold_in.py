"""Factors of users who rated since the last training, against a direct solution."""

from __future__ import annotations

import numpy as np
import pytest

from loomrec.operators import als
from loomrec.operators.fold_in import fitted_users, update_users
from loomrec.plans import models
from loomrec.sources.feeds import VALID_RATINGS_SQL
from tests.compare import duck
from tests.fixtures import RATINGS, ratings_frame, requests_frame


def factors(model) -> dict[tuple[str, int], np.ndarray]:
    return {(r.side, r.id): np.array(r.features, dtype=float) for r in als.factor_rows(model).collect()}


def solved(rows: list[tuple[int, float]], saved: dict, reg: float) -> np.ndarray:
    y = np.array([saved["item", item] for item, _ in rows])
    left = y.T @ y + reg * len(rows) * np.eye(y.shape[1])
    return np.linalg.solve(left, y.T @ np.array([rating for _, rating in rows]))


def test_only_users_who_rated_change(spark, tmp_path):
    model = als.train_als(ratings_frame(spark), rank=3, seed=1, num_blocks=2)
    before = factors(model)
    # Made-up ratings since: user 2 repeats one, user 30 is new, user 31 only rated an unknown item.
    since = [(2, 10, 1.0), (2, 10, 1.0), (30, 20, 4.0), (30, 60, 2.0), (31, 999, 5.0), (3, 999, 1.0)]
    every = [(u, i, r) for _, u, i, r in RATINGS] + since
    schema = "user_id int, item_id int, rating double"
    updated, fitted = update_users(model, spark.createDataFrame(every, schema), spark.createDataFrame(since, schema), reg_param=0.05)
    als.save_als_model(updated, str(tmp_path / "updated"))
    loaded = als.load_als_model(str(tmp_path / "updated"))
    after, rows = factors(loaded), {r.user_id: r for r in fitted.collect()}
    assert set(rows) == {2, 3, 30} and set(after) == set(before) | {("user", 30)}
    for key, value in after.items():
        if key[0] == "user" and key[1] in rows:
            own = [(i, r) for u, i, r in every if u == key[1] and ("item", i) in before]
            assert value == pytest.approx(solved(own, before, 0.05), rel=1e-4, abs=1e-5)
            assert rows[key[1]].n_ratings == len(own) and value == pytest.approx(np.array(rows[key[1]].features))
        else:
            assert np.array_equal(value, before[key])
    scores = als.predict_als(loaded, requests_frame(spark)).collect()
    assert scores and all(r.prediction == pytest.approx(after["user", r.user_id] @ after["item", r.item_id], rel=1e-4) for r in scores)


def test_ratings_of_a_user_meet_before_they_are_summed(spark, capsys):
    items = spark.createDataFrame([(10, [1.0, 0.0])], "id int, features array<float>")
    fitted_users(ratings_frame(spark), items, rank=2).explain()
    plan = capsys.readouterr().out
    # The plan is printed from its last step to its first.
    assert 0 < plan.index("partial_sum") < plan.index("Exchange")


RATED_SINCE_SQL = """
WITH r AS (SELECT v.*, coalesce(f.landed_at < TIMESTAMP '2026-06-01', false) AS old FROM ({valid}) v
           JOIN rating_lines l USING (seq) LEFT JOIN feed_files f ON f.file_name = l.file_name)
SELECT user_id, count(*) FILTER (WHERE item_id IN (SELECT item_id FROM r WHERE old)) AS n, NOT bool_or(old) AS new_user
FROM r GROUP BY 1 HAVING NOT bool_and(old) AND n > 0
"""


def test_users_of_new_files_are_updated(spark, small_dir, tmp_path):
    rows = models.update_als_users_job(spark, small_dir, str(tmp_path)).collect()
    sql = RATED_SINCE_SQL.format(valid=VALID_RATINGS_SQL)
    assert sorted((r.user_id, r.n_ratings, r.new_user) for r in rows) == sorted(duck(small_dir).execute(sql).fetchall())
    before, after = (factors(als.load_als_model(f"{tmp_path}/{name}")) for name in ("trained", "updated"))
    new = {r.user_id: r.features for r in rows}
    for key, value in after.items():
        expected = new[key[1]] if key[0] == "user" and key[1] in new else before[key]
        assert np.array_equal(value, np.array(expected, dtype=float))
    assert len(after) == len(before.keys() | {("user", u) for u in new})
