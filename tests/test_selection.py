"""Choice of ALS settings on held-out ratings, and the model that is trained with the best."""

from __future__ import annotations

import numpy as np
import pytest

from loomrec.operators import als
from loomrec.plans import catalog, models
from tests.fixtures import RATINGS, ratings_frame


def test_best_setting_is_trained_on_all_ratings(spark, small_dir, tmp_path):
    path = str(tmp_path / "model")
    rows = models.select_als_parameters_job(spark, small_dir, path).collect()
    assert {(r.rank, r.reg_param) for r in rows} == {(k, reg) for k in (5, 10, 20) for reg in (0.01, 0.1, 1.0)} and len(rows) == 9
    (best,) = [r for r in rows if r.chosen]
    assert (best.mse, best.rank, best.reg_param) == min((r.mse, r.rank, r.reg_param) for r in rows)
    assert len({r.pairs for r in rows}) == 1 and best.pairs > 0
    model = als.load_als_model(path)
    ratings = catalog.ratings(spark, small_dir)
    assert model.rank == best.rank and {len(r.features) for r in model.userFactors.collect()} == {best.rank}
    for factors, column in [(model.userFactors, "user_id"), (model.itemFactors, "item_id")]:
        assert {r.id for r in factors.collect()} == {r[0] for r in ratings.select(column).distinct().collect()}


def test_usual_setting_is_chosen_where_nothing_can_be_tested(spark, tmp_path):
    ratings = ratings_frame(spark).where("user_id = 1")
    assert len([r for r in RATINGS if r[1] == 1]) == 1
    path = str(tmp_path / "model")
    for _ in range(2):  # a rerun replaces the model
        rows = models.select_als_parameters(ratings, path).collect()
        assert [(r.rank, r.reg_param) for r in rows if r.chosen] == [(10, 0.01)]
        assert {(r.pairs, r.mse) for r in rows} == {(0, None)}
    assert als.load_als_model(path).rank == 10
