"""Jobs against the DuckDB SQL that states their results, over the smallest test tables."""

from __future__ import annotations

import pytest

from loomrec.plans import catalog
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("job,key", [(catalog.ratings_by_user_job, "user_id"), (catalog.ratings_by_item_job, "item_id")])
def test_rating_maps_match_sql(spark, small_dir, con, job, key):
    from pyspark.sql import functions as F

    exploded = job(spark, small_dir).select(key, F.explode("ratings").alias("key", "value"))
    sql = catalog.RATINGS_BY_USER_ENTRIES_SQL if key == "user_id" else catalog.RATINGS_BY_ITEM_ENTRIES_SQL
    assert_same(exploded, con, sql)
