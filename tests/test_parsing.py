"""Line parsing of the three feeds: valid rows and the reason given to every bad line.

The lines are made up for the tests, including the deliberately malformed ones.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomrec.sources import feeds

RATING_CASES = [
    ("000002,00000020,4", (2, 20, 4.0), None),
    ("2,20,3.5,extra", (2, 20, 3.5), None),
    (" 000627 ,\t00000406, 1 \r", (627, 406, 1.0), None),
    ("7,8,1e1", (7, 8, 10.0), None),
    ("7,8,-1", (7, 8, -1.0), None),
    ("7,8,+0.5", (7, 8, 0.5), None),
    ("2147483647,1,1", (2147483647, 1, 1.0), None),
    ("00000000002147483647,1,1", (2147483647, 1, 1.0), None),
    ("", None, "blank"),
    ("  \t \r", None, "blank"),
    ("2,20", None, "too_few_fields"),
    ("2;20;4", None, "too_few_fields"),
    ("user_id,item_id,rating", None, "bad_user_id"),
    ("﻿000002,00000020,4", None, "bad_user_id"),
    ("１２,3,4", None, "bad_user_id"),
    ("2.0,20,4", None, "bad_user_id"),
    ("-3,20,4", None, "bad_user_id"),
    ("2147483648,1,1", None, "bad_user_id"),
    (",20,4", None, "bad_user_id"),
    ("2,x,4", None, "bad_item_id"),
    ("2,20,", None, "bad_rating"),
    ("2,20,NaN", None, "bad_rating"),
    ("2,20,inf", None, "bad_rating"),
    ("2,20,1e999", None, "bad_rating"),
    ("2,20,four", None, "bad_rating"),
]


def _lines(spark, lines):
    return spark.createDataFrame(
        [(i, "f.csv", i + 1, line) for i, line in enumerate(lines)], "seq bigint, file_name string, line_no int, line string"
    )


def test_rating_lines(spark):
    lines = [c[0] for c in RATING_CASES]
    got = {r.seq: r for r in feeds.classify_rating_lines(_lines(spark, lines)).collect()}
    for i, (line, value, reason) in enumerate(RATING_CASES):
        r = got[i]
        assert r.reason == reason, line
        if value is not None:
            assert (r.user_id, r.item_id, r.rating) == value, line
        else:
            assert r.user_id is None and r.rating is None


def test_rating_lines_are_judged_once(spark):
    """A filter by the reason does not check every line again, and no check runs outside generated code."""
    rows = feeds.read_ratings(_lines(spark, ["2,20,4"]).withColumn("rated_at", F.lit(None).cast("timestamp")))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("bad_rating") == 1
    assert "lambda" not in plan


USER_CASES = [
    ("3,4,000003.jpg", (3, [3.0, 4.0]), None),
    ("3, 4 ,84.png", (84, [3.0, 4.0]), None),
    ("0,0,5.gif", (5, [0.0, 0.0]), None),
    ("3,4,000046", None, "bad_name"),
    ("3,4,user-000084.jpg", None, "bad_name"),
    ("3,4,000084.tar.gz", None, "bad_name"),
    ("3,n/a,000084.jpg", None, "bad_value"),
    ("3,,000084.jpg", None, "bad_value"),
    ("3,4,5,000084.jpg", None, "wrong_length"),
    ("3,000084.jpg", None, "wrong_length"),
    ("", None, "blank"),
]

ITEM_CASES = [
    ("img_00000030.jpg,3,4", (30, [3.0, 4.0]), None),
    ("00000030.jpg,3,4", (30, [3.0, 4.0]), None),
    ("a.b_7.png,3,4", (7, [3.0, 4.0]), None),
    ("back_00000030.png,1.5e-3,-2", (30, [0.0015, -2.0]), None),
    ("a_b_22.jpg,3,4", None, "bad_name"),
    ("img_1_2.jpg,3,4", None, "bad_name"),
    ("00000030.a_b,3,4", None, "bad_name"),
    ("5.a_7,3,4", None, "bad_name"),
    ("img_00000030,3,4", None, "bad_name"),
    ("img_00000030.jpg,3,NaN", None, "bad_value"),
    ("img_00000030.jpg,3", None, "wrong_length"),
]


@pytest.mark.parametrize("cases,classify,id_col", [
    (USER_CASES, feeds.classify_user_feature_lines, "user_id"),
    (ITEM_CASES, feeds.classify_item_feature_lines, "item_id"),
])
def test_feature_lines(spark, cases, classify, id_col):
    got = {r.seq: r for r in classify(_lines(spark, [c[0] for c in cases]), dimension=2).collect()}
    for i, (line, value, reason) in enumerate(cases):
        r = got[i]
        assert r.reason == reason, line
        if value is not None:
            assert (getattr(r, id_col), list(r.features)) == value, line


def test_reader_keeps_repeats_and_copies_seq(spark):
    lines = _lines(spark, ["1,2,3", "1,2,3", "bad", "1,2,5"]).withColumn("rated_at", F.lit(None).cast("timestamp"))
    rows = feeds.read_ratings(lines).orderBy("seq").collect()
    assert [(r.seq, r.rating) for r in rows] == [(0, 3.0), (1, 3.0), (3, 5.0)]


def test_bad_lines_are_quarantined_once(spark):
    lines = _lines(spark, [c[0] for c in RATING_CASES])
    classified = feeds.classify_rating_lines(lines)
    bad = feeds.quarantined(classified)
    assert bad.count() + feeds.read_ratings(lines.withColumn("rated_at", F.lit(None).cast("timestamp"))).count() == len(RATING_CASES)
