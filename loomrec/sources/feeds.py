"""Parsers of the three raw feeds: ratings, item feature vectors and user feature vectors.

Each parser classifies every line: valid lines give typed rows, every other line gets the first
reason that applies. Bad lines are set aside rather than failing the job, so one malformed row
never stops a nightly run.

Rating reasons, in order: ``blank``, ``too_few_fields``, ``bad_user_id``, ``bad_item_id``,
``bad_rating``. Feature reasons: ``blank``, ``bad_name``, ``bad_value``, ``wrong_length``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.functions.fields import (
    id_value,
    is_finite_number,
    is_id_text,
    number_value,
    once,
    split_fields,
    strip_field,
)
from loomrec.session import materialize

# Vector lengths of the two feature feeds.
ITEM_DIMENSION = 32
USER_DIMENSION = 16

# Item names look like <prefix>_<id>.<ext>: the id runs from just after the first '_' (or the
# start when there is none) to just before the last '.'.
ITEM_NAME_PATTERN = r"^(?:[^_]*_)?+([0-9]+)\.[^.]*\z"
# User names look like <id>.<ext>: the id is everything before the last '.'.
USER_NAME_PATTERN = r"^([0-9]+)\.[^.]*\z"

RATING_REASONS = ("blank", "too_few_fields", "bad_user_id", "bad_item_id", "bad_rating")
FEATURE_REASONS = ("blank", "bad_name", "bad_value", "wrong_length")


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """All input columns plus ``reason`` (null when valid), ``user_id``, ``item_id``, ``rating``.

    A valid line has at least three fields; fields 1 and 2 are ids and field 3 is a finite
    number with no range check. Further fields are ignored.
    """
    # Only the first three fields count; a limit of four leaves long trailing fields unsplit.
    split = lines.select(*lines.columns, once(F.split("line", ",", 4)).alias("_split"))
    # Each field is stripped by itself: a function over an array would run outside generated code.
    texts = [strip_field(F.get("_split", F.lit(place))).alias(name) for place, name in enumerate(("user", "item", "rating"))]
    with_fields = split.select(*lines.columns, F.size("_split").alias("_size"), once(F.struct(*texts)).alias("_fields"))
    user_t, item_t, rating_t = (F.col(f"_fields.{name}") for name in ("user", "item", "rating"))
    reason = (
        F.when(strip_field(F.col("line")) == "", "blank")
        .when(F.col("_size") < 3, "too_few_fields")
        .when(~is_id_text(user_t), "bad_user_id")
        .when(~is_id_text(item_t), "bad_item_id")
        .when(~is_finite_number(rating_t), "bad_rating")
    )
    # Readers filter by the reason, which would otherwise be found once more for the filter.
    judged = with_fields.select("*", once(reason).alias("reason"))
    valid = F.col("reason").isNull()
    return judged.select(
        *[c for c in lines.columns],
        "reason",
        F.when(valid, id_value(user_t)).alias("user_id"),
        F.when(valid, id_value(item_t)).alias("item_id"),
        F.when(valid, number_value(rating_t)).alias("rating"),
    )


def read_ratings(rating_lines: DataFrame) -> DataFrame:
    """Typed ratings, one row per valid line: ``seq, user_id, item_id, rating, rated_at``.

    Repeated lines and re-rated pairs stay separate rows; ``seq`` orders them.
    """
    return (
        classify_rating_lines(rating_lines.select("seq", "line", "rated_at"))
        .where(F.col("reason").isNull())
        .select("seq", "user_id", "item_id", "rating", "rated_at")
    )


def _classify_feature_lines(lines: DataFrame, name_first: bool, dimension: int, id_col: str) -> DataFrame:
    f = F.col("_fields")
    n = F.size(f)
    if name_first:
        name = F.get(f, 0)
        values = F.slice(f, 2, n - 1)
        id_text = F.regexp_extract(name, ITEM_NAME_PATTERN, 1)
    else:
        name = F.element_at(f, -1)
        values = F.slice(f, 1, n - 1)
        id_text = F.regexp_extract(name, USER_NAME_PATTERN, 1)
    staged = lines.select(*lines.columns, once(split_fields(F.col("line"))).alias("_fields")).withColumns(
        {"_id_text": id_text, "_values": values}
    )
    vals = F.col("_values")
    reason = (
        F.when(strip_field(F.col("line")) == "", "blank")
        .when(~is_id_text(F.col("_id_text")), "bad_name")
        .when(~F.forall(vals, is_finite_number), "bad_value")
        .when(F.size(vals) != dimension, "wrong_length")
    )
    valid = reason.isNull()
    return staged.select(
        *[c for c in lines.columns],
        reason.alias("reason"),
        F.when(valid, id_value(F.col("_id_text"))).alias(id_col),
        F.when(valid, F.transform(vals, number_value)).alias("features"),
        F.when(valid, F.col("_id_text")).alias("id_text"),
    )


def classify_item_feature_lines(lines: DataFrame, dimension: int = ITEM_DIMENSION) -> DataFrame:
    """Input columns plus ``reason``, ``item_id`` and ``features`` for lines ``name,f1,...,fd``."""
    return _classify_feature_lines(lines, True, dimension, "item_id")


def classify_user_feature_lines(lines: DataFrame, dimension: int = USER_DIMENSION) -> DataFrame:
    """Input columns plus ``reason``, ``user_id`` and ``features`` for lines ``f1,...,fd,name``."""
    return _classify_feature_lines(lines, False, dimension, "user_id")


def read_item_features(item_feature_lines: DataFrame, dimension: int = ITEM_DIMENSION) -> DataFrame:
    """One row per valid item feature line: ``seq, item_id, features``; repeats stay separate."""
    return (
        classify_item_feature_lines(item_feature_lines.select("seq", "line"), dimension)
        .where(F.col("reason").isNull())
        .select("seq", "item_id", "features")
    )


def read_user_features(user_feature_lines: DataFrame, dimension: int = USER_DIMENSION) -> DataFrame:
    """One row per valid user feature line: ``seq, user_id, features``; repeats stay separate."""
    return (
        classify_user_feature_lines(user_feature_lines.select("seq", "line"), dimension)
        .where(F.col("reason").isNull())
        .select("seq", "user_id", "features")
    )


def parsed_once(classified: DataFrame) -> DataFrame:
    """``classified`` lines kept in the shared folder, for loads that write good and bad lines apart.

    Without it each of the two writes would parse every line. Good lines are kept without their text.
    """
    return materialize(classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))


def quarantined(classified: DataFrame) -> DataFrame:
    """The bad lines of a classified feed with their reason and, for ratings, their time."""
    keep = [c for c in ("seq", "file_name", "line_no", "line", "rated_at", "reason") if c in classified.columns]
    return classified.where(F.col("reason").isNotNull()).select(*keep)


def latest_by_key(rows: DataFrame, key: list[str], value_cols: list[str], order_col: str = "seq") -> DataFrame:
    """For each key, the values of the row with the greatest ``order_col``.

    ``max_by`` is a declarative aggregate, so Spark combines it map-side before the shuffle:
    a key that holds a third of all rows costs one partial row per partition, not a hot task.
    """
    packed = F.struct(*[F.col(c) for c in [order_col, *value_cols]])
    return (
        rows.groupBy(*key)
        .agg(F.max_by(packed, F.col(order_col)).alias("_latest"))
        .select(*key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols], F.col(f"_latest.{order_col}").alias(order_col))
    )


def _sql_fields(line: str = "line") -> str:
    return f"list_transform(string_split({line}, ','), lambda x: trim(x, chr(32) || chr(9) || chr(13) || chr(10)))"


def _sql_is_id(text: str) -> str:
    return (
        f"(regexp_full_match({text}, '[0-9]+') AND length(ltrim({text}, '0')) <= 10 "
        f"AND try_cast({text} AS BIGINT) <= 2147483647)"
    )


def _sql_is_number(text: str) -> str:
    return (
        f"(regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(try_cast({text} AS DOUBLE)))"
    )


_SQL_PAD = "chr(32) || chr(9) || chr(13) || chr(10)"

# DuckDB form of classify_rating_lines over the view rating_lines.
CLASSIFIED_RATING_LINES_SQL = f"""
SELECT seq, file_name, line_no, line, rated_at,
       CASE WHEN trim(line, {_SQL_PAD}) = '' THEN 'blank'
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN NOT coalesce({_sql_is_id('f[1]')}, false) THEN 'bad_user_id'
            WHEN NOT coalesce({_sql_is_id('f[2]')}, false) THEN 'bad_item_id'
            WHEN NOT coalesce({_sql_is_number('f[3]')}, false) THEN 'bad_rating'
       END AS reason,
       try_cast(f[1] AS INTEGER) AS user_id_raw,
       try_cast(f[2] AS INTEGER) AS item_id_raw,
       try_cast(f[3] AS DOUBLE) AS rating_raw
FROM (SELECT *, {_sql_fields()} AS f FROM rating_lines)
"""

# DuckDB form of read_ratings.
VALID_RATINGS_SQL = f"""
SELECT seq, user_id_raw AS user_id, item_id_raw AS item_id, rating_raw AS rating, rated_at
FROM ({CLASSIFIED_RATING_LINES_SQL}) WHERE reason IS NULL
"""


def _sql_classified_features(table: str, name_first: bool, dimension: int, id_col: str) -> str:
    if name_first:
        name, values = "f[1]", "f[2:]"
        id_text = f"regexp_extract(substr({name}, strpos({name}, '_') + 1), '^([0-9]+)\\.[^.]*$', 1)"
    else:
        name, values = "f[len(f)]", "f[1:len(f) - 1]"
        id_text = f"regexp_extract({name}, '^([0-9]+)\\.[^.]*$', 1)"
    return f"""
SELECT seq, file_name, line_no, line,
       CASE WHEN trim(line, {_SQL_PAD}) = '' THEN 'blank'
            WHEN NOT coalesce({_sql_is_id('id_text')}, false) THEN 'bad_name'
            WHEN NOT list_bool_and(list_transform(vals, lambda v: coalesce({_sql_is_number('v')}, false))) THEN 'bad_value'
            WHEN len(vals) <> {dimension} THEN 'wrong_length'
       END AS reason,
       try_cast(id_text AS INTEGER) AS {id_col}_raw,
       list_transform(vals, lambda v: try_cast(v AS DOUBLE)) AS features_raw
FROM (SELECT *, {id_text} AS id_text, {values} AS vals
      FROM (SELECT *, {_sql_fields()} AS f FROM {table}))
"""


# DuckDB forms of classify_item_feature_lines / classify_user_feature_lines and the readers.
CLASSIFIED_ITEM_FEATURE_LINES_SQL = _sql_classified_features("item_feature_lines", True, ITEM_DIMENSION, "item_id")
CLASSIFIED_USER_FEATURE_LINES_SQL = _sql_classified_features("user_feature_lines", False, USER_DIMENSION, "user_id")
VALID_ITEM_FEATURES_SQL = f"""
SELECT seq, item_id_raw AS item_id, features_raw AS features
FROM ({CLASSIFIED_ITEM_FEATURE_LINES_SQL}) WHERE reason IS NULL
"""
VALID_USER_FEATURES_SQL = f"""
SELECT seq, user_id_raw AS user_id, features_raw AS features
FROM ({CLASSIFIED_USER_FEATURE_LINES_SQL}) WHERE reason IS NULL
"""
