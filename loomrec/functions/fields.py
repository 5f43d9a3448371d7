"""Column expressions for the headerless comma-separated feeds.

Every feed line is split on commas and each field is stripped of ASCII space, tab, CR and LF
at both ends. Ids are ASCII digit strings that fit a 32-bit signed int; values are finite
decimal numbers. All checks are built-in expressions, so they run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every field: ASCII space, tab, CR and LF.
FIELD_PAD = " \t\r\n"

# A decimal number: optional sign, digits with an optional point and fraction (or a point and
# digits), optional exponent. The whole field must match; \z is the true end of the text.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One or more ASCII digits and nothing else.
DIGITS_PATTERN = r"^[0-9]+\z"

ASCII_DIGITS = "0123456789"


def strip_field(c: Column) -> Column:
    """The field without leading and trailing space, tab, CR and LF."""
    return F.btrim(c, F.lit(FIELD_PAD))


def split_fields(line: Column, limit: int = -1) -> Column:
    """Comma-separated fields of a line, each stripped; empty fields are kept.

    With a positive ``limit`` the last field holds the rest of the line unsplit.
    """
    return F.transform(F.split(line, ",", limit), strip_field)


def once(c: Column) -> Column:
    """``c`` as a generated column, evaluated once per row.

    Catalyst substitutes a projected expression into every filter and projection that uses it;
    for the split of a long line that would mean splitting it once per reference. Exploding a
    one-element array yields the same value through a Generate step, which is not inlined.
    """
    return F.explode(F.array(c))


def is_id_text(c: Column) -> Column:
    """True when ``c`` is a non-empty ASCII digit string worth at most 2147483647."""
    return F.coalesce(c.rlike(DIGITS_PATTERN) & id_value(c).isNotNull(), F.lit(False))


def id_value(c: Column) -> Column:
    """Integer value of a digit string accepted by :func:`is_id_text` (zero padding ignored)."""
    return c.try_cast("int")


def number_value(c: Column) -> Column:
    """The double a numeric field denotes, or null."""
    return c.try_cast("double")


def is_finite_number(c: Column) -> Column:
    """True when ``c`` is a decimal number whose double value is finite."""
    value = number_value(c)
    return F.coalesce(c.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), F.lit(False))


def utc_day(timestamp: str) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(timestamp)) / 86_400_000_000).cast("int"))
