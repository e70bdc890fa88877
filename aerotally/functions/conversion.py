"""Strict parsing of raw strings. Values that do not match an accepted format become null.

Spark's casts are far more lenient (``1e3``, ``2024-06``, tabs around a number), so each parser
validates the format first. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerotally.functions.money import MONEY_TYPE

INTEGER_PATTERN = r"[+-]?[0-9]+"
MONEY_PATTERN = r"[+-]?[0-9]{1,15}(\.[0-9]{1,4})?"
DEGREES_PATTERN = r"[+-]?[0-9]{1,15}(\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)([0-9]{8}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"|(?!0000)[0-9]{8} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def _trim_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A *+({pattern}) *+\z"), F.trim(text))


def _null_if_out_of_range(value: Column, min_value: int, max_value: int) -> Column:
    return F.when(value.between(min_value, max_value), value)


def _normalize_date_string(text: Column) -> Column:
    return F.regexp_replace(text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3")


def to_bigint(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return _trim_if_matches(text, INTEGER_PATTERN).try_cast("bigint")


def to_int(text: Column) -> Column:
    """Parse a signed 32-bit integer."""
    return _trim_if_matches(text, INTEGER_PATTERN).try_cast("int")


def to_smallint(text: Column) -> Column:
    """Parse a signed 16-bit integer."""
    return _trim_if_matches(text, INTEGER_PATTERN).try_cast("smallint")


def to_tiny(text: Column) -> Column:
    """Parse an integer from 0 to 255, stored as a smallint because Spark's byte is signed."""
    return _null_if_out_of_range(to_smallint(text), 0, 255)


def to_bit(text: Column) -> Column:
    """Parse ``1`` as true and ``0`` as false."""
    return _trim_if_matches(text, "[01]") == "1"


def to_money(text: Column) -> Column:
    """Parse an amount with up to 15 integer digits and 4 decimal places, without rounding."""
    return _trim_if_matches(text, MONEY_PATTERN).try_cast(MONEY_TYPE)


def to_degrees(text: Column) -> Column:
    """Parse an angle in plain decimal notation."""
    return _trim_if_matches(text, DEGREES_PATTERN).try_cast("double")


def to_latitude(text: Column) -> Column:
    """Parse a latitude from -90 to 90 degrees."""
    return _null_if_out_of_range(to_degrees(text), -90, 90)


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` or ``yyyy-M-d`` format."""
    return _normalize_date_string(_trim_if_matches(text, DATE_PATTERN)).try_cast("date")


def to_time(text: Column) -> Column:
    """Parse ``yyyyMMdd HH:mm:ss``, or a date (as midnight), into a ``timestamp_ntz``."""
    return _normalize_date_string(_trim_if_matches(text, TIMESTAMP_PATTERN)).try_cast(
        "timestamp_ntz"
    )
