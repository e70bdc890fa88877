"""Exact money arithmetic with four decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
MONEY_TOTAL_TYPE = "decimal(29,4)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null count or sum with 0, preserving its data type."""
    return F.coalesce(value, F.lit(0))


def zero_fill_columns(*columns: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that fills nulls with 0, e.g. after an outer join."""
    return {column: coalesce_zero(column) for column in columns}


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if empty. Re-aggregating keeps the same type."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def unit_price(total: Column | str, quantity: Column | str) -> Column:
    """Divide total by quantity, truncating to four decimal places; null if the quantity is 0."""
    # Spark rounds this quotient to 15 decimal places. With a 32-bit divisor, the rounding error is
    # too small to carry into the fourth.
    quotient = F.try_divide(total, quantity)
    return (
        F.when(quotient < 0, F.ceil(quotient, 4))
        .otherwise(F.floor(quotient, 4))
        .cast(MONEY_TYPE)
    )
