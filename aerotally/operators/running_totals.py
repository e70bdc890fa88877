"""Time-range totals, computed as the difference of two running totals looked up from SQL.

Each running total is valid from its timestamp until the next timestamp for the same key. It is
indexed in the finest time grid whose cells are at least as long as that interval, so it spans at
most two cells. A lookup equi-joins on its timestamp's cell in every grid, then filters the few
candidate rows to the one that is valid at that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.ordered import SkewSafeWindow

# Cell width of each grid, as log2 of microseconds.
_GRID_BITS = "array(12, 20, 26, 32, 38, 44, 62)"
_MAX_MICROS = 1 << 61


def build_running_totals(amounts: DataFrame, sized_like: DataFrame) -> DataFrame:
    """Build the lookup table for ``build_range_total_sql``.

    ``amounts`` has three columns, in order: a key, a timestamp without time zone and an amount.
    ``sized_like`` is a single key column that is cheap to read and has similar skew to ``amounts``.
    """
    amounts_by_time = (
        amounts.toDF("key", "time", "amount")
        .dropna()
        .groupBy("key", F.expr(_to_micros_sql("time")).alias("since"))
        .agg(F.sum("amount").alias("amount"))
    )
    grid = F.expr(
        f"filter({_GRID_BITS}, bits -> shiftleft(1L, bits) >= until - since)[0]"
    )
    cells = F.expr("sequence(shiftright(since, grid), shiftright(until - 1, grid))")
    return (
        SkewSafeWindow.of(amounts_by_time, ["key"], ["since"], sized_like.toDF("key"))
        .running_sum(total=F.col("amount"))
        .following(until=F.col("since"))
        .rows()
        .fillna({"until": _MAX_MICROS})
        .withColumn("grid", grid)
        .select(
            "key", "since", "until", "total", "grid", F.explode(cells).alias("cell")
        )
    )


def build_range_total_sql(view: str, key: str, start: str, end: str) -> str:
    """Build a subquery for a key's total over an inclusive time range; null or 0 if it is empty."""
    # Force a sort-merge join. Spark estimates the lookup side at the size of the calling table,
    # although each call expands to 14 lookups, and would otherwise collect them for a broadcast.
    return f"""(
        SELECT /*+ MERGE(asked) */ sum(if(asked.is_end, totals.total, -totals.total))
        FROM (
            SELECT key, is_end, at, grid, shiftright(at, grid) AS cell
            FROM (SELECT {key} AS key, {_to_micros_sql(start)} - 1 AS before, {_to_micros_sql(end)} AS last)
            LATERAL VIEW stack(2, false, before, true, greatest(before, last)) AS is_end, at
            LATERAL VIEW explode({_GRID_BITS}) AS grid
        ) AS asked
        JOIN {view} AS totals USING (key, grid, cell)
        WHERE totals.since <= asked.at AND asked.at < totals.until)"""


def _to_micros_sql(timestamp: str) -> str:
    seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(19, 6))"
    )
    return f"CAST({seconds} * 1000000 AS BIGINT)"
