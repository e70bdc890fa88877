"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.ordered import SkewSafeWindow


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Return ``row_count`` and each named percentile per key, using the nearest-rank method.

    Spark's built-in exact percentile holds a group's values in one task's memory and casts them
    to double. This uses a cumulative histogram instead and preserves the original values.
    """
    histogram = df.groupBy(*keys, value_column).count()
    cumulative = (
        SkewSafeWindow.of(histogram, keys, [value_column], sized_like)
        .running_sum(reached=F.col("count"))
        .remaining_sum(remaining=F.col("count"))
        .rows()
    )
    total = F.col("reached") + F.col("remaining") - F.col("count")
    percentile_columns = [
        F.min(
            F.when(F.col("reached") * 100 >= total * percentile, F.col(value_column))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), *percentile_columns
    )
