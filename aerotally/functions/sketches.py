"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**13 registers give a standard error of about 1.2% and use at most 8 kB.
_HLL_LG_CONFIG_K = 13


def distinct_count_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return F.hll_sketch_agg(value, _HLL_LG_CONFIG_K)
