"""Gap-free row numbering that avoids shuffling a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ids are grouped into blocks of 2**18, and blocks into parent blocks of 2**23. With 64-bit ids there
# are at most 2**23 parents, so no window partition exceeds 2**23 narrow rows for any distribution.
_BLOCK_BITS = (18, 23)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    output_column: str,
    id_span: int = 1 << 64,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a unique integer id.

    The result depends only on the ids, so it is deterministic across task retries and reruns. If
    the ids are known to lie within ``id_span`` of each other, unneeded block levels are skipped.
    """
    block_bits = [
        bits
        for level, bits in enumerate(_BLOCK_BITS, 1)
        if id_span >> sum(_BLOCK_BITS[:level])
    ]
    counted = _with_preceding_weight(df, list(keys), id_column, F.lit(1), block_bits)
    return counted.select(*df.columns, (F.col("_before") + 1).alias(output_column))


def _with_preceding_weight(
    df: DataFrame,
    keys: list[str],
    order_column: str,
    weight: Column,
    block_bits: Sequence[int],
) -> DataFrame:
    """Add ``_before``, the exclusive prefix sum of ``weight`` per group by ``order_column``."""

    def exclusive_prefix_sum(partition_keys: list[str]) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(order_column)
        return (
            F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - weight
        )

    if not block_bits:
        return df.withColumn("_before", exclusive_prefix_sum(keys))
    block_column = f"_block{len(block_bits)}"
    block_keys = [*keys, block_column]
    df = df.withColumn(block_column, F.shiftright(order_column, block_bits[0]))
    block_weights = df.groupBy(*block_keys).agg(F.sum(weight).alias("_weight"))
    offsets = _with_preceding_weight(
        block_weights, keys, block_column, F.col("_weight"), block_bits[1:]
    )
    offsets = offsets.select(*block_keys, F.col("_before").alias("_offset"))
    preceding_weight = F.col("_offset") + exclusive_prefix_sum(block_keys)
    return df.join(offsets, block_keys).withColumn("_before", preceding_weight)
