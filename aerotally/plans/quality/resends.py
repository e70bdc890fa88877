"""Duplicate batch detection. No constraint catches resends when keys are assigned on load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.lines import BATCH_KEYS, filter_lines_by_target
from aerotally.operators.skew import skewed_join
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.schema import LOAD_LINES, TABLES


def resent_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming batches that duplicate an earlier batch for the same table, in any line order.

    Batches are compared by two checksums (sums of 64-bit line hashes) to avoid collecting them.
    """
    lines = filter_lines_by_target(
        open_dataset(spark, source).scan(LOAD_LINES), TABLES.values()
    )
    line_hashes = [
        F.xxhash64(F.lit(seed), F.to_json("field_values")) for seed in range(2)
    ]
    batches = lines.groupBy(*BATCH_KEYS).agg(
        F.count("*").alias("line_count"),
        F.array(
            *(F.sum(line_hash.cast("decimal(28,0)")) for line_hash in line_hashes)
        ).alias("checksums"),
        F.min("line_id").alias("first_line"),
    )
    fingerprint_cols = ["target_table", "line_count", "checksums"]
    original_batches = batches.groupBy(*fingerprint_cols).agg(
        F.min_by("batch_id", "first_line").alias("copy_of")
    )
    return (
        skewed_join(batches, original_batches, fingerprint_cols)
        .where(F.col("batch_id") != F.col("copy_of"))
        .select(*BATCH_KEYS, "copy_of", "line_count")
    )
