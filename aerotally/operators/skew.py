"""Skewed key detection, skew-tolerant joins and join prefilters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Overrides the row count threshold at which a group is split across multiple tasks.
HEAVY_GROUP_SETTING = "spark.aerotally.heavyGroupRows"

_MIN_HEAVY_GROUP_ROWS = 20_000
_SAMPLES_PER_HEAVY_GROUP = 50
_MAX_HEAVY_GROUPS = 20_000
_MAX_BROADCAST_KEYS = 1_000_000
_KEY_RANGES = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_heavy_groups(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key whose group exceeds an average shuffle partition.

    Sizes are estimated from a sample. They affect only how a group is processed, never its result.
    """
    spark = df.sparkSession
    threshold_override = int(spark.conf.get(HEAVY_GROUP_SETTING, "0"))
    min_rows = threshold_override or _MIN_HEAVY_GROUP_ROWS
    sample_fraction = min(1.0, _SAMPLES_PER_HEAVY_GROUP / min_rows)
    largest_groups = (
        df.select(F.xxhash64(*keys).alias("group"))
        .sample(sample_fraction, seed=0)
        .rollup("group")
        .agg((F.count("*") / sample_fraction).alias("size"))
        .where(F.col("size") >= min_rows)
        .orderBy(F.desc("size"))
    )
    group_sizes = dict(largest_groups.take(_MAX_HEAVY_GROUPS))
    avg_partition_rows = group_sizes.pop(None, 0) / get_shuffle_partitions(spark)
    return [
        group
        for group, size in group_sizes.items()
        if threshold_override or size > avg_partition_rows
    ]


def skewed_join(
    df: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a skewed key of ``df``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Joining to an aggregate on the same key,
    or grouping by that key afterwards, prevents the split. Adding the hash of the keys as an extra
    join key matches the same rows but gives the join its own partitioning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    _require_same_types(df, other, keys)
    left, right = (side.withColumn("_key_hash", F.hash(*keys)) for side in (df, other))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def skewed_left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join ``parents`` to ``children``, tolerating skew in the number of children per parent.

    Spark cannot split the right side of a left join, so this runs an inner join, which it can
    split, and unions the result with the unmatched parents.
    """
    unmatched_parents = skewed_join(
        parents, children.select(key).distinct(), key, "left_anti"
    )
    return skewed_join(children, parents, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def can_broadcast(at_most: int) -> bool:
    """Return whether ``at_most`` short keys fit within the broadcast limit."""
    return at_most <= _MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a table of short keys if its row bound ``at_most`` is small."""
    return F.broadcast(keys) if can_broadcast(at_most) else keys


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], at_most: int | None
) -> DataFrame:
    """Drop rows of ``df`` whose keys are not in ``lookup_df``, ahead of a join.

    This avoids shuffling a large stored table to join it with a small batch. Matching is by hash,
    so a few false positives may remain. It broadcasts eight bytes per lookup row, so it is a no-op
    unless the row bound ``at_most`` is known and within the broadcast limit.
    """
    if at_most is None or not can_broadcast(at_most):
        return df
    _require_same_types(df, lookup_df, keys)
    key_hashes = F.broadcast(lookup_df.select(F.xxhash64(*keys).alias("_wanted")))
    return df.join(key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def prefilter_by_key_ranges(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Apply `prefilter_by_keys` to an integer key, also pruning the scan to a few key ranges.

    Keys increase over time, so a recent batch reads only a small part of the history. Using several
    ranges stops a few late-arriving rows from widening the scan to everything in between.
    """
    key_count, min_key, max_key = lookup_df.agg(
        F.count(key), F.min(key), F.max(key)
    ).head()
    if not key_count:
        return df.limit(0)
    bucket = F.floor(
        (F.col(key).cast("double") - min_key)
        / float(max_key - min_key + 1)
        * _KEY_RANGES
    )
    key_ranges = (
        lookup_df.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    in_range = reduce(
        or_, (F.col(key).between(lower, upper) for _, lower, upper in key_ranges)
    )
    return prefilter_by_keys(df.where(in_range), lookup_df, [key], key_count)


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``TypeError`` if the join key types differ between the two sides.

    Equal values of different types hash differently and would silently fail to match.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"cannot match {key}: {left_types[key]} against {right_types[key]}"
            )
