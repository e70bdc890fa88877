"""Sweep-line operators that find overlapping time intervals without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.temporal import start_of_day
from aerotally.operators.combine import explode_events, union_by_name
from aerotally.operators.ordered import SkewSafeWindow

_BLOCK_BITS = 8


def find_overlapping_pairs(intervals: DataFrame, key: str) -> DataFrame:
    """Return each pair of overlapping intervals with the same ``key`` exactly once.

    Each interval has a unique ``id`` and covers the non-empty half-open range ``[start, end)``.
    The result has the key and both intervals as structs, with ``earlier`` starting no later than
    ``later``.

    When intervals are numbered by start time, those that start during a given interval form a
    contiguous range. Joining only on those ranges keeps the cost proportional to the overlap count.
    """
    events = explode_events(
        {"at": F.col("end"), "starts": F.lit(0)},
        {"at": F.col("start"), "starts": F.lit(1)},
    )
    start_counts = (
        SkewSafeWindow.of(
            intervals.select(key, "id", events), [key], ["at", "starts", "id"]
        )
        .running_sum(begun=F.col("starts"))
        .rows()
    )
    numbered = start_counts.groupBy(key, "id").agg(
        F.struct("id", F.min("at").alias("start"), F.max("at").alias("end")).alias(
            "span"
        ),
        F.min("begun").alias("number"),
        F.max("begun").alias("last_partner"),
    )

    def get_block_id(number: Column | str) -> Column:
        return F.shiftright(number, _BLOCK_BITS)

    first_partner = F.col("number") + 1
    earlier = numbered.where(F.col("last_partner") >= first_partner).select(
        key,
        F.col("span").alias("earlier"),
        first_partner.alias("first_partner"),
        "last_partner",
        F.explode(
            F.sequence(get_block_id(first_partner), get_block_id("last_partner"))
        ).alias("block"),
    )
    later = numbered.select(
        key,
        F.col("span").alias("later"),
        "number",
        get_block_id("number").alias("block"),
    )
    in_range = F.col("number").between(F.col("first_partner"), F.col("last_partner"))
    return (
        earlier.join(later, [key, "block"])
        .where(in_range)
        .select(key, "earlier", "later")
    )


def compute_daily_peak_concurrency(intervals: DataFrame) -> DataFrame:
    """Return the ``peak`` concurrency of each covered ``day`` and when it first occurs (``at``).

    Each day is seeded with the intervals still open from earlier days, so days can be processed
    independently.
    """
    events = explode_events(
        {"at": F.col("start"), "change": F.lit(1)},
        {"at": F.col("end"), "change": F.lit(-1)},
    )
    carried_over = (
        intervals.groupBy(
            F.to_date("start").alias("first_day"), F.to_date("end").alias("last_day")
        )
        .agg(F.count("*").alias("change"))
        .where(F.col("first_day") < F.col("last_day"))
        .withColumn(
            "day", F.explode(F.sequence(F.date_add("first_day", 1), "last_day"))
        )
        .select(start_of_day("day").alias("at"), "change")
    )
    deltas = (
        union_by_name([intervals.select(events), carried_over])
        .groupBy(F.to_date("at").alias("day"), "at")
        .agg(F.sum("change").alias("change"))
    )
    event_days = intervals.select(events).select(F.to_date("at").alias("day"))
    concurrency = SkewSafeWindow.of(deltas, ["day"], ["at"], event_days).running_sum(
        level=F.col("change")
    )
    first_peak_time = F.min_by("at", F.struct(-F.col("level"), "at"))
    return (
        concurrency.rows()
        .groupBy("day")
        .agg(F.max("level").alias("peak"), first_peak_time.alias("at"))
        .where(F.col("peak") > 0)
    )
