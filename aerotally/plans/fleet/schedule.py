"""Plane schedule conflicts, turnaround times and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.temporal import minutes_crossed
from aerotally.operators.intervals import (
    compute_daily_peak_concurrency,
    find_overlapping_pairs,
)
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.sources.opening import Source, open_dataset


def plane_schedule_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return all pairs of overlapping flights that are assigned to the same plane.

    A flight occupies its plane for the half-open interval [departure, arrival), so back-to-back
    flights do not conflict.
    """
    intervals = _to_flight_intervals(open_dataset(spark, source).table("flights"))
    return find_overlapping_pairs(intervals, "plane").select(
        F.least("earlier.id", "later.id").alias("flight_a"),
        F.greatest("earlier.id", "later.id").alias("flight_b"),
        "plane",
        F.col("later.start").alias("overlap_start"),
        F.least("earlier.end", "later.end").alias("overlap_end"),
    )


def plane_turnarounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ground time before each flight and whether the plane had to be repositioned.

    Both are null for a plane's first flight. Ground time is negative where flights overlap.
    """
    flights = open_dataset(spark, source).table("flights")
    flights = flights.select(
        "flight_number",
        "plane",
        "origin",
        "destination",
        "departure_dt_tm",
        "arrival_dt_tm",
    )
    plane_window = SkewSafeWindow.of(
        flights, ["plane"], ["departure_dt_tm", "flight_number"]
    )
    inbound = F.struct("flight_number", "destination", "arrival_dt_tm")
    return (
        plane_window.previous(inbound=inbound)
        .rows()
        .select(
            "flight_number",
            "plane",
            F.col("inbound.flight_number").alias("previous_flight"),
            minutes_crossed("inbound.arrival_dt_tm", "departure_dt_tm").alias(
                "ground_minutes"
            ),
            (F.col("origin") != F.col("inbound.destination")).alias("moved"),
        )
    )


def airborne_peak(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's peak count of airborne flights and its earliest time, for fleet sizing."""
    peaks = compute_daily_peak_concurrency(
        _to_flight_intervals(open_dataset(spark, source).table("flights"))
    )
    return peaks.toDF("flight_date", "peak_airborne", "peak_at")


def _to_flight_intervals(flights: DataFrame) -> DataFrame:
    """Convert flights to time intervals, dropping those with a zero or negative duration."""
    intervals = flights.select(
        "plane", "flight_number", "departure_dt_tm", "arrival_dt_tm"
    )
    return intervals.toDF("plane", "id", "start", "end").where(
        F.col("start") < F.col("end")
    )
