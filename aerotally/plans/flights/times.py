"""Flight schedules and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.temporal import SNAPSHOT_TIME, Moment
from aerotally.operators.flights import is_completed, is_upcoming, get_landed_flights
from aerotally.sources.opening import Source, open_dataset


def flight_duration(spark: SparkSession, source: Source) -> DataFrame:
    """Each flight's duration in minute boundaries crossed; negative if its times are reversed."""
    return open_dataset(spark, source).table("flights", "flight_number", "duration")


def flight_phases(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Classify flights as ``completed`` or ``upcoming``, excluding those landing exactly now."""
    phase = F.when(is_completed(now), "completed").when(is_upcoming(now), "upcoming")
    flights = open_dataset(spark, source).table("flights")
    return flights.select(
        "flight_number", "arrival_dt_tm", phase.alias("phase")
    ).dropna()


def flights_landed(
    spark: SparkSession,
    source: Source,
    *,
    start: Moment | None = None,
    end: Moment | None = None,
    now: Moment | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the flights that arrived in a time window, by default the past year.

    These are the flights that ``km_flown`` aggregates.
    """
    return get_landed_flights(open_dataset(spark, source), start, end, now)
