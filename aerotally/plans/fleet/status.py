"""Current status and profitability of each plane."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import (
    MONEY_TOTAL_TYPE,
    money_sum,
    coalesce_zero,
    zero_fill_columns,
)
from aerotally.functions.temporal import SNAPSHOT_TIME, MIN_RECORD_DATE, Moment
from aerotally.operators.children import prefilter_child_rows
from aerotally.operators.fleet import (
    rename_plane_key,
    fill_fleet_totals,
    is_resolved_in_window,
    sum_km_by_plane,
    get_upcoming_legs,
    next_flights,
    summarize_open_requests_by_plane,
    sum_repair_costs_by_plane,
)
from aerotally.operators.flights import get_landed_flights, with_distance_km
from aerotally.operators.sales import with_sales
from aerotally.sources.opening import Source, open_dataset


def fleet_status(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return each plane with its all-time kilometres, next flight and open service requests.

    A plane whose next flights tie on departure time has one row per flight. Planes with no next
    flight or no open request are retained, with null flight columns or a null ``max_priority``.
    """
    data = open_dataset(spark, source)
    landed_flights = get_landed_flights(data, MIN_RECORD_DATE, None, now)
    return (
        rename_plane_key(data.table("planes"))
        .join(sum_km_by_plane(landed_flights, data.table("airports")), "plane", "left")
        .join(next_flights(data, now), "plane", "left")
        .join(
            summarize_open_requests_by_plane(data.table("service_requests")),
            "plane",
            "left",
        )
        .withColumns(zero_fill_columns("km_flown", "number_open_srs"))
        .withColumnRenamed("plane", "registration_number")
    )


def upcoming_legs(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return each plane's flights that have not yet arrived."""
    return get_upcoming_legs(open_dataset(spark, source), now)


def next_flight(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return each plane's next flight, which may already be airborne, including departure ties."""
    return next_flights(open_dataset(spark, source), now)


def earliest_departure(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return each plane's earliest departure time among flights that have not yet arrived."""
    legs = upcoming_legs(spark, source, now=now)
    return legs.groupBy("plane").agg(F.min("departs").alias("departs"))


def open_request_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count unresolved service requests per plane, including planes with none."""
    data = open_dataset(spark, source)
    counts = summarize_open_requests_by_plane(data.table("service_requests")).drop(
        "max_priority"
    )
    return fill_fleet_totals(counts, data.table("planes"))


def plane_economics(
    spark: SparkSession,
    source: Source,
    *,
    start: Moment | None = None,
    end: Moment | None = None,
    now: Moment | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Return each plane's revenue, distance, repair costs and margin, by default for the past year.

    ``cost_per_km`` is null for a plane that covered no distance.
    """
    data = open_dataset(spark, source)
    landed_flights = get_landed_flights(data, start, end, now)
    tickets = prefilter_child_rows(data, "tickets", "flight", landed_flights, "price")
    flight_totals = (
        with_sales(with_distance_km(landed_flights, data.table("airports")), tickets)
        .groupBy("plane")
        .agg(
            F.count("*").alias("flight_count"),
            coalesce_zero(F.sum("km")).alias("km_flown"),
            money_sum("revenue").alias("revenue"),
        )
    )
    resolved_requests = data.table("service_requests").where(
        is_resolved_in_window(start, end, now)
    )
    repair_costs = sum_repair_costs_by_plane(resolved_requests, data)
    return (
        rename_plane_key(data.table("planes", "registration_number"))
        .join(flight_totals, "plane", "left")
        .join(repair_costs, "plane", "left")
        .withColumns(
            zero_fill_columns("flight_count", "km_flown", "revenue", "repair_costs")
        )
        .withColumn(
            "margin", (F.col("revenue") - F.col("repair_costs")).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("cost_per_km", F.try_divide("repair_costs", "km_flown"))
    )
