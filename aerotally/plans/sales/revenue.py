"""Revenue and fare reports by flight and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import money_sum, coalesce_zero
from aerotally.functions.temporal import SNAPSHOT_TIME, Moment
from aerotally.operators.fleet import rename_plane_key
from aerotally.operators.flights import (
    ROUTE_KEYS,
    completed_flights,
    join_flights,
    with_distance_km,
)
from aerotally.operators.quantiles import compute_exact_percentiles
from aerotally.operators.sales import with_sales
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize

ALL_VALUES = "*"
FARE_PERCENTS = {"min_price": 0, "max_price": 100, "p50": 50, "p90": 90, "p99": 99}


def flight_revenue(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return route length, tickets sold and revenue for each flight that arrived before ``now``.

    Tickets are counted with or without a reservation. Flights with no tickets report zero sales
    and zero revenue.
    """
    dataset = open_dataset(spark, source)
    completed = with_distance_km(
        completed_flights(dataset, now), dataset.table("airports")
    )
    return with_sales(completed, dataset.table("tickets", "flight", "price")).select(
        "flight_number",
        "plane",
        *ROUTE_KEYS,
        F.col("km").alias("route_length"),
        "departure_dt_tm",
        "arrival_dt_tm",
        "tickets_sold",
        "revenue",
    )


def flight_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets sold and revenue to date for all past and future flights, even empty ones."""
    dataset = open_dataset(spark, source)
    flights = dataset.table("flights", "flight_number", "departure_dt_tm")
    return with_sales(flights, dataset.table("tickets", "flight", "price"))


def route_revenue_rollup(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Roll up revenue, seats and load factor of completed flights by route and month.

    ``grain`` is 3 for route and month, 2 for route, 1 for origin and 0 for the grand total.
    Rolled-up columns are set to ``*`` in subtotal rows.
    """
    dataset = open_dataset(spark, source)
    completed = with_distance_km(
        completed_flights(dataset, now), dataset.table("airports")
    )
    flights = (
        with_sales(completed, dataset.table("tickets", "flight", "price"))
        .join(rename_plane_key(dataset.table("planes")), "plane", "left")
        .withColumn(
            "arrival_month",
            F.substring(F.to_date("arrival_dt_tm").cast("string"), 1, 7),
        )
    )
    levels = [*ROUTE_KEYS, "arrival_month"]
    monthly_totals = flights.groupBy(*levels).agg(
        F.count("*").alias("flight_count"),
        F.sum("capacity").alias("seats"),
        F.sum("tickets_sold").alias("tickets_sold"),
        money_sum("revenue").alias("revenue"),
        F.sum(F.col("tickets_sold") * F.col("km")).alias("passenger_km"),
    )
    subtotals = monthly_totals.rollup(*levels).agg(
        F.sum("flight_count").alias("flight_count"),
        coalesce_zero(F.sum("seats")).alias("seats"),
        F.sum("tickets_sold").alias("tickets_sold"),
        money_sum("revenue").alias("revenue"),
        coalesce_zero(F.sum("passenger_km")).alias("passenger_km"),
    )
    return subtotals.select(
        sum(F.col(level).isNotNull().cast("int") for level in levels).alias("grain"),
        *(F.coalesce(level, F.lit(ALL_VALUES)).alias(level) for level in levels),
        *subtotals.columns[len(levels) :],
        F.try_divide("tickets_sold", "seats").alias("load_factor"),
    )


def approx_fare_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum, maximum, p50, p90 and p99 fare for each route.

    Values come from the route's fare histogram, so each is exact and was actually paid on that
    route.
    """
    dataset = open_dataset(spark, source)
    flights = dataset.table("flights", "flight_number", *ROUTE_KEYS)
    fares = materialize(
        join_flights(dataset.table("tickets", "flight", "price"), flights).drop(
            "flight_number"
        )
    )
    quantiles = compute_exact_percentiles(
        fares, ROUTE_KEYS, "price", FARE_PERCENTS, sized_like=fares
    )
    return quantiles.withColumnRenamed("row_count", "tickets_sold")
