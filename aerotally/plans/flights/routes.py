"""Route distances and airport coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.flights import (
    ROUTE_KEYS,
    get_airport_points,
    get_route_endpoints,
    compute_route_distances,
    with_distance_km,
)
from aerotally.sources.opening import Source, open_dataset


def flight_length(
    spark: SparkSession, source: Source, *, flight: int | None = None
) -> DataFrame:
    """Return each flight's geodesic distance in kilometres, or null if an airport is unknown.

    If ``flight`` is given, the result has exactly one row, with a null distance if that flight does
    not exist.
    """
    data = open_dataset(spark, source)
    flights = data.table("flights", "flight_number", *ROUTE_KEYS)
    if flight is None:
        return with_distance_km(flights, data.table("airports")).select(
            "flight_number", "km"
        )
    matched_flight = with_distance_km(
        flights.where(F.col("flight_number") == flight), data.table("airports")
    )
    return matched_flight.agg(
        F.lit(flight).cast("bigint").alias("flight_number"), F.max("km").alias("km")
    )


def route_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return every flown or scheduled one-way route with its geodesic distance in kilometres."""
    data = open_dataset(spark, source)
    return compute_route_distances(data.table("flights"), data.table("airports"))


def route_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return every route with its origin and destination coordinates, for plotting the network."""
    data = open_dataset(spark, source)
    coordinates = [
        F.col(f"{endpoint}_point.{axis}").alias(f"{endpoint}_{axis}")
        for endpoint in ROUTE_KEYS
        for axis in ("lat", "lon")
    ]
    routes = get_route_endpoints(data.table("flights"), data.table("airports"))
    return routes.select(*ROUTE_KEYS, *coordinates)


def airport_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the WGS 84 point of every airport with valid coordinates."""
    airports = open_dataset(spark, source).table("airports")
    return get_airport_points(airports).select("iata_code", "point.*")
