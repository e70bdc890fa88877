"""Time filters, joins and route distance calculations for flights."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.geodesy import geo_point, geodesic_km
from aerotally.functions.temporal import Moment, clamp_to_now, moment, reporting_window
from aerotally.operators.skew import broadcast_if_small, skewed_join
from aerotally.sources.dataset import Dataset
from aerotally.sources.layouts import FLIGHTS_BY_ARRIVAL, FLIGHTS_BY_DEPARTURE

ROUTE_KEYS = ["origin", "destination"]


def is_completed(now: Moment | None) -> Column:
    """Check that the flight arrived strictly before now."""
    return F.col("arrival_dt_tm") < moment(now)


def is_upcoming(now: Moment | None) -> Column:
    """Check that the flight arrives strictly after now, which includes flights in the air.

    A flight arriving exactly at ``now`` is neither completed nor upcoming.
    """
    return F.col("arrival_dt_tm") > moment(now)


def completed_flights(data: Dataset, now: Moment | None) -> DataFrame:
    """Return the flights that arrived strictly before now."""
    return data.around(FLIGHTS_BY_ARRIVAL, None, moment(now)).where(is_completed(now))


def get_upcoming_flights(data: Dataset, now: Moment | None) -> DataFrame:
    """Return the flights that arrive strictly after now."""
    return data.around(FLIGHTS_BY_ARRIVAL, moment(now), None).where(is_upcoming(now))


def get_departing_flights(data: Dataset, now: Moment | None) -> DataFrame:
    """Return the flights that depart now or later."""
    flights = data.around(FLIGHTS_BY_DEPARTURE, moment(now), None)
    return flights.where(F.col("departure_dt_tm") >= moment(now))


def get_landed_flights(
    data: Dataset, start: Moment | None, end: Moment | None, now: Moment | None
) -> DataFrame:
    """Return the flights that arrived in the window (inclusive), with its end clamped to now."""
    window_start, window_end = reporting_window(start, end, now)
    window_end = clamp_to_now(window_end, moment(now))
    flights = data.around(FLIGHTS_BY_ARRIVAL, window_start, window_end)
    return flights.where(F.col("arrival_dt_tm").between(window_start, window_end))


def join_flights(df: DataFrame, flights: DataFrame) -> DataFrame:
    """Join ticket or crew rows to their flights, dropping rows with no matching flight."""
    return df.withColumnRenamed("flight", "flight_number").join(
        flights, "flight_number"
    )


def get_airport_points(airports: DataFrame) -> DataFrame:
    """Return the ``iata_code`` and ``point`` of every airport with valid coordinates."""
    points = airports.select(
        "iata_code", geo_point(F.col("lat"), F.col("lon")).alias("point")
    )
    return points.where(F.col("point").isNotNull())


def filter_known_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the flights whose origin and destination are both in ``airports``."""
    for endpoint in ROUTE_KEYS:
        flights = flights.join(
            airports.select(F.col("iata_code").alias(endpoint)), endpoint, "left_semi"
        )
    return flights


def get_route_endpoints(
    flights: DataFrame, airports: DataFrame, how: str = "left"
) -> DataFrame:
    """Return the distinct routes with ``origin_point`` and ``destination_point``.

    A left join gives unknown airports a null point; an inner join drops their routes.
    """
    routes = flights.select(*ROUTE_KEYS).distinct()
    points = get_airport_points(airports)
    for endpoint in ROUTE_KEYS:
        routes = routes.join(points.toDF(endpoint, f"{endpoint}_point"), endpoint, how)
    return routes


def compute_route_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the distinct routes with their geodesic ``km``, null if either airport is unknown."""
    return _compute_endpoint_distances(get_route_endpoints(flights, airports))


def with_distance_km(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add each flight's ``km``, computed once per route rather than once per flight."""
    # There are at most (airport count squared) routes between known airports. When that bound is
    # small, broadcast the distances to avoid shuffling the flights.
    known_routes = _compute_endpoint_distances(
        get_route_endpoints(flights, airports, "inner")
    )
    distances = broadcast_if_small(known_routes, at_most=airports.count() ** 2)
    return skewed_join(flights, distances, ROUTE_KEYS, "left")


def _compute_endpoint_distances(endpoints: DataFrame) -> DataFrame:
    return endpoints.select(*ROUTE_KEYS, _km_between_endpoints(endpoints.sparkSession))


@lru_cache(maxsize=1)
def _km_between_endpoints(session: SparkSession) -> Column:
    """Build the distance expression, cached per session because it takes hundreds of JVM calls."""
    return geodesic_km(F.col("origin_point"), F.col("destination_point")).alias("km")
