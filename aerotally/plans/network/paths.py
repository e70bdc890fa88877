"""Shortest paths, earliest arrivals and airport PageRank over the route network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.temporal import SNAPSHOT_TIME, Moment, minute_interval, moment
from aerotally.operators.flights import (
    ROUTE_KEYS,
    filter_known_routes,
    get_departing_flights,
    join_flights,
    compute_route_distances,
)
from aerotally.operators.graphs import compute_shortest_paths, page_rank
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.plans.network.connections import MIN_CONNECTION_MINUTES
from aerotally.sources.dataset import Dataset
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize

DAMPING = 0.85
RANK_TOLERANCE = 0.001

_NUM_DAILY_BUCKETS = 400
_BUCKETS_PER_DOUBLING = 64


def shortest_route_km(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shortest distance and fewest legs for each pair of connected airports.

    Routes are directed and schedules are ignored. The two minima may come from different paths.
    """
    dataset = open_dataset(spark, source)
    routes = materialize(
        compute_route_distances(
            _get_network_flights(dataset), dataset.table("airports")
        ).dropna()
    )
    next_legs = routes.toDF("via", "destination", "km")

    def extend_paths(paths: DataFrame) -> DataFrame:
        return (
            paths.withColumnRenamed("destination", "via")
            .join(next_legs, "via")
            .select(
                *ROUTE_KEYS,
                (F.col("shortest_km") + F.col("km")).alias("shortest_km"),
                (F.col("fewest_legs") + 1).alias("fewest_legs"),
            )
        )

    direct_paths = routes.withColumnRenamed("km", "shortest_km").withColumn(
        "fewest_legs", F.lit(1)
    )
    return compute_shortest_paths(direct_paths, extend_paths)


def earliest_arrivals(
    spark: SparkSession,
    source: Source,
    *,
    now: Moment = SNAPSHOT_TIME,
    min_wait: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Return the earliest arrival time for each origin and destination, starting at ``now``.

    Layovers last at least ``min_wait`` minutes and have no upper limit.
    ``direct_arrival`` is the earliest arrival by direct flight, or null if there is none.
    """
    dataset = open_dataset(spark, source)
    flights = _get_network_flights(dataset, get_departing_flights(dataset, now))
    flights = flights.withColumnsRenamed(
        {"departure_dt_tm": "departs", "arrival_dt_tm": "arrives"}
    )
    departures = materialize(
        _bucket_candidate_departures(flights.where("arrives > departs"), now)
    )
    next_legs = departures.withColumnRenamed("origin", "via")

    def extend_paths(paths: DataFrame) -> DataFrame:
        ready_time = F.col("earliest_arrival") + minute_interval(min_wait)
        is_next_departure = (ready_time <= F.col("departs")) & F.coalesce(
            ready_time > F.col("missed"), F.lit(True)
        )
        return (
            paths.withColumnRenamed("destination", "via")
            .withColumn("day", _day_bucket(ready_time, now))
            .join(next_legs, ["via", "day"])
            .where(is_next_departure)
            .select(*ROUTE_KEYS, F.col("arrives").alias("earliest_arrival"))
        )

    direct_paths = departures.groupBy(*ROUTE_KEYS).agg(
        F.min("arrives").alias("earliest_arrival")
    )
    return compute_shortest_paths(direct_paths, extend_paths).join(
        direct_paths.toDF(*ROUTE_KEYS, "direct_arrival"), ROUTE_KEYS, "left"
    )


def airport_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score each airport's importance to passenger traffic using ticket-weighted PageRank.

    The scores sum to 1. ``tickets_out`` counts the tickets to other known airports.
    """
    dataset = open_dataset(spark, source)
    ticket_counts = dataset.table("tickets", "flight").groupBy("flight").count()
    edges = (
        join_flights(ticket_counts, _get_network_flights(dataset))
        .groupBy(*ROUTE_KEYS)
        .agg(F.sum("count"))
    )
    airports = dataset.table("airports", "iata_code").toDF("node")
    ranks = page_rank(
        airports, edges.toDF("source", "target", "weight"), DAMPING, RANK_TOLERANCE
    )
    return ranks.toDF("iata_code", "tickets_out", "score")


def _get_network_flights(
    dataset: Dataset, flights: DataFrame | None = None
) -> DataFrame:
    """Filter ``flights`` (all flights by default) to those between two distinct known airports."""
    flights = dataset.table("flights") if flights is None else flights
    flights = flights.where(F.col("origin") != F.col("destination"))
    return filter_known_routes(flights, dataset.table("airports"))


def _bucket_candidate_departures(flights: DataFrame, now: Moment) -> DataFrame:
    """Explode non-dominated flights into each ``day`` bucket where they can be their route's next.

    A flight is dominated if a later departure on the same route arrives no later. Each remaining
    flight is optimal for any ready time after the previous departure (``missed``), so a path
    matches one row per route and joins to a single day bucket.
    """
    departures = flights.groupBy(*ROUTE_KEYS, "departs").agg(
        F.min("arrives").alias("arrives")
    )
    non_dominated = (
        SkewSafeWindow.of(departures, ROUTE_KEYS, ["departs"], sized_like=flights)
        .least_following(by_waiting=F.col("arrives"))
        .where(F.coalesce(F.col("arrives") < F.col("by_waiting"), F.lit(True)))
        .previous(missed=F.col("departs"))
        .rows()
    )
    first_bucket = _day_bucket(F.coalesce("missed", moment(now)), now)
    buckets = F.sequence(first_bucket, _day_bucket(F.col("departs"), now))
    return non_dominated.select(
        *ROUTE_KEYS, "missed", "departs", "arrives", F.explode(buckets).alias("day")
    )


def _day_bucket(timestamp: Column, now: Moment) -> Column:
    """Bucket by days from ``now``. Distant buckets are log-scaled so outliers explode to few rows."""
    day_offset = F.datediff(F.to_date(timestamp), F.to_date(moment(now)))
    log_bucket = _NUM_DAILY_BUCKETS + F.floor(
        _BUCKETS_PER_DOUBLING * F.log2(day_offset / _NUM_DAILY_BUCKETS)
    )
    return F.when(day_offset <= _NUM_DAILY_BUCKETS, day_offset).otherwise(log_bucket)
