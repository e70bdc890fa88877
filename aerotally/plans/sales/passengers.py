"""Passenger reports: manifests, overbooking, duplicate bookings and journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import money_sum
from aerotally.functions.sketches import distinct_count_sketch
from aerotally.functions.temporal import MINUTES_PER_DAY, minute_interval
from aerotally.operators.fleet import rename_plane_key
from aerotally.operators.flights import ROUTE_KEYS, join_flights
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.operators.sales import PASSENGER_KEYS, normalize_passenger_names
from aerotally.operators.skew import skewed_join
from aerotally.sources.layouts import TICKETS_BY_FLIGHT
from aerotally.sources.opening import Source, open_dataset


def flight_manifest(
    spark: SparkSession, source: Source, *, flight: int | None = None
) -> DataFrame:
    """Return the passenger list for all flights or a single ``flight``, one row per ticket."""
    dataset = open_dataset(spark, source)
    tickets = dataset.lookup(
        TICKETS_BY_FLIGHT, flight, "flight", "ticket_number", "f_name", "l_name"
    )
    return tickets.withColumnRenamed("flight", "flight_number")


def overbooked_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets sold beyond the plane's capacity, assigning seats in order of sale."""
    dataset = open_dataset(spark, source)
    tickets = dataset.table("tickets", "ticket_number", "flight")
    ticket_counts = tickets.groupBy("flight").agg(F.count("*").alias("tickets_sold"))
    oversold_flights = (
        join_flights(ticket_counts, dataset.table("flights"))
        .join(rename_plane_key(dataset.table("planes")), "plane")
        .where(F.col("tickets_sold") > F.col("capacity"))
        .select(F.col("flight_number").alias("flight"), "capacity", "tickets_sold")
    )
    candidates = skewed_join(tickets, oversold_flights, "flight")
    window = SkewSafeWindow.of(
        candidates, ["flight"], ["ticket_number"], dataset.scan("tickets")
    )
    return (
        window.running_sum(seat_no=F.lit(1))
        .rows()
        .where(F.col("seat_no") > F.col("capacity"))
        .select("ticket_number", "flight", "seat_no", "capacity", "tickets_sold")
        .withColumnRenamed("flight", "flight_number")
    )


def duplicate_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets whose passenger already held ``first_ticket`` for the same flight.

    These are separate sales, not redelivered rows, so each takes a seat and may need a refund.
    """
    booking_keys = ["flight", *PASSENGER_KEYS]
    dataset = open_dataset(spark, source)
    tickets = normalize_passenger_names(
        dataset.table("tickets", "ticket_number", "price", *booking_keys)
    )
    window = SkewSafeWindow.of(
        tickets,
        booking_keys,
        ["ticket_number"],
        sized_like=normalize_passenger_names(dataset.scan("tickets")),
    )
    return (
        window.least_previous(first_ticket=F.col("ticket_number"))
        .rows()
        .where(F.col("first_ticket").isNotNull())
        .select(
            "ticket_number",
            F.col("flight").alias("flight_number"),
            "price",
            "first_ticket",
        )
    )


def passenger_journeys(
    spark: SparkSession, source: Source, *, max_stopover: int = MINUTES_PER_DAY
) -> DataFrame:
    """Sessionize each passenger's tickets into journeys with an overall origin and destination.

    Passengers are identified by name and birth date. A ticket continues a journey if it departs
    from the previous leg's destination within ``max_stopover`` minutes of that leg's arrival.
    """
    dataset = open_dataset(spark, source)
    tickets = dataset.table(
        "tickets", "ticket_number", "flight", "price", *PASSENGER_KEYS
    )
    flights = dataset.table(
        "flights", "flight_number", *ROUTE_KEYS, "departure_dt_tm", "arrival_dt_tm"
    )
    order_cols = ["departure_dt_tm", "ticket_number"]
    window = SkewSafeWindow.of(
        join_flights(normalize_passenger_names(tickets), flights),
        PASSENGER_KEYS,
        order_cols,
        sized_like=normalize_passenger_names(dataset.scan("tickets")),
    )
    prev_arrival = F.col("inbound.arrival_dt_tm")
    is_connection = (F.col("origin") == F.col("inbound.destination")) & (
        F.col("departure_dt_tm").between(
            prev_arrival, prev_arrival + minute_interval(max_stopover)
        )
    )
    journey_start = F.struct("ticket_number", "origin", "departure_dt_tm")
    legs = (
        window.previous(inbound=F.struct("destination", "arrival_dt_tm"))
        .last_known(outset=F.when(is_connection, None).otherwise(journey_start))
        .rows()
    )
    journeys = legs.groupBy(*PASSENGER_KEYS, "outset").agg(
        F.count("*").alias("legs"),
        F.max(F.struct(*order_cols, "destination", "arrival_dt_tm")).alias("final"),
        money_sum("price").alias("fare"),
    )
    return journeys.select(
        F.col("outset.ticket_number").alias("first_ticket"),
        "legs",
        "outset.origin",
        F.col("outset.departure_dt_tm").alias("departs"),
        "final.destination",
        F.col("final.arrival_dt_tm").alias("arrives"),
        "fare",
    )


def approx_route_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact ticket count and approximate distinct passenger count per route."""
    dataset = open_dataset(spark, source)
    tickets = normalize_passenger_names(dataset.scan("tickets")).select(
        "ticket_number", "flight", F.xxhash64(*PASSENGER_KEYS).alias("passenger")
    )
    return (
        join_flights(
            dataset.without_copies("tickets", tickets), dataset.table("flights")
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("tickets_sold"),
            F.hll_sketch_estimate(distinct_count_sketch("passenger")).alias(
                "approx_passengers"
            ),
        )
    )
