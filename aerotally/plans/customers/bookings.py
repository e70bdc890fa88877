"""Customer itineraries, reserved seats and account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.children import prefilter_child_rows
from aerotally.operators.fleet import rename_plane_key
from aerotally.operators.flights import join_flights, with_distance_km
from aerotally.operators.sales import get_reservation_customers
from aerotally.operators.skew import broadcast_if_small, skewed_join, skewed_left_join
from aerotally.sources.dataset import Dataset
from aerotally.sources.opening import Source, open_dataset

_TICKET_COLUMNS = ("price", "f_name", "l_name")
_FLIGHT_COLUMNS = (
    "plane",
    "manufacturer",
    "model",
    "origin",
    "departure_terminal",
    "departure_gate",
    "destination",
    "arrival_terminal",
    "arrival_gate",
    "departure_dt_tm",
    "arrival_dt_tm",
    "duration",
)


def customer_reservations(
    spark: SparkSession, source: Source, *, customer: int | None = None
) -> DataFrame:
    """Return each ticket with its flight, plane and distance, for all customers or just one.

    The name columns refer to the passenger, not the buyer. A ticket is included only if its
    reservation, flight and plane all exist.
    """
    data = open_dataset(spark, source)
    return _build_itineraries(data, _get_customer_tickets(data, customer))


def build_filterable_itineraries(data: Dataset) -> DataFrame:
    """Build `customer_reservations` for all customers, optimized for a downstream customer filter.

    Tickets are joined to reservations before deduplication, so other customers' tickets are not
    shuffled as long as the reservations are small enough to broadcast.
    """
    reservations = get_reservation_customers(data.table("reservations"))
    tickets = data.scan("tickets").select(
        "ticket_number", "reservation", *_TICKET_COLUMNS, "flight"
    )
    reserved_tickets = skewed_join(
        tickets, broadcast_if_small(reservations, reservations.count()), "reservation"
    )
    return _build_itineraries(data, data.without_copies("tickets", reserved_tickets))


def reserved_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reserved seat's customer, flight and plane, for plane change notifications."""
    data = open_dataset(spark, source)
    return _join_flights_and_planes(
        data, _get_customer_tickets(data), data.table("flights")
    ).select(
        "customer_id",
        "reservation_id",
        "ticket_number",
        "flight_number",
        "plane",
        "model",
    )


def customer_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return account statements with one row per ticket.

    Reservations without tickets and accounts without reservations also get one row each.
    """
    data = open_dataset(spark, source)
    accounts = data.table("customer_accounts", "customer_id", "email")
    reservations = data.table("reservations").toDF("reservation_id", "customer_id")
    tickets = data.table("tickets", "reservation", "ticket_number", "price")
    account_reservations = skewed_left_join(accounts, reservations, "customer_id")
    statement = skewed_left_join(
        account_reservations,
        tickets.withColumnRenamed("reservation", "reservation_id"),
        "reservation_id",
    )
    return statement.select(
        "customer_id", "email", "reservation_id", "ticket_number", "price"
    )


def _build_itineraries(data: Dataset, tickets: DataFrame) -> DataFrame:
    flights = with_distance_km(data.with_computed("flights"), data.table("airports"))
    return _join_flights_and_planes(data, tickets, flights).select(
        "customer_id",
        "reservation_id",
        "ticket_number",
        *_TICKET_COLUMNS,
        *_FLIGHT_COLUMNS,
        F.col("km").alias("distance_km"),
    )


def _get_customer_tickets(data: Dataset, customer: int | None = None) -> DataFrame:
    """Return reserved tickets with their ``customer_id``, optionally filtered to one customer."""
    reservations = data.table("reservations")
    if customer is None:
        tickets = data.table(
            "tickets", "ticket_number", "reservation", *_TICKET_COLUMNS, "flight"
        )
    else:
        reservations = reservations.where(F.col("customer") == customer)
        tickets = prefilter_child_rows(
            data, "tickets", "reservation", reservations, *_TICKET_COLUMNS, "flight"
        )
    return skewed_join(tickets, get_reservation_customers(reservations), "reservation")


def _join_flights_and_planes(
    data: Dataset, tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Join reserved tickets to the given flights and their planes."""
    flights_with_planes = flights.join(rename_plane_key(data.table("planes")), "plane")
    return join_flights(tickets, flights_with_planes).withColumnRenamed(
        "reservation", "reservation_id"
    )
