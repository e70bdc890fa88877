"""Ticket sales aggregated by flight, customer and email address.

Each step aggregates before joining to avoid skew: a flight, reservation or customer with a large
share of all tickets is reduced to one row before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.money import money_sum, coalesce_zero, zero_fill_columns
from aerotally.functions.text import fold_text

PASSENGER_KEYS = ["f_name", "l_name", "birth_dt"]


def aggregate_sales(tickets: DataFrame, *keys: str | Column) -> DataFrame:
    """Return ``tickets_sold`` and ``revenue`` per key. ``tickets`` must be deduplicated."""
    tickets_sold = F.count("*").alias("tickets_sold")
    revenue = money_sum("price").alias("revenue")
    return tickets.groupBy(*keys).agg(tickets_sold, revenue)


def roll_up_sales(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Re-aggregate ``tickets_sold`` and ``revenue`` by ``keys``, treating null totals as 0."""
    tickets_sold = coalesce_zero(F.sum("tickets_sold")).alias("tickets_sold")
    return sales.groupBy(*keys).agg(tickets_sold, money_sum("revenue").alias("revenue"))


def aggregate_sales_by_flight(tickets: DataFrame) -> DataFrame:
    """Return ``tickets_sold`` and ``revenue`` per ``flight_number`` with at least one ticket."""
    return aggregate_sales(tickets, F.col("flight").alias("flight_number"))


def with_sales(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``tickets_sold`` and ``revenue`` to each flight; both are 0 if it has no tickets."""
    joined = flights.join(aggregate_sales_by_flight(tickets), "flight_number", "left")
    return joined.withColumns(zero_fill_columns("tickets_sold", "revenue"))


def get_reservation_customers(reservations: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each ``reservation``."""
    return reservations.select("reservation_id", "customer").toDF(
        "reservation", "customer_id"
    )


def with_customer_id(totals: DataFrame, reservations: DataFrame) -> DataFrame:
    """Add ``customer_id`` to totals per ``reservation``, dropping unmatched reservations."""
    return totals.join(get_reservation_customers(reservations), "reservation")


def aggregate_sales_by_customer(
    tickets: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Return ``tickets_sold`` and ``revenue`` per ``customer_id`` with at least one ticket."""
    return roll_up_sales(
        with_customer_id(aggregate_sales(tickets, "reservation"), reservations),
        "customer_id",
    )


def aggregate_sales_by_email(
    accounts: DataFrame, sales: DataFrame, how: str = "left"
) -> DataFrame:
    """Return ``tickets_bought`` and ``money_spent`` per ``email``.

    ``sales`` is the output of ``aggregate_sales_by_customer``. Accounts with the same normalized
    email address are combined. An inner join excludes addresses with no purchases.
    """
    sales_by_account = accounts.join(sales, "customer_id", how)
    sales_by_email = roll_up_sales(sales_by_account, fold_text("email"))
    return sales_by_email.toDF("email", "tickets_bought", "money_spent")


def normalize_passenger_names(tickets: DataFrame) -> DataFrame:
    """Normalize names so that the ``PASSENGER_KEYS`` columns match for the same person."""
    return tickets.withColumns(
        {column: fold_text(column) for column in ("f_name", "l_name")}
    )
