"""Customer spending and retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.money import MONEY_TOTAL_TYPE, money_sum
from aerotally.functions.sketches import distinct_count_sketch
from aerotally.functions.temporal import (
    SNAPSHOT_TIME,
    Moment,
    month_start,
    months_crossed,
)
from aerotally.operators.flights import is_completed, join_flights
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.operators.sales import (
    aggregate_sales_by_email,
    aggregate_sales_by_customer,
    roll_up_sales,
    aggregate_sales,
    with_customer_id,
)
from aerotally.operators.skew import skewed_join
from aerotally.sources.dataset import Dataset
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize


def customer_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time ticket count and spend per email address, both 0 if it has no purchases.

    Accounts that share an address, ignoring case and trailing spaces, count as one customer.
    Tickets count whether or not they have been flown, but only if they belong to a reservation.
    """
    data = open_dataset(spark, source)
    return aggregate_sales_by_email(
        data.table("customer_accounts"), _get_customer_sales(data)
    )


def account_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ticket count and spend per account, without merging shared email addresses."""
    data = open_dataset(spark, source)
    accounts = data.table("customer_accounts").join(
        _get_customer_sales(data), "customer_id", "left"
    )
    totals = roll_up_sales(accounts, "customer_id")
    return totals.toDF("customer_id", "tickets_bought", "money_spent")


def customer_value_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank email addresses by spend, with a running total that shows revenue concentration.

    Addresses with equal spend share the same rank and running total.
    """
    spending = materialize(
        customer_activity(spark, source).select("email", "money_spent")
    )
    spend_levels = spending.groupBy("money_spent").agg(
        F.count("*").alias("addresses"), money_sum("money_spent").alias("subtotal")
    )
    ranked_levels = (
        SkewSafeWindow.of(spend_levels, keys=[], order=["money_spent"])
        .remaining_sum(at_or_above=F.col("addresses"), running_spend=F.col("subtotal"))
        .rows()
    )
    return skewed_join(spending, ranked_levels, "money_spent").select(
        "email",
        "money_spent",
        (F.col("at_or_above") - F.col("addresses") + 1).alias("spend_rank"),
        F.col("running_spend").cast(MONEY_TOTAL_TYPE).alias("running_spend"),
    )


def customer_cohorts(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return monthly active customers and revenue for cohorts defined by month of first flight.

    Only completed flights count, and each is attributed to its arrival month.
    """
    data = open_dataset(spark, source)
    completed_flights = data.table("flights").where(is_completed(now))
    flown_tickets = join_flights(
        _get_reserved_tickets(data, "price"), completed_flights
    )
    reservation_sales = aggregate_sales(
        flown_tickets, "reservation", month_start("arrival_dt_tm").alias("month")
    )
    customer_sales = roll_up_sales(
        with_customer_id(reservation_sales, data.table("reservations")),
        "customer_id",
        "month",
    )
    # In both windows, a partition holds at most one row per month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_sales.withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            months_crossed("cohort_month", "month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month", "months_since", "active_customers", "cohort_size", "revenue"
        )
    )


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers per origin airport for each month and its trailing 12 months.

    Tickets are scanned once to build one HyperLogLog sketch per airport and month. The yearly
    estimate comes from the union of twelve monthly sketches.
    """
    data = open_dataset(spark, source)
    flights = data.table("flights").withColumn("month", month_start("departure_dt_tm"))
    tickets = join_flights(_get_reserved_tickets(data), flights)
    ticket_counts = tickets.groupBy("reservation", "origin", "month").count()
    monthly_sketches = (
        with_customer_id(ticket_counts, data.table("reservations"))
        .groupBy("origin", "month")
        .agg(
            F.sum("count").alias("tickets"),
            distinct_count_sketch("customer_id").alias("customers"),
        )
    )
    is_current_month = F.col("age") == 0
    return (
        monthly_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy("origin", F.add_months("month", "age").alias("departure_month"))
        .agg(
            F.max(F.when(is_current_month, F.col("tickets"))).alias("tickets_sold"),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("customers"))).alias(
                "month_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("year_customers"),
        )
        .where(F.col("tickets_sold").isNotNull())
    )


def _get_reserved_tickets(data: Dataset, *columns: str) -> DataFrame:
    tickets = data.table("tickets", "reservation", "flight", *columns)
    return tickets.where(F.col("reservation").isNotNull())


def _get_customer_sales(data: Dataset) -> DataFrame:
    return aggregate_sales_by_customer(
        data.table("tickets", "reservation", "price"), data.table("reservations")
    )
