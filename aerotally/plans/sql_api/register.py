"""Register tables and reports with Spark SQL.

All functions and views are temporary, and registering again replaces them. With ``now=None`` they
use the current time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import MONEY_TOTAL_TYPE
from aerotally.functions.temporal import (
    SNAPSHOT_TIME,
    Moment,
    start_of_day,
    timestamp_sql,
)
from aerotally.operators.flights import with_distance_km
from aerotally.operators.running_totals import (
    build_running_totals,
    build_range_total_sql,
)
from aerotally.plans.customers.bookings import build_filterable_itineraries
from aerotally.plans.customers.value import customer_activity
from aerotally.plans.fleet.status import fleet_status
from aerotally.plans.maintenance.costs import request_spend
from aerotally.plans.sales.passengers import flight_manifest
from aerotally.plans.sales.revenue import flight_revenue
from aerotally.plans.staff.crew import crew_assignments
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.schema import TABLES

# Prevents table views and function input views from colliding with other views in the session.
VIEW_PREFIX = "carrier_"


def register_all(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> None:
    """Register the tables, the scalar and table functions, and the views."""
    dataset = open_dataset(spark, source)
    register_tables(spark, dataset, now=now)
    register_scalar_functions(spark, dataset, now=now)
    register_table_functions(spark, dataset)
    register_views(spark, dataset, now=now)


def register_tables(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> None:
    """Register each table, with its computed columns, as ``carrier_<table>``."""
    dataset = open_dataset(spark, source)
    for name in TABLES:
        dataset.with_computed(name, now).createOrReplaceTempView(VIEW_PREFIX + name)


def register_views(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> None:
    """Register the views ``fleet_status``, ``flight_revenue`` and ``customer_activity``."""
    dataset = open_dataset(spark, source)
    fleet_status(spark, dataset, now=now).createOrReplaceTempView("fleet_status")
    flight_revenue(spark, dataset, now=now).createOrReplaceTempView("flight_revenue")
    customer_activity(spark, dataset).createOrReplaceTempView("customer_activity")


def register_scalar_functions(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> None:
    """Register ``flight_length(flight)``, ``km_flown`` and ``repair_costs(plane, start, end)``.

    Each behaves like the job of the same name; start and end may be null or omitted. Spark rewrites
    a call on a column as joins, so no subquery runs per row. A call needs two running-total
    lookups regardless of the window length.
    """
    dataset = open_dataset(spark, source)
    flights = dataset.table("flights")
    plane_keys = dataset.keys("planes").toDF("plane")
    flight_distances = with_distance_km(flights, dataset.table("airports"))
    lengths_view, km_view, spend_view = (
        VIEW_PREFIX + name for name in ("flight_lengths", "km_totals", "spend_totals")
    )
    flight_distances.createOrReplaceTempView(lengths_view)
    # Cast to decimal so that subtracting running totals introduces no floating-point error.
    km_amounts = flight_distances.select(
        "plane", "arrival_dt_tm", F.col("km").cast("decimal(18,12)")
    )
    spend_amounts = request_spend(spark, dataset).select(
        "plane", start_of_day("resolution_dt"), "spend"
    )
    for view, amounts, sizing_df in (
        (km_view, km_amounts, flights),
        (spend_view, spend_amounts, dataset.table("service_requests")),
    ):
        fleet_amounts = amounts.join(plane_keys, "plane", "left_semi")
        build_running_totals(
            fleet_amounts, sizing_df.select("plane")
        ).createOrReplaceTempView(view)

    now_sql = timestamp_sql(now)
    parameters = (
        "plane_code STRING, "
        "window_start TIMESTAMP_NTZ DEFAULT NULL, window_end TIMESTAMP_NTZ DEFAULT NULL"
    )
    start_sql = f"coalesce(window_start, {now_sql} - INTERVAL 1 YEAR)"
    plane_sql = "upper(rtrim(plane_code))"
    distance_sql = build_range_total_sql(
        km_view, plane_sql, start_sql, f"least(window_end, {now_sql})"
    )
    costs_sql = build_range_total_sql(
        spend_view, plane_sql, start_sql, f"coalesce(window_end, {now_sql})"
    )
    definitions = (
        f"""flight_length(flight_no BIGINT) RETURNS DOUBLE
            RETURN (SELECT max(km) FROM {lengths_view} WHERE flight_number = flight_no)""",
        f"km_flown({parameters}) RETURNS DOUBLE RETURN coalesce({distance_sql}, 0)",
        f"repair_costs({parameters}) RETURNS {MONEY_TOTAL_TYPE} RETURN coalesce({costs_sql}, 0)",
    )
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_table_functions(spark: SparkSession, source: Source) -> None:
    """Register ``customer_reservations``, ``flight_manifest`` and ``crew_assignments``.

    Each takes a key and returns the matching rows from the job of the same name, without the key
    column.
    """
    dataset = open_dataset(spark, source)
    function_specs = (
        ("customer_reservations", "customer_id", build_filterable_itineraries(dataset)),
        ("flight_manifest", "flight_number", flight_manifest(spark, dataset)),
        ("crew_assignments", "employee_id", crew_assignments(spark, dataset)),
    )
    for name, key, df in function_specs:
        view = VIEW_PREFIX + name
        df.createOrReplaceTempView(view)
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted BIGINT) RETURNS TABLE
                RETURN SELECT * EXCEPT ({key}) FROM {view} WHERE {key} = wanted"""
        )
