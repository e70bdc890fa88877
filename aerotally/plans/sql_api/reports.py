"""Reports written in SQL on top of the registered functions and views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.temporal import SNAPSHOT_TIME, MIN_RECORD_DATE, Moment, moment
from aerotally.operators.combine import explode_events
from aerotally.plans.sql_api.register import (
    register_scalar_functions,
    register_table_functions,
    register_views,
)
from aerotally.sources.opening import Source, open_dataset

# Named (start, end) windows that together cover every rule for missing or future bounds.
STANDARD_WINDOWS = {
    "default": (None, None),
    "all_time": (MIN_RECORD_DATE, None),
    "past_end": (None, "2024-01-01"),
    "future_end": ("2024-01-01", "2025-01-01"),
    "reversed": ("2024-03-01", "2024-02-01"),
}

_SCALAR_FUNCTION_CALLS_SQL = """
SELECT plane, window_name,
       km_flown(plane, opens, closes) AS km_flown,
       repair_costs(plane, opens, closes) AS repair_costs
FROM {calls}
"""

# Each call returns one row. Outer joins prevent Spark from broadcasting the key tables, whose size
# it underestimates because they compress well.
_TABLE_FUNCTION_CALLS_SQL = """
SELECT 'customer_reservations' AS routine, customer_id AS argument, result.*
FROM {customers} LEFT JOIN LATERAL (
    SELECT count(*) AS row_count, min(ticket_number) AS min_id, max(ticket_number) AS max_id
    FROM customer_reservations(customer_id)) AS result
UNION ALL
SELECT 'flight_manifest', flight_number, result.*
FROM {flights} LEFT JOIN LATERAL (
    SELECT count(*), min(ticket_number), max(ticket_number)
    FROM flight_manifest(flight_number)) AS result
UNION ALL
SELECT 'crew_assignments', employee_id, result.*
FROM {employees} LEFT JOIN LATERAL (
    SELECT count(*), min(flight_number), max(flight_number)
    FROM crew_assignments(employee_id)) AS result
"""

_VIEW_SUMMARY_SQL = """
SELECT fleet.*, sales.*, buyers.*
FROM (
    SELECT
        (SELECT struct(
                    count(*) AS planes,
                    coalesce(sum(km_flown), 0) AS fleet_km,
                    coalesce(sum(number_open_srs), 0) AS open_requests)
         FROM (SELECT DISTINCT registration_number, km_flown, number_open_srs FROM fleet_status)
        ) AS fleet,
        (SELECT struct(
                    count(*) AS completed_flights,
                    coalesce(sum(tickets_sold), 0) AS tickets_sold,
                    CAST(coalesce(sum(revenue), 0) AS DECIMAL(29, 4)) AS revenue)
         FROM flight_revenue
        ) AS sales,
        (SELECT struct(
                    count(*) AS emails,
                    coalesce(sum(tickets_bought), 0) AS tickets_bought,
                    CAST(coalesce(sum(money_spent), 0) AS DECIMAL(29, 4)) AS money_spent)
         FROM customer_activity
        ) AS buyers
)
"""


def sql_scalar_functions(
    spark: SparkSession,
    source: Source,
    *,
    windows: Mapping[str, tuple[Moment | None, Moment | None]] = STANDARD_WINDOWS,
    now: Moment | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Register the scalar functions and return distance and repair costs per plane and window."""
    dataset = open_dataset(spark, source)
    register_scalar_functions(spark, dataset, now=now)

    def to_timestamp_col(value: Moment | None) -> Column:
        return F.lit(None).cast("timestamp_ntz") if value is None else moment(value)

    window_columns = (
        {
            "window_name": F.lit(name),
            "opens": to_timestamp_col(start),
            "closes": to_timestamp_col(end),
        }
        for name, (start, end) in windows.items()
    )
    call_args = (
        dataset.keys("planes")
        .toDF("plane")
        .select("plane", explode_events(*window_columns))
    )
    return spark.sql(_SCALAR_FUNCTION_CALLS_SQL, calls=call_args)


def sql_table_functions(spark: SparkSession, source: Source) -> DataFrame:
    """Register the table functions and call them for every customer, flight and employee.

    Returns the row count and the minimum and maximum ticket or flight number for each call.
    """
    dataset = open_dataset(spark, source)
    register_table_functions(spark, dataset)
    return spark.sql(
        _TABLE_FUNCTION_CALLS_SQL,
        customers=dataset.keys("customer_accounts"),
        flights=dataset.keys("flights"),
        employees=dataset.keys("employees"),
    )


def sql_views(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Register the three views and aggregate them into a single summary row.

    ``revenue`` covers completed flights and ``money_spent`` covers reserved tickets, so they differ.
    """
    register_views(spark, source, now=now)
    return spark.sql(_VIEW_SUMMARY_SQL)
