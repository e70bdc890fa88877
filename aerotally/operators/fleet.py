"""Per-plane metrics shared by the fleet and maintenance reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.money import money_sum, coalesce_zero
from aerotally.functions.temporal import Moment, start_of_day, reporting_window
from aerotally.functions.text import normal_code
from aerotally.operators.children import prefilter_child_rows
from aerotally.operators.flights import get_upcoming_flights, with_distance_km
from aerotally.sources.dataset import Dataset


def rename_plane_key(planes: DataFrame) -> DataFrame:
    """Rename ``registration_number`` to ``plane``, the join key used by other tables."""
    return planes.withColumnRenamed("registration_number", "plane")


def filter_by_plane(df: DataFrame, plane: str | None) -> DataFrame:
    """Filter to ``plane``, ignoring its case and trailing spaces. Keep all rows if it is None."""
    return (
        df if plane is None else df.where(F.col("plane") == normal_code(F.lit(plane)))
    )


def sum_km_by_plane(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return ``km_flown`` per ``plane``. Flights with an unknown airport add no distance."""
    return (
        with_distance_km(flights, airports)
        .groupBy("plane")
        .agg(F.sum("km").alias("km_flown"))
    )


def get_upcoming_legs(
    data: Dataset, now: Moment | None, *extra_columns: str
) -> DataFrame:
    """Return the ``plane``, route, ``departs`` and ``arrives`` of flights yet to arrive."""
    return get_upcoming_flights(data, now).select(
        *extra_columns,
        "plane",
        "origin",
        "destination",
        F.col("departure_dt_tm").alias("departs"),
        F.col("arrival_dt_tm").alias("arrives"),
    )


def next_flights(data: Dataset, now: Moment | None, *extra_columns: str) -> DataFrame:
    """Return each plane's earliest-departing flight among those yet to arrive, including ties."""
    upcoming = get_upcoming_legs(data, now, *extra_columns)
    # Spark also applies the rank limit before the shuffle, so a busy plane shuffles few rows.
    rank = F.rank().over(Window.partitionBy("plane").orderBy("departs"))
    return upcoming.withColumn("rank", rank).where(F.col("rank") == 1).drop("rank")


def filter_unresolved(requests: DataFrame) -> DataFrame:
    """Return the requests with no resolution date. A future date counts as resolved."""
    return requests.where(F.col("resolution_dt").isNull())


def summarize_open_requests_by_plane(requests: DataFrame) -> DataFrame:
    """Return ``number_open_srs`` and ``max_priority`` per ``plane`` with unresolved requests."""
    aggregations = [
        F.count("*").alias("number_open_srs"),
        F.max("priority").alias("max_priority"),
    ]
    return filter_unresolved(requests).groupBy("plane").agg(*aggregations)


def is_resolved_in_window(
    start: Moment | None, end: Moment | None, now: Moment | None
) -> Column:
    """Check that the resolution date, at midnight, is in the window, which may extend past now."""
    window_start, window_end = reporting_window(start, end, now)
    # The date-only predicate is redundant, but it can be pushed down to Parquet for data skipping.
    in_date_range = F.col("resolution_dt").between(
        F.to_date(window_start), F.to_date(window_end)
    )
    return in_date_range & start_of_day("resolution_dt").between(
        window_start, window_end
    )


def sum_spend_by_request(orders: DataFrame, *extra_group_keys: str) -> DataFrame:
    """Return ``order_count`` and ``spend`` per ``service_request_number`` that has orders."""
    request_key = F.col("service_request").alias("service_request_number")
    aggregations = [
        F.count("*").alias("order_count"),
        money_sum("total_price").alias("spend"),
    ]
    return orders.groupBy(request_key, *extra_group_keys).agg(*aggregations)


def with_spend(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_count`` and ``spend`` to each request, dropping requests without orders."""
    return requests.join(sum_spend_by_request(orders), "service_request_number")


def sum_repair_costs_by_plane(requests: DataFrame, data: Dataset) -> DataFrame:
    """Return ``repair_costs`` per ``plane``, summed over the part orders for ``requests``."""
    orders = prefilter_child_rows(
        data, "part_orders", "service_request", requests, "total_price"
    )
    spend = with_spend(requests, orders)
    return spend.groupBy("plane").agg(money_sum("spend").alias("repair_costs"))


def fill_fleet_totals(
    totals: DataFrame, planes: DataFrame, plane: str | None = None
) -> DataFrame:
    """Return a total for every plane in the fleet, filling missing totals with 0.

    If ``plane`` is given, always return exactly one row, with 0 if it is not in the fleet.
    """
    (total_field,) = (field for field in totals.schema if field.name != "plane")
    fleet = rename_plane_key(planes).select("plane").join(totals, "plane", "left")
    if plane is None:
        return fleet.withColumn(total_field.name, coalesce_zero(total_field.name))
    requested_plane = normal_code(F.lit(plane)).alias("plane")
    return filter_by_plane(fleet, plane).agg(
        requested_plane, coalesce_zero(F.max(total_field.name)).alias(total_field.name)
    )
