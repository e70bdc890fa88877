"""Repair cost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.money import money_sum, zero_fill_columns
from aerotally.functions.temporal import SNAPSHOT_TIME, Moment
from aerotally.operators.fleet import (
    rename_plane_key,
    fill_fleet_totals,
    is_resolved_in_window,
    filter_by_plane,
    sum_repair_costs_by_plane,
    sum_spend_by_request,
    with_spend,
)
from aerotally.operators.lines import get_stored_and_pending_rows
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.schema import MAINTENANCE_TASKS


def repair_costs(
    spark: SparkSession,
    source: Source,
    *,
    plane: str | None = None,
    start: Moment | None = None,
    end: Moment | None = None,
    now: Moment | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Return each plane's spend on spares for repairs in a time window, by default the past year.

    A request is included if its resolution date, taken as midnight, is within the window (bounds
    inclusive). ``start`` defaults to a year before now and ``end`` to now; a future ``end`` is not
    clamped. If ``plane`` is given, exactly one row is returned.
    """
    data = open_dataset(spark, source)
    requests = filter_by_plane(data.table("service_requests"), plane)
    costs = sum_repair_costs_by_plane(
        requests.where(is_resolved_in_window(start, end, now)), data
    )
    return fill_fleet_totals(costs, data.table("planes"), plane)


def fleet_repair_costs(
    spark: SparkSession,
    source: Source,
    *,
    start: Moment | None = None,
    end: Moment | None = None,
    now: Moment | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the fleet's total ``repair_costs`` as a single row, with 0 if there were none."""
    costs = repair_costs(spark, source, start=start, end=end, now=now)
    return costs.agg(money_sum("repair_costs").alias("repair_costs"))


def request_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests that have part orders, with their order count and total spend."""
    data = open_dataset(spark, source)
    return with_spend(
        data.table(
            "service_requests", "service_request_number", "plane", "resolution_dt"
        ),
        data.table("part_orders", "service_request", "total_price"),
    )


def service_request_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return every service request with its days to resolve, parts cost and reported labour.

    Labour covers every submitted task whose worker, request and minutes can be parsed.
    """
    data = open_dataset(spark, source)
    request_key = "service_request_number"
    tasks = get_stored_and_pending_rows(
        data,
        MAINTENANCE_TASKS,
        "service_request",
        "maintenance_worker",
        "tm_spent_in_minutes",
    )
    labour = tasks.groupBy(F.col("service_request").alias(request_key)).agg(
        F.count("*").alias("task_count"),
        F.sum("tm_spent_in_minutes").alias("labour_minutes"),
        F.count_distinct("maintenance_worker").alias("worker_count"),
    )
    parts_spend = sum_spend_by_request(
        data.table("part_orders", "service_request", "total_price")
    )
    days_to_resolve = F.datediff("resolution_dt", "creation_dt").alias(
        "days_to_resolve"
    )
    metric_columns = (
        "order_count",
        "parts_cost",
        "task_count",
        "labour_minutes",
        "worker_count",
    )
    return (
        data.table("service_requests")
        .select(request_key, "plane", days_to_resolve)
        .join(parts_spend.withColumnRenamed("spend", "parts_cost"), request_key, "left")
        .join(labour, request_key, "left")
        .withColumns(zero_fill_columns(*metric_columns))
    )


def top_vendors_by_model(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return the ``top`` vendors by repair spend for each plane model and year, including ties.

    Orders are dated by their request's resolution date, so orders of open requests are excluded.
    """
    data = open_dataset(spark, source)
    model_year_keys = ["manufacturer", "model", "resolution_year"]
    repairs = (
        data.table("service_requests")
        .where(F.col("resolution_dt").isNotNull())
        .withColumn("resolution_year", F.year("resolution_dt"))
        .join(rename_plane_key(data.table("planes")), "plane")
    )
    orders = data.table("part_orders", "service_request", "vendor_id", "total_price")
    # Spark also applies the rank limit before the shuffle, so no task sorts all vendors of a model.
    rank = F.rank().over(Window.partitionBy(*model_year_keys).orderBy(F.desc("spend")))
    return (
        sum_spend_by_request(orders, "vendor_id")
        .join(repairs, "service_request_number")
        .groupBy(*model_year_keys, "vendor_id")
        .agg(
            F.sum("order_count").alias("order_count"), money_sum("spend").alias("spend")
        )
        .withColumn("spend_rank", rank)
        .where(F.col("spend_rank") <= top)
    )
