"""Reports on open service requests, backlog history and worker qualifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.temporal import (
    SNAPSHOT_TIME,
    Moment,
    clamp_to_now,
    start_of_day,
    moment,
)
from aerotally.operators.combine import explode_events, union_by_name
from aerotally.operators.fleet import (
    summarize_open_requests_by_plane,
    filter_unresolved,
)
from aerotally.operators.lines import get_stored_and_pending_rows
from aerotally.operators.skew import skewed_join
from aerotally.operators.roster import ROSTER_TABLE, build_missing_roster_rows
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.schema import MAINTENANCE_TASKS


def unresolved_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return all service requests without a resolution date."""
    return filter_unresolved(open_dataset(spark, source).table("service_requests"))


def open_service_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and maximum priority of unresolved requests for each plane that has any."""
    return summarize_open_requests_by_plane(
        open_dataset(spark, source).table("service_requests")
    )


def request_waiting_days(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return the days from each request's creation to its resolution, or to now if still open.

    A request whose resolution date precedes its creation date gets 0 days.
    """
    wait_end = clamp_to_now(start_of_day("resolution_dt"), moment(now))
    return (
        open_dataset(spark, source)
        .table("service_requests")
        .select(
            "service_request_number",
            wait_end.alias("waited_until"),
            F.greatest(F.datediff(F.to_date(wait_end), "creation_dt"), F.lit(0)).alias(
                "days_waited"
            ),
        )
    )


def flights_with_open_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return past and future flights whose plane has an open request on the departure date.

    A request is open from its creation date (inclusive) to its resolution date (exclusive). Each
    flight includes the open request count, maximum priority and earliest creation date.
    """
    data = open_dataset(spark, source)
    flights = data.table("flights").withColumn("day", F.to_date("departure_dt_tm"))
    daily_summary = _summarize_open_requests_by_day(
        flights.select("plane", "day").distinct(), data.table("service_requests")
    )
    return skewed_join(flights, daily_summary, ["plane", "day"]).select(
        "flight_number", "plane", "open_requests", "max_priority", "oldest_creation_dt"
    )


def service_backlog_daily(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return daily counts of opened, closed and outstanding requests per priority.

    Covers every day from the earliest creation date through today. A request whose resolution date
    precedes its creation date is treated as closed on its creation date.
    """
    today = F.to_date(moment(now))
    creation_date = F.col("creation_dt")
    requests = (
        open_dataset(spark, source)
        .table("service_requests")
        .where(creation_date <= today)
    )
    close_date = F.when(
        F.col("resolution_dt").isNotNull(), F.greatest(creation_date, "resolution_dt")
    )
    events = requests.select(
        "priority",
        explode_events(
            {"backlog_date": creation_date, "opens": F.lit(True)},
            {"backlog_date": close_date, "closes": F.lit(True)},
        ),
    )
    date_spine = (
        requests.select("priority")
        .distinct()
        .withColumn("first_day", requests.agg(F.min(creation_date)).scalar())
        .select(
            "priority", F.explode(F.sequence("first_day", today)).alias("backlog_date")
        )
    )
    cumulative_window = Window.partitionBy("priority").orderBy("backlog_date")
    return (
        union_by_name([events.where(F.col("backlog_date") <= today), date_spine])
        .groupBy("backlog_date", "priority")
        .agg(F.count("opens").alias("opened"), F.count("closes").alias("closed"))
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
        )
    )


def underqualified_work(spark: SparkSession, source: Source) -> DataFrame:
    """Return the workers who reported tasks on a request above their own maintenance level.

    Maintenance employees who are not yet on the roster default to level 1.
    """
    data = open_dataset(spark, source)
    request_key = "service_request_number"
    worker_key = "employee_id"
    tasks = get_stored_and_pending_rows(
        data, MAINTENANCE_TASKS, "service_request", "maintenance_worker"
    )
    required_levels = data.table("service_requests", request_key, "maintenance_level")
    roster = data.table(ROSTER_TABLE)
    worker_levels = roster.unionByName(
        build_missing_roster_rows(data.table("employees"), roster)
    )
    return (
        tasks.toDF(request_key, worker_key)
        .groupBy(request_key, worker_key)
        .agg(F.count("*").alias("task_count"))
        .join(required_levels.toDF(request_key, "required_level"), request_key)
        .join(worker_levels.toDF(worker_key, "worker_level"), worker_key)
        .where(F.col("worker_level") < F.col("required_level"))
        .select(request_key, worker_key, "required_level", "worker_level", "task_count")
    )


def _summarize_open_requests_by_day(
    plane_days: DataFrame, requests: DataFrame
) -> DataFrame:
    """Aggregate the open requests for each given ``plane`` and ``day`` that has any.

    To avoid a range join between days and requests, this builds one row of net changes per plane,
    priority and day, and takes a running total in descending date order. The open count on a day is
    the number of requests that close later minus the number that are created later.
    """
    creation_date = F.col("creation_dt")
    resolution_date = F.col("resolution_dt")
    ever_open = requests.where(
        resolution_date.isNull() | (resolution_date > creation_date)
    )
    events = ever_open.select(
        "plane",
        "priority",
        explode_events(
            {"day": resolution_date, "change": F.lit(1), "created": creation_date},
            {"day": creation_date, "change": F.lit(-1)},
        ),
    )
    lookup_days = plane_days.join(
        ever_open.select("plane", "priority").distinct(), "plane"
    )
    daily_deltas = (
        union_by_name([events, lookup_days.withColumn("asked", F.lit(True))])
        .groupBy("plane", "priority", "day")
        .agg(
            F.sum("change").alias("change"),
            F.min("created").alias("created"),
            F.bool_or("asked").alias("asked"),
        )
    )
    later_days_window = (
        Window.partitionBy("plane", "priority")
        .orderBy(F.desc_nulls_first("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # If any request that closes later is open, the earliest-created one is too, so min() is safe.
    return (
        daily_deltas.withColumn("open", F.sum("change").over(later_days_window))
        .withColumn("oldest", F.min("created").over(later_days_window))
        .where(F.col("asked") & (F.col("open") > 0))
        .groupBy("plane", "day")
        .agg(
            F.sum("open").alias("open_requests"),
            F.max("priority").alias("max_priority"),
            F.min("oldest").alias("oldest_creation_dt"),
        )
    )
