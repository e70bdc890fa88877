"""Distance flown per plane."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.money import coalesce_zero
from aerotally.functions.temporal import SNAPSHOT_TIME, Moment, moment, year_before
from aerotally.operators.combine import explode_events, union_by_name
from aerotally.operators.fleet import (
    fill_fleet_totals,
    sum_km_by_plane,
    filter_by_plane,
)
from aerotally.operators.flights import get_landed_flights, with_distance_km
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.operators.skew import skewed_join
from aerotally.sources.opening import Source, open_dataset


def km_flown(
    spark: SparkSession,
    source: Source,
    *,
    plane: str | None = None,
    start: Moment | None = None,
    end: Moment | None = None,
    now: Moment | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the kilometres flown by each plane in a time window, by default the past year.

    A flight counts if it arrived within the window, bounds inclusive. ``start`` defaults to one
    year before ``now``, and ``end`` is capped at ``now``. If ``plane`` is given, the result has
    exactly one row.
    """
    data = open_dataset(spark, source)
    landed_flights = filter_by_plane(get_landed_flights(data, start, end, now), plane)
    return fill_fleet_totals(
        sum_km_by_plane(landed_flights, data.table("airports")),
        data.table("planes"),
        plane,
    )


def trailing_years(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return each flight landed by ``now`` with ``year_start``, the start of its trailing year."""
    columns = ("flight_number", "plane", "origin", "destination", "arrival_dt_tm")
    flights = open_dataset(spark, source).table("flights", *columns)
    landed_flights = flights.where(F.col("arrival_dt_tm") <= moment(now))
    return landed_flights.withColumn("year_start", year_before(F.col("arrival_dt_tm")))


def km_flown_rolling(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return each plane's trailing-year flight count and kilometres as of each of its landings.

    The result is the difference between the plane's running totals at two points: before any
    landings at the flight's ``year_start``, and after all landings at its arrival time.
    """
    data = open_dataset(spark, source)
    landings = trailing_years(spark, data, now=now)
    arrival = F.col("arrival_dt_tm")
    sign = F.col("reading")
    events = with_distance_km(landings, data.table("airports")).select(
        "plane",
        "flight_number",
        explode_events(
            {"at": F.col("year_start"), "reading": F.lit(-1)},
            {"at": arrival, "reading": F.lit(0), "km": _to_decimal(F.col("km"))},
            {"at": arrival, "reading": F.lit(1)},
        ),
    )
    plane_window = SkewSafeWindow.of(
        events, ["plane"], ["at", "reading", "flight_number"], landings
    )
    return (
        plane_window.running_sum(
            total_flights=(sign == 0).cast("int"), total_km=F.col("km")
        )
        .rows()
        .groupBy("flight_number", "plane")
        .agg(
            F.sum(sign * F.col("total_flights")).alias("flights_in_year"),
            coalesce_zero(F.sum(_apply_sign(sign, F.col("total_km"))))
            .cast("double")
            .alias("km_in_year"),
        )
    )


def km_since_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return, for each service request, the distance its plane had flown since the last repair.

    The last repair is the latest resolution among the plane's other requests that precedes this
    request's creation date. Flights count from the repair date through the day before creation, or
    from the plane's first flight if there is no prior repair.
    """
    data = open_dataset(spark, source)
    requests = data.table("service_requests")
    daily_totals = _compute_daily_running_totals(
        with_distance_km(data.table("flights"), data.table("airports")), requests
    )
    is_own_repair_only = (F.col("latest.day") == F.col("resolution_dt")) & (
        F.col("latest.repairs") == 1
    )
    last_repair = F.when(is_own_repair_only, F.col("second_latest")).otherwise(
        F.col("latest")
    )
    totals_at_creation = daily_totals.withColumnRenamed("day", "creation_dt")
    return skewed_join(requests, totals_at_creation, ["plane", "creation_dt"]).select(
        "service_request_number",
        "plane",
        last_repair["day"].alias("last_repair_dt"),
        (F.col("flights_before") - coalesce_zero(last_repair["flights_before"])).alias(
            "flight_count"
        ),
        (F.col("km_before") - coalesce_zero(last_repair["km_before"]))
        .cast("double")
        .alias("km"),
    )


def _compute_daily_running_totals(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Return start-of-day running totals for each plane and request creation date.

    Each row also carries the totals as of the plane's two previous repair dates. Events are
    pre-aggregated by day, so a window partition holds at most one row per calendar day.
    """
    landings = flights.select(
        "plane",
        F.to_date("arrival_dt_tm").alias("day"),
        F.lit(True).alias("landing"),
        "km",
    )
    request_events = requests.select(
        "plane",
        explode_events(
            {"day": F.col("creation_dt"), "report": F.lit(True)},
            {"day": F.col("resolution_dt"), "repair": F.lit(True)},
        ),
    )
    daily_activity = (
        union_by_name([landings, request_events.where(F.col("day").isNotNull())])
        .groupBy("plane", "day")
        .agg(
            F.count("landing").alias("landings"),
            _to_decimal(F.sum("km")).alias("km"),
            F.count("report").alias("reports"),
            F.count("repair").alias("repairs"),
        )
    )
    prior_days_window = (
        Window.partitionBy("plane")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_value_at_last_repair(value: Column) -> Column:
        return F.last(F.when(F.col("repairs") > 0, value), ignorenulls=True).over(
            prior_days_window
        )

    running_totals = {
        "flights_before": coalesce_zero(F.sum("landings").over(prior_days_window)),
        "km_before": coalesce_zero(F.sum("km").over(prior_days_window)),
    }
    return (
        daily_activity.withColumns(running_totals)
        .withColumn(
            "latest",
            get_value_at_last_repair(F.struct("day", "repairs", *running_totals)),
        )
        .withColumn("second_latest", get_value_at_last_repair(F.col("latest")))
        .where(F.col("reports") > 0)
        .select("plane", "day", *running_totals, "latest", "second_latest")
    )


def _to_decimal(km: Column) -> Column:
    """Cast kilometres to decimal to avoid precision loss when subtracting large running totals."""
    return km.cast("decimal(26,12)")


def _apply_sign(sign: Column, amount: Column) -> Column:
    return F.when(sign > 0, amount).when(sign < 0, -amount)
