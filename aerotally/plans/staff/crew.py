"""Crew assignment, workload and compliance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.money import zero_fill_columns
from aerotally.functions.text import fold_text, normal_code
from aerotally.operators.combine import union_by_name
from aerotally.operators.fleet import rename_plane_key
from aerotally.operators.flights import ROUTE_KEYS, join_flights
from aerotally.operators.lines import get_stored_and_pending_rows
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.operators.skew import skewed_join
from aerotally.sources.dataset import Dataset
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.schema import FLIGHT_CREW_JOB, LICENSES

WORKLOAD_DAYS = 28


def crew_assignments(
    spark: SparkSession, source: Source, *, employee: int | None = None
) -> DataFrame:
    """Return past and future flights for all crew members or a single ``employee``."""
    assignments = _get_assignments_with_flights(open_dataset(spark, source))
    if employee is not None:
        assignments = assignments.where(F.col("employee_id") == employee)
    return assignments.select(
        "employee_id",
        "flight_number",
        *ROUTE_KEYS,
        "departure_dt_tm",
        "arrival_dt_tm",
        "pilot",
    )


def crew_job_at_departure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each crew member's job and home airport as of the flight's departure.

    Both are null for flights before the employee's first change. The as-of join unions flights and
    changes into one timeline per employee and forward-fills it, avoiding a many-to-many join.
    """
    dataset = open_dataset(spark, source)
    job_details = F.struct(
        "change_id", "home_airport", normal_code("job_code").alias("job_code")
    )
    changes = (
        dataset.scan("employee_changes")
        .groupBy("employee_id", F.col("changed_at").alias("at"))
        .agg(F.max(job_details).alias("post"))
    )
    departure_time = F.col("departure_dt_tm").alias("at")
    assignments = _get_assignments_with_flights(dataset).select(
        "employee_id", departure_time, "flight_number"
    )
    sizing_df = (
        dataset.scan("employee_changes")
        .select("employee_id")
        .union(_get_assigned_employees(dataset))
    )
    # Changes have a null flight number and sort first, so they apply to flights at the same timestamp.
    window = SkewSafeWindow.of(
        union_by_name([changes, assignments]),
        ["employee_id"],
        ["at", "flight_number"],
        sized_like=sizing_df,
    )
    return (
        window.last_known(in_force=F.col("post"))
        .rows()
        .where(F.col("flight_number").isNotNull())
        .select("employee_id", "flight_number", "in_force.*")
        .withColumn("is_flight_crew", F.col("job_code").eqNullSafe(FLIGHT_CREW_JOB))
    )


def crew_rolling_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each crew member's flight minutes per duty day, with a rolling 28-day total.

    A flight's full duration is attributed to its departure date. Negative durations count as 0.
    """
    daily_totals = (
        _get_assignments_with_flights(open_dataset(spark, source))
        .groupBy("employee_id", F.to_date("departure_dt_tm").alias("duty_date"))
        .agg(
            F.count("*").alias("flight_count"),
            F.sum(F.greatest("duration", F.lit(0))).alias("day_minutes"),
        )
    )
    # Pre-aggregating by day limits each window partition to one row per calendar day.
    rolling_window = (
        Window.partitionBy("employee_id")
        .orderBy(F.unix_date("duty_date"))
        .rangeBetween(1 - WORKLOAD_DAYS, 0)
    )
    return daily_totals.withColumn(
        "minutes_28_days", F.sum("day_minutes").over(rolling_window)
    )


def pilot_license_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return pilot assignments with no submitted license for the plane's model.

    Manufacturer and model matching ignores case and trailing spaces. ``licensed_models`` is the
    number of other models the pilot is licensed to fly.
    """
    dataset = open_dataset(spark, source)
    rating_cols = {
        "rated_make": fold_text("manufacturer"),
        "rated_model": fold_text("model"),
    }
    ratings = (
        get_stored_and_pending_rows(
            dataset, LICENSES, "pilot_id", "manufacturer", "model"
        )
        .withColumns(rating_cols)
        .select(F.col("pilot_id").alias("employee_id"), *rating_cols)
        .distinct()
    )
    license_counts = ratings.groupBy("employee_id").agg(
        F.count("*").alias("licensed_models")
    )
    planes = rename_plane_key(dataset.table("planes")).withColumns(rating_cols)
    pilot_assignments = (
        _get_assignments_with_flights(dataset).where("pilot").join(planes, "plane")
    )
    unlicensed = skewed_join(
        pilot_assignments, ratings, ["employee_id", *rating_cols], "left_anti"
    )
    return (
        skewed_join(unlicensed, license_counts, "employee_id", "left")
        .withColumns(zero_fill_columns("licensed_models"))
        .select(
            "employee_id", "flight_number", "manufacturer", "model", "licensed_models"
        )
    )


def flights_without_pilot(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights with no assigned pilot, along with their crew count."""
    dataset = open_dataset(spark, source)
    crew_counts = (
        dataset.table("flight_crew")
        .groupBy(F.col("flight").alias("flight_number"))
        .agg(F.count("*").alias("crew_count"), F.count_if("pilot").alias("pilots"))
    )
    return (
        dataset.table("flights", "flight_number", "departure_dt_tm")
        .join(crew_counts, "flight_number", "left")
        .withColumns(zero_fill_columns("crew_count", "pilots"))
        .where(F.col("pilots") == 0)
        .drop("pilots")
    )


def crew_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return assignments that overlap the crew member's next flight."""
    dataset = open_dataset(spark, source)
    departure = F.col("departure_dt_tm")
    arrival = F.col("arrival_dt_tm")
    assignments = _get_assignments_with_flights(dataset).select(
        "employee_id", "flight_number", departure, arrival
    )
    window = SkewSafeWindow.of(
        assignments.where(departure < arrival),
        ["employee_id"],
        ["departure_dt_tm", "flight_number"],
        sized_like=_get_assigned_employees(dataset),
    )
    return (
        window.following(next_flight=F.col("flight_number"), next_departure=departure)
        .rows()
        .where(F.col("next_departure") < arrival)
        .drop("departure_dt_tm")
    )


def _get_assigned_employees(dataset: Dataset) -> DataFrame:
    return dataset.scan("flight_crew").select(F.col("crew_id").alias("employee_id"))


def _get_assignments_with_flights(dataset: Dataset) -> DataFrame:
    """Return deduplicated crew assignments inner-joined to flights, with all flight columns."""
    crew = dataset.table("flight_crew").withColumnRenamed("crew_id", "employee_id")
    return join_flights(crew, dataset.with_computed("flights"))
