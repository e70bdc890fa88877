"""Duration and fare models, trained on completed flights to check those not yet completed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import coalesce_zero
from aerotally.functions.temporal import (
    MINUTES_PER_DAY,
    SNAPSHOT_TIME,
    Moment,
    completed_years,
)
from aerotally.operators.children import prefilter_child_rows
from aerotally.operators.fleet import rename_plane_key
from aerotally.operators.flights import (
    ROUTE_KEYS,
    filter_known_routes,
    completed_flights,
    is_completed,
    join_flights,
    with_distance_km,
)
from aerotally.operators.skew import skewed_join
from aerotally.sources.dataset import Dataset
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize

# A regression on fewer flights, or on distances with a lower standard deviation, is mostly noise.
_MIN_FLIGHTS_PER_MODEL = 8
_MIN_SPREAD_KM = 25

_ADULT_FARE_AGE = 12
# Shrinkage prior: a route's price effect gets 50% weight at this many observed tickets.
_ROUTE_PRIOR_TICKETS = 10
_RIDGE_PENALTY = 1e-4


def flight_duration_model(
    spark: SparkSession, source: Source, *, now: Moment = SNAPSHOT_TIME
) -> DataFrame:
    """Return the scheduled and predicted duration in minutes of each flight not yet completed.

    Duration is linearly regressed on distance per plane model, using completed flights of up to a
    day. Unknown planes and rarely flown models fall back to the fleet-wide regression.
    """
    dataset = open_dataset(spark, source)
    model_keys = ["manufacturer", "model"]
    flights = _get_flights_with_distance(dataset, now).join(
        rename_plane_key(dataset.table("planes")), "plane", "left"
    )
    training_df = flights.where(
        is_completed(now) & F.col("duration").between(1, MINUTES_PER_DAY)
    )
    slope = coalesce_zero(
        F.when(F.stddev_pop("km") >= _MIN_SPREAD_KM, F.regr_slope("duration", "km"))
    )
    coefficients = F.struct(
        slope.alias("per_km"), (F.avg("duration") - slope * F.avg("km")).alias("fixed")
    )
    is_reliable = (F.count("*") >= _MIN_FLIGHTS_PER_MODEL) & (slope > 0)
    regressions = materialize(
        training_df.groupingSets([model_keys, []], *model_keys).agg(
            (F.grouping_id() > 0).alias("is_fleet"),
            is_reliable.alias("is_sound"),
            coefficients.alias("line"),
        )
    )
    per_model_regressions = regressions.where(~F.col("is_fleet") & F.col("is_sound"))
    selected_coefficients = F.coalesce(
        "line", regressions.where("is_fleet").select("line").scalar()
    )
    predicted = selected_coefficients["fixed"] + selected_coefficients[
        "per_km"
    ] * F.col("km")
    return (
        flights.where(~is_completed(now))
        .join(per_model_regressions, model_keys, "left")
        .select("flight_number", "duration", predicted.alias("predicted_minutes"))
    )


def fare_model(
    spark: SparkSession, source: Source, *, now: Moment = SNAPSHOT_TIME
) -> DataFrame:
    """Return the actual and predicted price of each paid ticket on a flight not yet completed.

    Log price is regressed on distance, month, weekday, child fare and reservation status; the log
    transform limits the influence of outliers. A per-route effect is then added, shrunk toward
    zero for routes with few tickets.
    """
    dataset = open_dataset(spark, source)
    categorical_features = {
        "month": F.month("departure_dt_tm"),
        "weekday": F.weekday("departure_dt_tm"),
        "is_child": completed_years("birth_dt", "departure_dt_tm").between(
            0, _ADULT_FARE_AGE - 1
        ),
        "is_reserved": F.col("reservation").isNotNull(),
    }

    flights_with_distance = _get_flights_with_distance(dataset, now)

    def get_fares(flight_filter: Column) -> DataFrame:
        flights = dataset.table("flights").where(flight_filter)
        tickets = prefilter_child_rows(
            dataset, "tickets", "flight", flights, "price", "birth_dt", "reservation"
        )
        return join_flights(
            tickets.where("price > 0"), flights_with_distance.where(flight_filter)
        ).withColumns(categorical_features)

    # Weighted least squares on the group means is equivalent to least squares on the raw tickets.
    fare_groups = materialize(
        get_fares(is_completed(now))
        .groupBy(*ROUTE_KEYS, "km", *categorical_features)
        .agg(F.count("*").alias("tickets"), F.avg(F.log("price")).alias("log_price"))
    )
    base_log_price = _fit_linear_regression(
        fare_groups, _build_fare_features(), "log_price", weight="tickets"
    )
    residual_sum = F.sum((F.col("log_price") - base_log_price) * F.col("tickets"))
    route_effects = fare_groups.groupBy(*ROUTE_KEYS).agg(
        (residual_sum / (F.sum("tickets") + _ROUTE_PRIOR_TICKETS)).alias("route_level")
    )
    predicted = F.exp(base_log_price + coalesce_zero("route_level"))
    return skewed_join(
        get_fares(~is_completed(now)), route_effects, ROUTE_KEYS, "left"
    ).select("ticket_number", "price", predicted.alias("predicted_price"))


def _get_flights_with_distance(dataset: Dataset, now: Moment) -> DataFrame:
    """Return flights between known airports, imputing the mean ``km`` for invalid coordinates."""
    airports = dataset.table("airports")
    (mean_km,) = (
        with_distance_km(completed_flights(dataset, now), airports)
        .agg(F.round(F.avg("km"), 3))
        .head()
    )
    flights = filter_known_routes(dataset.with_computed("flights"), airports)
    return with_distance_km(flights, airports).fillna({"km": mean_km or 0.0})


def _build_fare_features() -> list[Column]:
    log_km = F.log1p("km")
    month_dummies = [F.col("month") == month for month in range(2, 13)]
    weekday_dummies = [F.col("weekday") == weekday for weekday in range(1, 7)]
    return [
        log_km,
        log_km * log_km,
        F.col("is_child"),
        F.col("is_reserved"),
        *month_dummies,
        *weekday_dummies,
    ]


def _fit_linear_regression(
    df: DataFrame, features: Sequence[Column], label: str, weight: str
) -> Column:
    """Return a weighted least-squares prediction clipped to the label range; null if ``df`` is empty."""
    min_label, max_label = df.agg(F.min(label), F.max(label)).head()
    if min_label is None or max_label - min_label < 1e-9:
        return F.lit(min_label).cast("double")
    features = [feature.cast("double") for feature in features]
    training_df = df.select(
        array_to_vector(F.array(*features)).alias("features"), label, weight
    )
    model = LinearRegression(
        labelCol=label, weightCol=weight, regParam=_RIDGE_PENALTY
    ).fit(training_df)
    dot_product = sum(
        feature * float(coef)
        for feature, coef in zip(features, model.coefficients, strict=True)
    )
    return F.least(
        F.greatest(dot_product + model.intercept, F.lit(min_label)), F.lit(max_label)
    )
