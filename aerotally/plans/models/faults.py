"""Models that forecast fault counts and predict service request priority."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import coalesce_zero, zero_fill_columns
from aerotally.operators.fleet import rename_plane_key
from aerotally.operators.flights import completed_flights
from aerotally.plans.models.periods import FORECAST_END_DATE, TRAINING_CUTOFF
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_NUM_HASH_FEATURES = 2**16
_SMOOTHING = 0.05


def request_priority_model(
    spark: SparkSession, source: Source, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the priority of each request created on or after ``cutoff`` from its description.

    The model is a naive Bayes classifier over the distinct tokens of the full description, trained
    on the requests created before the cutoff.
    """
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("description"), F.lit(_TOKEN_PATTERN), 0)
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="words", outputCol="features"
    )
    requests = open_dataset(spark, source).table("service_requests")
    requests = hashing_tf.transform(requests.withColumn("words", tokens))
    is_training = F.col("creation_dt") < cutoff
    train_df = requests.where(is_training)
    test_df = requests.where(~is_training)

    # Priority is a smallint, so its distinct values are few enough to collect to the driver.
    (classes,) = train_df.agg(F.sort_array(F.collect_set("priority"))).head()
    priorities = F.lit(classes).cast("array<smallint>")
    class_index = F.lit(0)
    if len(classes) > 1:
        labelled_df = train_df.withColumn(
            "label", F.array_position(priorities, F.col("priority")) - 1
        )
        model = NaiveBayes(smoothing=_SMOOTHING).fit(labelled_df)
        test_df = model.transform(test_df)
        class_index = F.col("prediction").cast("int")
    predicted_priority = F.get(priorities, class_index).alias("predicted_priority")
    return test_df.select("service_request_number", "priority", predicted_priority)


def plane_fault_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = TRAINING_CUTOFF,
    through: date = FORECAST_END_DATE,
) -> DataFrame:
    """Return forecast and actual request counts per plane from ``cutoff`` to ``through`` inclusive.

    The forecast blends the plane's own rate over all history before the cutoff with the rate from
    a fleet-wide regression on flight count (Buhlmann credibility). The more the variance between
    planes exceeds random noise, the more weight each plane's own history gets.
    """
    data = open_dataset(spark, source)
    creation_date = F.col("creation_dt")
    is_past = F.col("creation_dt") < cutoff
    requests = data.table("service_requests")
    flight_counts = (
        completed_flights(data, cutoff)
        .groupBy("plane")
        .agg(F.count("*").alias("past_flights"))
    )
    request_counts = requests.groupBy("plane").agg(
        F.count_if(is_past).alias("past_requests"),
        F.count_if(creation_date.between(cutoff, through)).alias("actual_requests"),
    )
    fleet = materialize(
        rename_plane_key(data.table("planes", "registration_number"))
        .join(flight_counts, "plane", "left")
        .join(request_counts, "plane", "left")
        .withColumns(
            zero_fill_columns("past_flights", "past_requests", "actual_requests")
        )
    )
    faults = F.col("past_requests")
    flights = F.col("past_flights")
    fit = fleet.agg(
        coalesce_zero(F.avg(faults)).alias("faults"),
        coalesce_zero(F.avg(flights)).alias("flights"),
        coalesce_zero(F.regr_slope(faults, flights)).alias("slope"),
        coalesce_zero(
            F.var_pop(faults) * (1 - coalesce_zero(F.regr_r2(faults, flights)))
        ).alias("scatter"),
    ).head()
    # Estimate the history length as twice the median request age, which is robust to outlier dates.
    (median_age,) = (
        requests.where(is_past)
        .agg(F.median(F.datediff(F.lit(cutoff), creation_date)))
        .head()
    )

    # Poisson noise has variance equal to the mean; any excess is real variation between planes.
    credibility = 1 - fit.faults / fit.scatter if fit.scatter > fit.faults else 0.0
    expected_faults = F.greatest(
        fit.faults + fit.slope * (flights - fit.flights), F.lit(0.0)
    )
    blended_faults = credibility * faults + (1 - credibility) * expected_faults
    horizon_scale = ((through - cutoff).days + 1) / (2 * (median_age or 1))
    return fleet.withColumn("predicted_requests", blended_faults * horizon_scale)
