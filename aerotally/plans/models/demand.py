"""Passenger demand forecasts by airport."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import coalesce_zero
from aerotally.functions.temporal import months_crossed
from aerotally.operators.flights import join_flights
from aerotally.plans.models.periods import FIRST_FORECAST_MONTH
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize

_HALF_LIFE_MONTHS = 48
# Weight of an airport's overall share, which covers every month, when blended with its trimmed mean.
_OVERALL_SHARE_WEIGHT = 0.1


def airport_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = FIRST_FORECAST_MONTH,
    months: int = 3,
) -> DataFrame:
    """Return forecast and actual departing passengers per airport for the next ``months`` months.

    Monthly counts for a single airport are too noisy to estimate seasonality, so the forecast is
    the network's seasonal level multiplied by the airport's typical share of the network. Both are
    estimated from all months before ``first_month``, with more weight on recent months. The model
    targets an airport's typical month, so the forecasts sum to less than the network's expected
    total.
    """
    data = open_dataset(spark, source)
    start = F.lit(first_month.replace(day=1))
    airports = data.table("airports", "iata_code")
    ticket_counts = data.table("tickets", "flight").groupBy("flight").count()
    month_offset = months_crossed(start, "departure_dt_tm").alias("month")
    demand = materialize(
        join_flights(ticket_counts, data.table("flights"))
        .groupBy(F.col("origin").alias("iata_code"), month_offset)
        .agg(F.sum("count").alias("tickets"))
        .join(airports, "iata_code")
    )
    history = demand.where(F.col("month") < 0)
    network_totals = history.groupBy("month").agg(
        F.sum("tickets").alias("network_tickets")
    )
    horizon = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    return (
        airports.join(
            _estimate_airport_shares(history, network_totals), "iata_code", "left"
        )
        .withColumn("month", horizon)
        .join(
            _estimate_seasonal_levels(network_totals.withColumn("target", horizon)),
            "month",
            "left",
        )
        .join(demand, ["iata_code", "month"], "left")
        .select(
            "iata_code",
            F.add_months(start, "month").alias("forecast_month"),
            coalesce_zero("tickets").alias("actual_tickets"),
            coalesce_zero(F.col("share") * F.col("level")).alias("forecast_tickets"),
        )
    )


def _estimate_airport_shares(
    history: DataFrame, network_totals: DataFrame
) -> DataFrame:
    """Estimate each airport's ``share``, mainly from the interquartile mean of its monthly shares.

    Trimming removes outliers such as one-off charters. The result is blended with the airport's
    recency-weighted share of all tickets, so that an airport with no traffic in most months still
    differs from one that was never served.
    """
    num_months = network_totals.agg(F.count("*").cast("int")).scalar()
    weighted_total = network_totals.agg(
        F.sum(_recency_weight() * F.col("network_tickets"))
    ).scalar()
    shares = (
        history.join(network_totals, "month")
        .groupBy("iata_code")
        .agg(
            F.collect_list(F.col("tickets") / F.col("network_tickets")).alias("shares"),
            F.sum(_recency_weight() * F.col("tickets")).alias("tickets"),
        )
        .withColumn("count", num_months)
    )
    zero_padding = F.array_repeat(F.lit(0.0), F.col("count") - F.size("shares"))
    trim_count = F.floor(F.col("count") / 4).cast("int")
    retained_count = F.col("count") - 2 * trim_count
    trimmed_shares = F.slice(
        F.concat(zero_padding, F.sort_array("shares")), trim_count + 1, retained_count
    )
    trimmed_sum = F.aggregate(
        trimmed_shares, F.lit(0.0), lambda acc, share: acc + share
    )
    trimmed_mean = trimmed_sum / retained_count
    overall_share = F.col("tickets") / weighted_total
    return shares.select(
        "iata_code",
        (trimmed_mean + _OVERALL_SHARE_WEIGHT * (overall_share - trimmed_mean)).alias(
            "share"
        ),
    )


def _recency_weight() -> Column:
    return F.pow(2.0, F.col("month") / _HALF_LIFE_MONTHS)


def _estimate_seasonal_levels(network_totals: DataFrame) -> DataFrame:
    """Estimate the network ``level`` per target month from the same and adjacent calendar months."""
    month_diff = F.pmod(F.col("target") - F.col("month"), F.lit(12))
    weight = _recency_weight() * F.greatest(
        2 - F.least(month_diff, 12 - month_diff), F.lit(0)
    )
    seasonal_mean = F.try_divide(
        F.sum(weight * F.col("network_tickets")), F.sum(weight)
    )
    level = F.coalesce(seasonal_mean, F.avg("network_tickets"))
    return network_totals.groupBy(F.col("target").alias("month")).agg(
        level.alias("level")
    )
