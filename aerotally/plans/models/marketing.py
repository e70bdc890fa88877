"""Customer segmentation and destination recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import money_sum
from aerotally.functions.temporal import moment
from aerotally.operators.combine import run_concurrently
from aerotally.operators.flights import ROUTE_KEYS, join_flights
from aerotally.operators.sales import aggregate_sales, with_customer_id
from aerotally.operators.skew import skewed_join
from aerotally.plans.models.periods import TRAINING_CUTOFF
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize

_FEATURE_COLUMNS = ("tickets_bought", "reservations_used", "money_spent")
_BINS_PER_STDDEV = 10
_KMEANS_RESTARTS = 3


def customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster purchasing customers by tickets, reservations and spending; segment 0 buys least.

    Runs k-means on the three features after log-transforming and standardizing them. The model is
    fitted on fine weighted bins, so the cost per iteration is independent of the customer count.
    """
    dataset = open_dataset(spark, source)
    reservation_sales = aggregate_sales(
        dataset.table("tickets", "reservation", "price"), "reservation"
    )
    customers = materialize(
        with_customer_id(reservation_sales, dataset.table("reservations"))
        .groupBy("customer_id")
        .agg(F.sum("tickets_sold"), F.count("*"), money_sum("revenue"))
        .toDF("customer_id", *_FEATURE_COLUMNS)
    )
    features = _standardize_features(
        customers, [F.log1p(F.greatest(c, F.lit(0))) for c in _FEATURE_COLUMNS]
    )
    squared_distances = F.array(
        *(
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(features, centroid, strict=True)
            )
            for centroid in sorted(
                _fit_centroids(customers, features, segments), key=sum
            )
        )
    )
    nearest_centroid = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return customers.withColumn("segment", nearest_centroid.cast("int"))


def destination_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = TRAINING_CUTOFF,
    picks: int = 5,
) -> DataFrame:
    """Recommend the top ``picks`` destinations each customer had not visited before ``cutoff``.

    A customer's home airport is their most frequent origin. Destinations are ranked by the number
    of visitors with the same home airport, then by total visitors. There is no pairwise customer
    comparison, and array sizes are bounded by the number of airports.
    """
    dataset = open_dataset(spark, source)
    airports = dataset.table("airports", "iata_code").toDF("destination")
    flights = dataset.table("flights").where(F.col("departure_dt_tm") < moment(cutoff))
    tickets = (
        dataset.scan("tickets").select("flight", "reservation").dropna().distinct()
    )
    legs = join_flights(tickets, flights.join(airports, "destination", "left_semi"))
    # Count each route once per reservation so that group bookings do not look like repeat travel.
    trips = materialize(
        with_customer_id(
            legs.select("reservation", *ROUTE_KEYS).distinct(),
            dataset.table("reservations"),
        )
        .groupBy("customer_id", *ROUTE_KEYS)
        .count()
    )
    home_airports = (
        trips.groupBy("customer_id", "origin")
        .agg(F.sum("count").alias("count"))
        .groupBy("customer_id")
        .agg(F.min_by("origin", F.struct(-F.col("count"), "origin")).alias("home"))
    )
    visited = trips.groupBy("customer_id").agg(
        F.collect_set("destination").alias("visited")
    )
    customers = materialize(home_airports.join(visited, "customer_id"))

    visits = customers.select("home", F.explode("visited").alias("destination"))
    ranking = F.sort_array(F.collect_list(F.struct(-F.col("count"), "destination")))[
        "destination"
    ]
    visitors_by_home = visits.groupBy("home", "destination").count()
    rankings_by_home = visitors_by_home.groupBy("home").agg(ranking.alias("nearby"))
    global_ranking = visits.groupBy("destination").count().agg(ranking).scalar()
    # This many entries per ranking suffice to exclude visited destinations and still fill the picks.
    candidate_limit = F.size("visited") + picks
    candidates = F.concat(
        F.slice("nearby", 1, candidate_limit),
        F.slice(global_ranking, 1, candidate_limit),
    )
    return (
        skewed_join(customers, rankings_by_home, "home")
        .withColumn("chosen", F.slice(F.array_except(candidates, "visited"), 1, picks))
        .select("customer_id", F.posexplode("chosen").alias("pick_no", "destination"))
        .withColumn("pick_no", F.col("pick_no") + 1)
    )


def _standardize_features(df: DataFrame, values: list[Column]) -> list[Column]:
    """Scale ``values`` to zero mean and unit variance over ``df``; constant features become 0."""
    stats = df.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in values)
    ).head()
    return [
        (value - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for value, (mean, stddev) in zip(values, stats, strict=True)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], num_clusters: int
) -> list[list[float]]:
    """Return up to ``num_clusters`` k-means centroids from the lowest-cost restart."""
    bin_key = F.array(*(F.floor(feature * _BINS_PER_STDDEV) for feature in features))
    bins = df.groupBy(bin_key.alias("cell")).agg(
        F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("weight")
    )
    training_df = materialize(bins.orderBy("cell")).withColumn(
        "features", array_to_vector(F.col("mean"))
    )
    if min(training_df.count(), num_clusters) < 2:
        return [[0.0] * len(features)]
    k_means = KMeans(k=num_clusters, weightCol="weight", maxIter=50, tol=0.01)
    models = run_concurrently(
        df.sparkSession,
        lambda seed: k_means.fit(training_df, {k_means.seed: seed}),
        range(_KMEANS_RESTARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
