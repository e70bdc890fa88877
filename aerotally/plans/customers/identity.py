"""Identity resolution across customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.text import fold_text
from aerotally.operators.graphs import connected_components
from aerotally.operators.skew import skewed_join
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize

_PHONE_COLUMNS = ["phone_country_code", "phone_subscriber_number"]


def customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that are transitively linked by shared email addresses or phone numbers.

    The ``cluster_id`` is the cluster's lowest ``customer_id``. To avoid generating pairwise edges,
    each email address becomes one node, and every node that shares a phone number is linked only
    to the lowest node with that number.
    """
    accounts = open_dataset(spark, source).table("customer_accounts")
    accounts = accounts.withColumn("email", fold_text("email"))
    email_nodes = accounts.groupBy("email").agg(F.min("customer_id").alias("node"))
    account_nodes = materialize(
        skewed_join(accounts, email_nodes, "email").select(
            "customer_id", "node", *_PHONE_COLUMNS
        )
    )

    phone_nodes = account_nodes.dropna(subset=_PHONE_COLUMNS)
    min_node_by_phone = phone_nodes.groupBy(*_PHONE_COLUMNS).agg(
        F.min("node").alias("first")
    )
    edges = skewed_join(phone_nodes, min_node_by_phone, _PHONE_COLUMNS).where(
        F.col("first") != F.col("node")
    )
    components = connected_components(
        edges.select("first", "node").distinct().toDF("a", "b")
    )

    account_components = materialize(
        skewed_join(account_nodes, components, "node", "left").select(
            "customer_id", F.coalesce("component", "node").alias("component")
        )
    )
    clusters = account_components.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return skewed_join(account_components, clusters, "component").drop("component")
