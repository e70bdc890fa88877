"""Prices and purchasing patterns of spare parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.baskets import frequent_pairs
from aerotally.operators.quantiles import compute_exact_percentiles
from aerotally.operators.skew import skewed_join
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize


def order_unit_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's unit price, truncated to four decimals, or null if the quantity is 0."""
    data = open_dataset(spark, source)
    return data.table("part_orders", "order_id", "qty", "total_price", "unit_price")


def part_price_outliers(
    spark: SparkSession, source: Source, *, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Return orders whose unit price is over ``factor`` times above or below the spare's median.

    Only purchases (positive quantity and total) are considered, and only for spares with at least
    ``min_orders`` purchases. Uses the exact lower median.
    """
    data = open_dataset(spark, source)
    output_columns = ["order_id", "part_nsn", "vendor_id", "unit_price"]
    orders = data.table("part_orders", *output_columns, "qty", "total_price")
    purchases = orders.where((F.col("qty") > 0) & (F.col("total_price") > 0))
    medians = compute_exact_percentiles(
        purchases,
        ["part_nsn"],
        "unit_price",
        {"median_price": 50},
        data.scan("part_orders"),
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        skewed_join(
            purchases, medians.where(F.col("row_count") >= min_orders), "part_nsn"
        )
        .where((price > median * factor) | (price * factor < median))
        .select(*output_columns, "median_price")
    )


def parts_ordered_together(
    spark: SparkSession, source: Source, *, min_requests: int = 3
) -> DataFrame:
    """Return pairs of spares ordered together for at least ``min_requests`` requests.

    These pairs are candidates for kits. ``lift`` is the ratio of their observed co-occurrence to
    that expected if they were ordered independently.
    """
    orders = (
        open_dataset(spark, source)
        .scan("part_orders")
        .select("service_request", "part_nsn")
    )
    basket_items = materialize(orders.toDF("basket", "item").distinct())
    pairs = frequent_pairs(basket_items, min_requests).toDF(
        "nsn_a", "nsn_b", "together"
    )
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = skewed_join(
            pairs, item_counts.toDF(f"nsn_{side}", f"baskets_{side}"), f"nsn_{side}"
        )
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("together").cast("double") * total_baskets / support_product
    return pairs.select(
        "nsn_a", "nsn_b", "together", "baskets_a", "baskets_b", lift.alias("lift")
    )
