"""Exact item co-occurrence counts for data with heavily skewed basket sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.operators.skew import skewed_join
from aerotally.sources.scratch import materialize

TILE_ITEMS = 500


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must contain distinct (``basket``, ``item``) rows. The co-occurrence count is
    returned as ``together``.

    Generating all pairs is quadratic in basket size, and nearly all pairs in a very large basket
    occur nowhere else. Each item's ``min_support - 1`` largest baskets are therefore excluded from
    candidate generation (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). A frequent
    pair still co-occurs in a basket that is in both items' prefixes, so the excluded baskets are
    checked only for those candidates. Infrequent items are pruned entirely.
    """
    basket_sizes = basket_items.groupBy("basket").agg(
        F.struct(F.count("*"), "basket").alias("bulk")
    )
    items_with_size = skewed_join(basket_items, basket_sizes, "basket")
    largest_first = Window.partitionBy("item").orderBy(F.desc("bulk"))
    excluded_baskets = materialize(
        items_with_size.withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") <= min_support)
        .groupBy("item")
        .agg(
            F.max(F.when(F.col("place") == min_support, F.col("bulk"))).alias(
                "largest_kept"
            ),
            F.collect_list(F.when(F.col("place") < min_support, F.col("basket"))).alias(
                "aside"
            ),
        )
        .where(F.col("largest_kept").isNotNull())
    )
    prefix_rows = (
        skewed_join(items_with_size, excluded_baskets, "item")
        .where(F.col("bulk") <= F.col("largest_kept"))
        .select("basket", F.struct("largest_kept", "item").alias("member"))
    )
    candidates = _count_cooccurrences(materialize(prefix_rows), tile_items)

    # The first item of a pair has the lower basket size cutoff, so any shared basket that has not
    # been counted yet must be one of that item's excluded baskets.
    lookups = skewed_join(candidates, excluded_baskets, "item").select(
        "item", "partner", "met", F.explode_outer("aside").alias("basket")
    )
    partner_baskets = basket_items.select(
        "basket", F.col("item").alias("partner"), F.lit(1).alias("shared")
    )
    return (
        skewed_join(lookups, partner_baskets, ["basket", "partner"], "left")
        .groupBy(
            F.least("item", "partner").alias("item_a"),
            F.greatest("item", "partner").alias("item_b"),
        )
        .agg((F.max("met") + F.count("shared")).alias("together"))
        .where(F.col("together") >= min_support)
    )


def _count_cooccurrences(prefix_rows: DataFrame, tile_items: int) -> DataFrame:
    """Count the baskets shared by each (``item``, ``partner``) pair as ``met``.

    Within a pair, ``item`` sorts first by the ``member`` struct. Each basket's self-join is split
    into tiles of about ``tile_items`` squared pairs to distribute large baskets across tasks.
    """
    bucket_counts = prefix_rows.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_items).alias("strips")
    )
    members = skewed_join(prefix_rows, bucket_counts, "basket")
    item_bucket = F.pmod(F.xxhash64("member.item"), F.col("strips"))

    def explode_buckets() -> Column:
        return F.explode(F.sequence(F.lit(0), F.col("strips") - 1))

    left = members.select(
        "basket", "member", item_bucket.alias("x"), explode_buckets().alias("y")
    )
    right = members.select(
        "basket",
        F.col("member").alias("other"),
        explode_buckets().alias("x"),
        item_bucket.alias("y"),
    )
    return (
        left.join(right, ["basket", "x", "y"])
        .where(F.col("member") < F.col("other"))
        .groupBy(
            F.col("member.item").alias("item"), F.col("other.item").alias("partner")
        )
        .agg(F.count("*").alias("met"))
    )
