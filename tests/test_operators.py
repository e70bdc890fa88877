"""Tests comparing the scalable operators with brute-force results on small random inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerotally.operators.baskets import frequent_pairs
from aerotally.operators.graphs import connected_components
from aerotally.operators.intervals import find_overlapping_pairs
from aerotally.operators.numbering import with_row_number
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.operators.skew import (
    HEAVY_GROUP_SETTING,
    find_heavy_groups,
    prefilter_by_keys,
    skewed_join,
)
from aerotally.plans.network.paths import airport_rank
from tests.compare import connect_duckdb, get_final_plan, collect_sorted_rows


@pytest.fixture
def frame(spark):
    def create_df(columns, values):
        records = [dict(zip(columns.split(), row, strict=True)) for row in values]
        return spark.createDataFrame(pa.Table.from_pylist(records))

    return create_df


@pytest.mark.parametrize(
    ("keys", "heavy_from"), [(["key"], 1), (["key"], 50), ([], 10**6)]
)
def test_skew_safe_window_matches_native_window(frame, configure, keys, heavy_from):
    configure(HEAVY_GROUP_SETTING, heavy_from)
    rng = random.Random(0)
    # Values are sparse enough that some slices are all null and must propagate the carried value.
    values = [
        (rng.choice([0, 0, rng.randrange(20)]), i % 7, i, rng.choice([i, *[None] * 25]))
        for i in range(600)
    ]
    df = frame("key at id value", values)
    value = F.col("value")
    result_df = (
        SkewSafeWindow.of(df, keys, ["at", "id"])
        .running_sum(running=value)
        .remaining_sum(remaining=value)
        .last_known(known=value)
        .previous(previous=value)
        .following(following=value)
        .least_previous(lowest=value)
        .least_following(least=value)
        .rows()
    )

    def make_window(lower, upper):
        return Window.partitionBy(*keys).orderBy("at", "id").rowsBetween(lower, upper)

    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    expected_df = df.select(
        "*",
        F.sum(value).over(make_window(start, 0)).alias("running"),
        F.sum(value).over(make_window(0, end)).alias("remaining"),
        F.last(value, True).over(make_window(start, 0)).alias("known"),
        F.last(value, True).over(make_window(start, -1)).alias("previous"),
        F.first(value, True).over(make_window(1, end)).alias("following"),
        F.min(value).over(make_window(start, -1)).alias("lowest"),
        F.min(value).over(make_window(1, end)).alias("least"),
    )
    assert collect_sorted_rows(
        result_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_heavy_group_is_split_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(60_000).withColumn("key", F.least(F.col("id"), F.lit(20_000)))
    assert len(find_heavy_groups(df, ["key"])) == 1
    result_df = (
        SkewSafeWindow.of(df, ["key"], ["id"]).running_sum(place=F.lit(1)).rows()
    )
    heavy_group_df = result_df.withColumn("task", F.spark_partition_id()).where(
        "key = 20000"
    )
    partition_sizes = heavy_group_df.groupBy("task").agg(F.count("place")).collect()
    assert max(size for _, size in partition_sizes) < 40_000 / 2


def test_skewed_join_to_aggregate_splits_skewed_partition(spark, configure):
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "shuffle.partitions": 32,
    }.items():
        configure(f"spark.sql.{name}", value)
    df = spark.range(90_000).withColumn("key", F.col("id") % 2 * F.col("id"))
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(df.join(counts_df, "key"))
    assert "skew=true" in get_final_plan(skewed_join(df, counts_df, "key"))


def test_skewed_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint against int"):
        skewed_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id"
        )


def test_prefilter_broadcasts_only_key_sets_known_to_be_small(spark):
    df, keys_df = spark.range(100), spark.range(3)
    assert prefilter_by_keys(df, keys_df, ["id"], at_most=3).count() == 3
    assert prefilter_by_keys(df, keys_df, ["id"], at_most=10**9) is df
    assert prefilter_by_keys(df, keys_df, ["id"], at_most=None) is df


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_for_any_id_distribution(frame, partitions):
    rng = random.Random(partitions)
    sparse_ids = {rng.getrandbits(rng.randint(1, 62)) * sign for sign in [1, -1] * 200}
    ids = sorted({-(2**63), 2**63 - 1, *range(65_530, 65_545), *sparse_ids})
    df = frame("key id", [(id_ % 2, id_) for id_ in ids]).repartition(partitions)
    expected = [
        (key, id_, row_number)
        for key in (0, 1)
        for row_number, id_ in enumerate(
            (id_ for id_ in ids if id_ % 2 == key), start=1
        )
    ]
    for span in (1 << 64, 1 << 30, 0):
        assert (
            collect_sorted_rows(with_row_number(df, ["key"], "id", "place", span))
            == expected
        )


def test_finds_overlaps_for_intervals_spanning_many_blocks(frame):
    rng = random.Random(0)
    starts = [rng.randrange(3000) for _ in range(900)]
    intervals = [
        (0, i, s, s + (5000 if i < 2 else rng.randint(1, 6)))
        for i, s in enumerate(starts)
    ]
    pairs_df = find_overlapping_pairs(frame("key id start end", intervals), "key")
    result_df = pairs_df.select(
        F.least("earlier.id", "later.id"), F.greatest("earlier.id", "later.id")
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(intervals, 2)
        if a[2] < b[3] and b[2] < a[3]
    ]
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("support", [1, 3, 4])
def test_frequent_pairs_are_exact_with_large_baskets(frame, support):
    rng = random.Random(support)
    sizes = [60, 55, 30, *(rng.randint(1, 6) for _ in range(80))]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items_df = frame(
        "basket item", [(b, i) for b, items in enumerate(baskets) for i in items]
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= support
    )
    assert (
        collect_sorted_rows(frequent_pairs(basket_items_df, support, tile_items=7))
        == expected
    )


def test_connected_components_handles_long_chains_and_star_graphs(frame):
    nodes = random.Random(0).sample(range(10**6), 1502)
    chain = nodes[:1000]
    star = nodes[1000:1500]
    pair = nodes[1500:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], n) for n in star[1:]),
        pair,
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(frame("a b", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]


@pytest.mark.parametrize("extract", ["small", "awkward"])
def test_airport_rank_approximates_exact_pagerank(spark, request, extract):
    folder = request.getfixturevalue(extract)
    codes, outbound_tickets, scores = zip(
        *collect_sorted_rows(airport_rank(spark, folder)), strict=True
    )
    assert len(codes) == spark.read.parquet(f"{folder}/airports.parquet").count()
    weights = np.zeros((len(codes), len(codes)))
    edge_weights_sql = """SELECT origin, destination, count(DISTINCT ticket_number)
               FROM tickets JOIN flights ON flight_number = flight GROUP BY ALL"""
    for origin, destination, ticket_count in (
        connect_duckdb(folder).sql(edge_weights_sql).fetchall()
    ):
        if origin != destination and origin in codes and destination in codes:
            weights[codes.index(origin), codes.index(destination)] = ticket_count
    assert list(outbound_tickets) == weights.sum(axis=1).tolist()

    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    num_airports = len(codes)
    exact_scores = np.linalg.solve(
        np.eye(num_airports) - 0.85 * transition_matrix,
        np.full(num_airports, 0.15 / num_airports),
    )
    assert scores == pytest.approx(exact_scores, rel=1e-3)
    assert sum(scores) == pytest.approx(1)
