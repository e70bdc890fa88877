"""Graph algorithms implemented as iterative joins.

Each algorithm runs to convergence, with no limit on path length. State is materialized to shared
storage between passes, which truncates the lineage and limits recomputation after an executor
failure to one pass. Each checkpoint is released as soon as the next one is written.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.combine import union_by_name
from aerotally.operators.skew import broadcast_if_small, skewed_join
from aerotally.sources.scratch import materialize, materialize_and_count, release

_RANK_ITERATIONS_PER_PASS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected edges ``a``, ``b``.

    Each component is labelled with one of its nodes. Uses randomised contraction: in each pass,
    every node merges into the node with the lowest hash among itself and its neighbours (Bögeholz,
    Brand and Todor, ICDE 2020). The graph shrinks by a constant factor regardless of its shape, so
    chains take a logarithmic number of passes and adjacency lists are never collected.
    """
    contractions = []
    edges = materialize(edges)
    for salt in count():
        a, b = F.col("a"), F.col("b")
        a_is_lower = F.xxhash64(a, F.lit(salt)) < F.xxhash64(b, F.lit(salt))
        endpoints = edges.select(
            F.explode(F.array(a, b)).alias("node"),
            F.when(a_is_lower, a).otherwise(b).alias("into"),
        )
        min_hash_node = F.min_by("into", F.xxhash64("into", F.lit(salt)))
        contractions.append(
            materialize(endpoints.groupBy("node").agg(min_hash_node.alias("into")))
        )
        contracted = previous_edges = edges
        for endpoint in ("a", "b"):
            contracted = skewed_join(
                contracted,
                contractions[-1].toDF(endpoint, f"{endpoint}_into"),
                endpoint,
            )
        contracted = contracted.select(
            F.least("a_into", "b_into"), F.greatest("a_into", "b_into")
        )
        edges = materialize(contracted.toDF("a", "b").where(a != b).distinct())
        release(previous_edges)
        if edges.isEmpty():
            break

    labels = contractions[-1].toDF("node", "component")
    for contraction in reversed(contractions[:-1]):
        joined = skewed_join(
            contraction, labels.toDF("into", "component"), "into", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    labels = materialize(labels)
    release(edges, *contractions)
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``out_weight`` and ``score``.

    ``edges`` has one row per ``source`` and ``target`` with a positive ``weight``. Dangling nodes
    distribute their score uniformly. The relative error of each score is at most ``tolerance``.

    Uniform redistribution only rescales the solution of ``mass = 1 + damping * received``, so that
    equation is iterated and the result is normalized to sum to 1. If an iteration changes no mass
    by more than ``e``, every mass is within a relative error ``e`` of its limit.
    """
    weight_totals = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    share = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    edge_shares = skewed_join(edges, weight_totals, "source").select(
        "source", "target", "weight", share
    )
    # Self-loops with a null share keep every node, and its previous mass, in the aggregation.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    links = broadcast_if_small(
        *materialize_and_count(union_by_name([edge_shares, self_loops]), F.lit(True))
    )

    masses = nodes.select(
        F.col("node").alias("source"), F.lit(1 / (1 - damping)).alias("mass")
    )
    is_unconverged = F.abs(F.col("mass") - F.col("last_mass")) > tolerance / 3
    unconverged, checkpoints = True, []
    while unconverged:
        for _ in range(_RANK_ITERATIONS_PER_PASS):
            masses = (
                skewed_join(links, masses.select("source", "mass"), "source")
                .groupBy(F.col("target").alias("source"))
                .agg(
                    (1 + F.sum(F.col("mass") * F.coalesce("share", F.lit(0.0)))).alias(
                        "mass"
                    ),
                    F.max(F.when(F.col("share").isNull(), F.col("mass"))).alias(
                        "last_mass"
                    ),
                )
            )
        masses, unconverged = materialize_and_count(masses, is_unconverged)
        release(*checkpoints)
        checkpoints = [masses]

    out_weights = links.groupBy("source").agg(F.coalesce(F.sum("weight"), F.lit(0)))
    scores = masses.select("source", F.col("mass") / masses.agg(F.sum("mass")).scalar())
    return out_weights.join(scores, "source").toDF("node", "out_weight", "score")


def compute_shortest_paths(
    edges: DataFrame, extend_paths: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum of each cost from every ``origin`` to every other ``destination``.

    ``edges`` holds the single-hop paths. Its remaining columns are costs, each minimised
    independently. ``extend_paths`` adds one hop and must be monotonic: extending a cheaper path
    must never give a higher cost. Only pairs that improved in one pass are extended in the next.
    """
    pair_keys = ["origin", "destination"]
    cost_columns = [column for column in edges.columns if column not in pair_keys]
    min_costs = [F.min(cost).alias(cost) for cost in cost_columns]
    previous_costs = F.struct(
        *(F.min(F.when(F.col("known"), F.col(c))).alias(c) for c in cost_columns)
    )
    is_improved = ~F.struct(*min_costs).eqNullSafe(previous_costs)

    candidates = edges.withColumn("known", F.lit(False))
    checkpoints = []
    while True:
        open_paths = candidates.where(F.col("origin") != F.col("destination"))
        best = open_paths.groupBy(*pair_keys).agg(
            *min_costs, is_improved.alias("improved")
        )
        best, improved_count = materialize_and_count(best, F.col("improved"))
        release(*checkpoints)
        checkpoints = [best]
        if not improved_count:
            return best.drop("improved")
        extended = extend_paths(best.where("improved").drop("improved"))
        candidates = union_by_name(
            [best.drop("improved").withColumn("known", F.lit(True)), extended]
        )
