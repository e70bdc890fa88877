"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Implemented as a metric-space join (Jacox and Samet, TODS 2008; Das Sarma, He and Chaudhuri, VLDB
2014). Pivots partition a region into Voronoi cells, and each set is replicated to every cell whose
window contains it. Each set has exactly one home region, which also contains all of its matches.
Spark recursively splits regions that are too large for one task; smaller regions are split further
within their task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.neighbourhoods import (
    deduplicate_shingle_sets,
    assign_regions,
    repartition_regions,
    count_shingles,
)
from aerotally.llm.tables import (
    quoted_columns,
    deduplicate_documents,
    deduplicate_by_key,
    settle,
)
from aerotally.llm.voronoi import PIVOT_CANDIDATES, ShingleSets, JaccardSpace
from aerotally.operators.combine import union_by_name
from aerotally.operators.graphs import connected_components
from aerotally.operators.skew import (
    broadcast_if_small,
    get_shuffle_partitions,
    skewed_join,
)
from aerotally.sources.scratch import release

_SET_COLUMNS = ["doc_id", "size", "copies", "passages", "weights"]
_SET_SCHEMA = (
    "doc_id long, size long, copies long, passages array<long>, weights array<long>"
)
# Number of passages that use as much task memory as one additional set.
_PASSAGES_PER_SET = 256
# A region that retains more than this fraction of its parent's load is not worth splitting again.
_MIN_SHRINK_FACTOR = 0.8
# Headroom for replicas from other regions when an oversized outlier region is repartitioned.
_REPLICAS_PER_SET = 8


def jaccard_join(
    docs: DataFrame, *, width: int = 5, percent: int = 75, task_sets: int = 1024
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented as its set of shingles of ``width`` whitespace-separated words,
    with A-Z lowercased; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``percent`` percent, and ``component_id`` is the minimum id in
    the connected component. Shingles are compared by 64-bit fingerprint. Each task processes about
    ``task_sets`` sets from each side of the join.

    Null and blank texts have no links. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the maximum text.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must lie in 1..100, and width must be positive")
    docs = deduplicate_documents(docs)
    shingle_counts = settle(count_shingles(docs, width))
    candidates = shingle_counts.where(
        f"n_shingles > 0 AND 100 * n_shared >= {percent} * n_shingles"
    )
    candidates = broadcast_if_small(candidates.select("doc_id"), candidates.count())
    members, passages = deduplicate_shingle_sets(
        docs.join(candidates, "doc_id", "left_semi"), width
    )
    links = _find_similarity_links(
        assign_regions(passages, percent), JaccardSpace(percent), task_sets
    )

    edges = links.select(
        F.col("doc_id").alias("a"), F.col("joined_to").alias("b")
    ).where("a != b")
    nodes = connected_components(edges)
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    component_ids = skewed_join(nodes, min_ids, "component").selectExpr(
        "node AS leader", "component_id"
    )
    link_counts = links.select(F.col("doc_id").alias("leader"), "n_links")
    copy_counts = members.select("leader", F.lit(1).alias("n_links"))
    set_stats = (
        union_by_name([component_ids, link_counts, copy_counts])
        .groupBy("leader")
        .agg(
            F.min("component_id").alias("component_id"),
            (F.sum("n_links") - 1).alias("n_links"),
        )
    )
    doc_stats = settle(skewed_join(members, set_stats, "leader"))
    release(members, passages, links, nodes)
    return shingle_counts.join(doc_stats, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "leader", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = (
        jaccard_join(docs, **options).where("doc_id != component_id").select("doc_id")
    )
    duplicate_ids = settle(duplicate_ids)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "left_anti"
    )
    return unique_docs.select(*quoted_columns(docs))


def _find_similarity_links(
    sets: DataFrame, space: JaccardSpace, task_sets: int
) -> DataFrame:
    """Return partial ``n_links`` counts per set and ``joined_to`` edges that span each component."""
    members = _partition_regions(
        sets.withColumn("is_home", F.lit(True)), space, task_sets
    )
    intermediates = [members]
    needs_repartition = F.col("is_outside") & (F.col("load") > task_sets)
    if not members.where(needs_repartition).isEmpty():
        num_partitions = F.ceil(F.col("home_load") * _REPLICAS_PER_SET / task_sets)
        intermediates.append(
            _partition_regions(
                repartition_regions(
                    members.where(needs_repartition), sets, num_partitions
                ),
                space,
                task_sets,
            )
        )
        members = members.where(~needs_repartition).unionByName(intermediates[-1])

    # A region's core is a clique, so its links can be counted without pairwise comparisons.
    core_links = members.where("is_home AND in_core").select(
        "doc_id",
        (F.col("core_copies") - F.col("copies")).alias("n_links"),
        F.col("core_first").alias("joined_to"),
    )
    links = settle(core_links.unionByName(_join_tiles(members, space, task_sets)))
    release(*intermediates)
    return links


def _partition_regions(
    members: DataFrame, space: JaccardSpace, task_sets: int
) -> DataFrame:
    """Split regions until they fit in a task or stop shrinking, and add region sizes to each set."""
    members = members.select("region", "is_home", *_SET_COLUMNS).withColumns(
        {
            "in_core": F.lit(False),
            "is_outside": F.lit(False),
            "parent_load": F.lit(float("inf")),
        }
    )
    load = F.col("load")
    should_split = (load > task_sets) & (
        load <= _MIN_SHRINK_FACTOR * F.col("parent_load")
    )
    finished, intermediates = [], []
    while True:
        members = settle(members)
        regions = settle(_compute_region_sizes(members))
        intermediates += [members, regions]
        with_sizes = skewed_join(members.drop("parent_load"), regions, "region")
        finished.append(with_sizes.where(~should_split))
        if regions.where(should_split).isEmpty():
            break
        members = _split_regions(with_sizes.where(should_split), space, task_sets)
    members = settle(union_by_name(finished))
    release(*intermediates)
    return members


def _compute_region_sizes(members: DataFrame) -> DataFrame:
    """Compute size statistics for each region with at least one home set."""
    load = 1 + F.floor(F.size("passages") / _PASSAGES_PER_SET)
    is_home = F.col("is_home")
    in_core = F.col("in_core")

    def sum_load_if(condition: Column) -> Column:
        return F.sum(F.when(condition, load).otherwise(0))

    regions = members.groupBy("region").agg(
        F.max("parent_load").alias("parent_load"),
        F.sum(load).alias("load"),
        sum_load_if(in_core).alias("core_load"),
        sum_load_if(is_home).alias("home_load"),
        sum_load_if(is_home & in_core).alias("home_core_load"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("doc_id"))).alias("core_first"),
    )
    return regions.where("home_load > 0")


def _split_regions(
    members: DataFrame, space: JaccardSpace, task_sets: int
) -> DataFrame:
    """Split regions into Voronoi cells. Each task gets the pivots and one partition of the sets."""

    def assign_cells(partition: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = (
            candidates.sort_by("doc_id")
            .select(_SET_COLUMNS)
            .cast(partition.select(_SET_COLUMNS).schema)
        )
        sets = ShingleSets(
            pa.concat_tables([partition.select(_SET_COLUMNS), candidates])
        )
        pivots = space.pivots(sets, len(partition) + np.arange(len(candidates)))
        cells = space.cells(sets, np.arange(len(partition)), pivots)
        row_idx, cell_idx = np.nonzero(cells.in_window)
        is_nearest = cells.home[row_idx] == cell_idx
        assigned = partition.take(row_idx)
        return pa.table(
            {
                **{name: assigned[name] for name in ["region", *_SET_COLUMNS]},
                "cell": cell_idx,
                "is_home": assigned["is_home"].to_numpy() & is_nearest,
                "in_core": cells.in_core[row_idx]
                & is_nearest
                & (cell_idx < len(pivots)),
                "is_outside": cell_idx == len(pivots),
                "parent_load": assigned["load"],
            }
        )

    row_hash = F.xxhash64("region", "doc_id")
    num_partitions = F.ceil(F.col("load") / task_sets)
    sampled = (
        members.where("is_home")
        .groupBy("region", "load", F.pmod(row_hash, F.lit(PIVOT_CANDIDATES)))
        .agg(
            F.min_by(F.struct(*_SET_COLUMNS), F.struct(row_hash, "doc_id")).alias(
                "drawn"
            )
        )
    )
    candidates = sampled.select(
        F.col("region").alias("parent"),
        F.explode(F.sequence(F.lit(0), num_partitions - 1)).alias("number"),
        "drawn.*",
    )
    cell_schema = "cell long, is_home boolean, in_core boolean, is_outside boolean, parent_load long"
    cells = (
        members.withColumn("part", F.pmod(row_hash, num_partitions))
        .groupBy("region", "part")
        .cogroup(candidates.groupBy("parent", "number"))
        .applyInArrow(assign_cells, f"region long, {_SET_SCHEMA}, {cell_schema}")
    )
    return cells.withColumn("region", F.xxhash64("region", "cell")).drop("cell")


def _join_tiles(members: DataFrame, space: JaccardSpace, task_sets: int) -> DataFrame:
    """Join each region's home sets with all of its sets, skipping pairs within the core.

    A region that pivots cannot split, such as a dense cluster of near duplicates, is tiled into a
    grid with home sets as rows and all sets as columns. Each tile is sized for one task. Core rows
    and columns have negative indices.
    """

    def assign_buckets(
        total_load_col: str, core_load_col: str
    ) -> tuple[Column, Column]:
        """Return a set's own bucket on one axis and the buckets it must be compared with."""
        in_core = F.col("in_core")
        row_hash = F.xxhash64("doc_id")
        num_core_buckets = F.ceil(F.col(core_load_col) / task_sets)
        num_outer_buckets = F.greatest(
            F.ceil((F.col(total_load_col) - F.col(core_load_col)) / task_sets), F.lit(1)
        )
        own_bucket = F.when(
            in_core, -1 - F.pmod(row_hash, F.greatest(num_core_buckets, F.lit(1)))
        )
        probe_buckets = F.sequence(
            F.when(in_core, 0).otherwise(-num_core_buckets), num_outer_buckets - 1
        )
        return own_bucket.otherwise(F.pmod(row_hash, num_outer_buckets)), probe_buckets

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    def process_tile(rows: pa.Table) -> pa.Table:
        return _join_tile(rows, space)

    own_row, probe_rows = assign_buckets("home_load", "home_core_load")
    own_column, probe_columns = assign_buckets("load", "core_load")
    home_tiles = F.transform(
        F.filter(probe_columns, lambda _: F.col("is_home")),
        lambda c: make_tile(own_row, c),
    )
    other_tiles = F.transform(probe_rows, lambda row: make_tile(row, own_column))
    tiled = members.select(
        "*", F.inline(F.array_union(home_tiles, other_tiles))
    ).select(
        "region",
        "row",
        "column",
        *_SET_COLUMNS,
        (F.col("is_home") & (F.col("row") == own_row)).alias("is_home"),
        (F.col("column") == own_column).alias("is_other"),
    )
    tile_key = ["region", "row", "column"]
    # Tiles are small but compute-heavy, so fix the partition count to stop AQE coalescing by size.
    tiles = tiled.repartition(
        get_shuffle_partitions(members.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return tiles.applyInArrow(process_tile, "doc_id long, n_links long, joined_to long")


def _join_tile(rows: pa.Table, space: JaccardSpace) -> pa.Table:
    doc_ids = rows["doc_id"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    home_idx, other_idx = (
        np.flatnonzero(rows[side].to_numpy()) for side in ("is_home", "is_other")
    )
    n_links = np.zeros(len(doc_ids), np.int64)
    roots = np.arange(len(doc_ids))
    for left, right in space.links(ShingleSets(rows), home_idx, other_idx):
        np.add.at(n_links, left, copy_counts[right])
        _union_components(roots, left, right)
    is_linked = (n_links > 0) | (doc_ids[roots] != doc_ids)
    return pa.table(
        {
            "doc_id": doc_ids[is_linked],
            "n_links": n_links[is_linked],
            "joined_to": doc_ids[roots][is_linked],
        }
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's components in place, using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
