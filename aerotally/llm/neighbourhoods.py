"""Partition a corpus into regions so that no Jaccard match spans two regions (blocking).

Almost all document pairs are at Jaccard distance 1, where pivots cannot separate them: every
document would fall in the window of every region. The metric join therefore starts from regions
derived from shingle counts. This step makes no pairwise comparisons and drops no matching pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.arrays import to_list_array, from_list_array, splitmix64
from aerotally.llm.tables import settle, total_text_bytes
from aerotally.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_groups,
    slice_text_batches,
)
from aerotally.llm.words import shingle_sets
from aerotally.operators.graphs import connected_components
from aerotally.operators.skew import get_shuffle_partitions, skewed_join
from aerotally.sources.scratch import release

_TEXT_BYTES_PER_BUCKET = 24 << 20
_SET_SIZES_SCHEMA = "sized array<long>, sizes array<long>"


def count_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles`` and ``n_shared``, an upper bound on its shared shingles.

    Shingles are shuffled as arrays of 4-byte hashes, and a collision can only increase ``n_shared``.
    Each input slice emits a shingle at most twice, so frequent shingles do not cause skew.
    """
    buckets_by_size = -(-total_text_bytes(docs) // _TEXT_BYTES_PER_BUCKET)
    buckets = max(buckets_by_size, get_shuffle_partitions(docs.sparkSession))
    shingles_schema = (
        f"bucket int, prints array<int>, holders array<long>, {_SET_SIZES_SCHEMA}"
    )
    bucketed_shingles = map_batches(
        docs, _bucket_shingles, shingles_schema, width=width, buckets=buckets
    )
    counts_schema = (
        f"bucket int, owners array<long>, owned array<long>, {_SET_SIZES_SCHEMA}"
    )
    unshared_counts = map_groups(
        bucketed_shingles,
        "bucket",
        buckets,
        _count_unshared_shingles,
        counts_schema,
        buckets=buckets,
    )
    output_schema = "doc_id long, n_shingles long, n_shared long"
    return map_groups(
        unshared_counts, "bucket", buckets, _aggregate_by_document, output_schema
    )


def deduplicate_shingle_sets(
    docs: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate documents by shingle set and return ``(members, passages)``.

    ``members`` maps each document to its ``leader``, the lowest id with the same shingle set.

    A passage is the group of all shingles shared by the same two or more leaders. Each row of
    ``passages`` has a leader's ``doc_id``, set ``size`` and number of ``copies``, and one
    ``passage`` with its leader count (``holders``) and shingle count (``weight``). The intersection
    size of two sets is the total weight of their common passages.
    """
    doc_sets = map_batches(
        docs,
        _extract_shingles,
        "doc_id long, digest binary, size long, shingles array<long>",
        width=width,
    )
    doc_sets = settle(doc_sets)
    distinct_sets = doc_sets.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct_sets = settle(distinct_sets)
    leaders = distinct_sets.select("digest", F.col("doc_id").alias("leader"))
    members = settle(
        skewed_join(doc_sets.select("doc_id", "digest"), leaders, "digest").drop(
            "digest"
        )
    )

    leader_shingles = doc_sets.join(
        distinct_sets.select("doc_id"), "doc_id", "left_semi"
    )
    leader_shingles = leader_shingles.select(
        "doc_id", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        leader_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("doc_id")).alias("passage"),
        )
        .where("holders > 1")
    )
    passages = (
        skewed_join(leader_shingles, shared_shingles, "shingle")
        .groupBy("doc_id", "holders", "passage")
        .agg(F.count("*").alias("weight"))
    )
    passages = settle(passages.join(distinct_sets.drop("digest"), "doc_id"))
    release(doc_sets, distinct_sets)
    return members, passages


def assign_regions(passages: DataFrame, percent: int) -> DataFrame:
    """Return one row per candidate set, with its ``region``, ``passages`` and ``weights``.

    Passages are ordered by descending frequency. For two matching sets, the cumulative weight up to
    their rarest shared passage is at least ``percent`` of each set's size. Sets that are not
    connected through such rare passages therefore cannot match (prefix filtering: Chaudhuri, Ganti
    and Kaushik, ICDE 2006). Each row also lists the set's ``rare`` passages and its ``anchor``, the
    most frequent of them.
    """
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "passage"
    )
    is_rare = 100 * F.sum("weight").over(frequency_window) >= percent * F.col("size")
    frequency_key = F.struct("holders", "passage")
    candidate_sets = (
        passages.withColumn("is_rare", is_rare)
        .groupBy("doc_id", "size", "copies")
        .agg(
            F.collect_list(F.struct("passage", "weight")).alias("held"),
            F.collect_list(F.when(F.col("is_rare"), F.col("passage"))).alias("rare"),
            F.max_by("passage", F.when(F.col("is_rare"), frequency_key)).alias("node"),
        )
        .where(F.col("node").isNotNull())
    )
    candidate_sets = settle(candidate_sets)
    edges = candidate_sets.select(
        F.col("node").alias("a"), F.explode("rare").alias("b")
    ).where("a != b")
    return skewed_join(
        candidate_sets, connected_components(edges.distinct()), "node", "left"
    ).select(
        F.coalesce("component", "node").alias("region"),
        "doc_id",
        "size",
        "copies",
        F.col("held.passage").alias("passages"),
        F.col("held.weight").alias("weights"),
        "rare",
        F.col("node").alias("anchor"),
    )


def repartition_regions(
    members: DataFrame, sets: DataFrame, num_partitions: Column
) -> DataFrame:
    """Split each region whose ``members`` are too far apart for pivots into ``num_partitions``.

    Such regions are chains of similar sets, e.g. the versions of a page that changes slightly every
    day. Home sets are hash-partitioned by anchor, and every set is replicated to each partition
    that contains one of its rare passages.
    """
    members = members.join(sets.select("doc_id", "rare", "anchor"), "doc_id")
    home_partition = F.when(
        F.col("is_home"), F.pmod(F.xxhash64("anchor"), num_partitions)
    )
    rare_passages = members.select(
        "region",
        "doc_id",
        home_partition.alias("part"),
        F.explode("rare").alias("passage"),
    )
    passage_partitions = (
        rare_passages.select("region", "passage", "part").dropna().distinct()
    )
    assignments = (
        skewed_join(
            rare_passages.drop("part"), passage_partitions, ["region", "passage"]
        )
        .drop("passage")
        .distinct()
    )
    updated_cols = {
        "is_home": home_partition.eqNullSafe(F.col("part")),
        "region": F.xxhash64("region", "part"),
    }
    return members.join(assignments, ["region", "doc_id"]).withColumns(updated_cols)


def _bucket_shingles(batches: Batches, width: int, buckets: int) -> Batches:
    for docs in slice_text_batches(batches, 2 * SLICE_BYTES):
        doc_ids = docs["doc_id"].to_numpy()
        hashes, offsets = shingle_sets(docs["text"], width)
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        keep_mask = np.ones(len(hashes), np.bool_)
        keep_mask[order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]] = False
        hashes = hashes[keep_mask]
        shingle_doc_ids = np.repeat(doc_ids, np.diff(offsets))[keep_mask]
        bucket_ids = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        yield _group_by_bucket(
            (
                bucket_ids,
                {"prints": hashes.astype(np.int32), "holders": shingle_doc_ids},
            ),
            (
                _hash_bucket(doc_ids, buckets),
                {"sized": doc_ids, "sizes": np.diff(offsets)},
            ),
        )


def _count_unshared_shingles(bucket: int, batches: Batches, buckets: int) -> Batches:
    arrays = _concat_bucket_arrays(batches)
    order = np.argsort(arrays["prints"])
    sorted_hashes = arrays["prints"][order]
    is_boundary = np.ones(len(order) + 1, np.bool_)
    is_boundary[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    unshared_indices = order[is_boundary[1:] & is_boundary[:-1]]
    unshared_doc_ids, unshared_counts = np.unique(
        arrays["holders"][unshared_indices], return_counts=True
    )
    doc_ids = arrays["sized"]
    yield _group_by_bucket(
        (
            _hash_bucket(unshared_doc_ids, buckets),
            {"owners": unshared_doc_ids, "owned": unshared_counts},
        ),
        (_hash_bucket(doc_ids, buckets), {"sized": doc_ids, "sizes": arrays["sizes"]}),
    )


def _aggregate_by_document(bucket: int, batches: Batches) -> Batches:
    arrays = _concat_bucket_arrays(batches)
    order = np.argsort(arrays["sized"])
    doc_ids = arrays["sized"][order]
    set_sizes = arrays["sizes"][order]
    shared_counts = set_sizes.copy()
    np.subtract.at(
        shared_counts, np.searchsorted(doc_ids, arrays["owners"]), arrays["owned"]
    )
    yield pa.record_batch(
        {"doc_id": doc_ids, "n_shingles": set_sizes, "n_shared": shared_counts}
    )


def _extract_shingles(batches: Batches, width: int) -> Batches:
    for docs in slice_text_batches(batches):
        hashes, offsets = shingle_sets(docs["text"], width)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "digest": [
                    xxhash.xxh3_128_digest(doc_hashes)
                    for doc_hashes in np.split(hashes, offsets[1:-1])
                ],
                "size": np.diff(offsets),
                "shingles": to_list_array(hashes.view(np.int64), offsets),
            }
        )


def _hash_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return splitmix64(ids.view(np.uint64)) % np.uint64(buckets)


def _group_by_bucket(
    *groups: tuple[np.ndarray, dict[str, np.ndarray]]
) -> pa.RecordBatch:
    """Return one row per non-empty bucket. Each group pairs bucket ids with same-length arrays."""
    used_buckets = np.unique(np.concatenate([bucket_ids for bucket_ids, _ in groups]))
    columns = {"bucket": used_buckets.astype(np.int32)}
    for bucket_ids, arrays in groups:
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(used_buckets.max(initial=0))),
            kind="stable",
        )
        offsets = np.append(
            np.searchsorted(bucket_ids[order], used_buckets), len(order)
        )
        columns |= {
            name: to_list_array(values[order], offsets)
            for name, values in arrays.items()
        }
    return pa.record_batch(columns)


def _concat_bucket_arrays(batches: Batches) -> dict[str, np.ndarray]:
    """Concatenate a bucket's batches into one flat array per column."""
    table = pa.Table.from_batches(list(batches))
    return {name: from_list_array(table[name])[0] for name in table.column_names}
