"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are packed into blocks, and each pair of blocks is a tile that one matrix
product scores. Scores never leave their task. A pass sums, for each query, a histogram of all its
scores over the range in which its k-th best must lie, and narrows the range to one bin. Once every
range is a single value, a last pass keeps the scores above it and as many ties as are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.arrays import from_list_array, owners, concat_ranges
from aerotally.llm.tables import deduplicate_by_key, settle
from aerotally.llm.tasks import prepare_executors
from aerotally.operators.skew import get_shuffle_partitions
from aerotally.sources.scratch import release

_QUERY_BATCH_SIZE = 64
_MAX_EXACT_DOUBLE = 2.0**52
_MAX_SCORE = 2.0**61
_LONG_LIST_TYPE = pa.list_(pa.int64())


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and the integer ``vector`` whose components are ``floor(scale * embedding)``.

    Rows with a null id, a null embedding, or a null or non-finite component are left out. Of the
    other rows with one id, the greatest vector counts.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    usable = vectors.where(is_finite).select(F.col("vec_id").cast("long"), vector)
    return deduplicate_by_key(usable, "vec_id", "vector")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    bins: int = 128,
    query_block: int = 1024,
    candidate_block: int = 4096,
) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both sides have a unique ``vec_id`` and an integer ``vector``, as `quantize` gives them. A query
    never finds the candidate with its own id, ties go to the smaller id, and a query with fewer
    than ``k`` candidates gets them all. A vector that is shorter than another ends in zeros.
    Vectors so long that a score could pass 2**61 are refused.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be positive, and a histogram needs two bins")
    prepare_executors(queries.sparkSession)
    asked, query_blocks, query_norm = _pack_blocks(queries, query_block, "query_block")
    offered, candidate_blocks, candidate_norm = _pack_blocks(
        candidates, candidate_block, "candidate_block"
    )
    if query_norm * candidate_norm >= _MAX_SCORE:
        raise ValueError(
            "the inner products do not fit 64 bits; quantize with a smaller scale"
        )
    # By the Cauchy-Schwarz inequality no score lies further from 0.
    limit = int(query_norm * candidate_norm * (1 + 1e-9)) + 1
    numbers = np.float64 if limit < _MAX_EXACT_DOUBLE else np.int64
    tasks = min(
        query_blocks * candidate_blocks, get_shuffle_partitions(queries.sparkSession)
    )

    def tiles(states: DataFrame):
        key = ["query_block", "candidate_block"]
        left = asked.join(states, "query_block").withColumn(
            key[1], _explode_block_ids(candidate_blocks)
        )
        right = offered.withColumn(key[0], _explode_block_ids(query_blocks))
        left, right = (
            side.repartition(tasks, *key).groupBy(*key) for side in (left, right)
        )
        return left.cogroup(right)

    # The k-th score of each query lies from its ``low`` on, among the next ``span`` values, and
    # ``above`` counts the scores beyond those.
    lows = F.array_repeat(F.lit(-limit).cast("long"), F.size("members"))
    states, span, written = (
        asked.select("query_block", lows.alias("low")),
        2 * limit + 1,
        [],
    )
    while span > 1:
        span = -(-span // bins)
        states = settle(_narrow_score_range(tiles(states), k, bins, span, numbers))
        release(*written)
        written = [states]

    def keep(asked: pa.Table, offered: pa.Table) -> pa.Table:
        return _select_tile_top_k(asked, offered, k, numbers)

    best = tiles(states).applyInArrow(keep, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _pack_blocks(
    vectors: DataFrame, block_rows: int, name: str
) -> tuple[DataFrame, int, float]:
    """Blocks of about ``block_rows`` ``members``, their number, and the greatest vector length."""
    vectors = settle(
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
    )
    squares = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    count, norm = vectors.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    blocks = max(-(-count // block_rows), 1)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(name)
    members = F.collect_list(F.struct("vec_id", "vector")).alias("members")
    packed = settle(vectors.groupBy(block).agg(members))
    release(vectors)
    return packed, blocks, norm or 0.0


def _explode_block_ids(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _narrow_score_range(
    tiles, k: int, bins: int, width: int, numbers: type
) -> DataFrame:
    """One pass: for each query the bin of ``width`` values that holds its k-th score."""

    def count(asked: pa.Table, offered: pa.Table) -> pa.Table:
        low = from_list_array(asked["low"])[0]
        # Each query has a slot for the scores below its range, its bins, and one for those above.
        counts = np.zeros((len(low), bins + 2), np.int64)
        for rows, _, scores in _iter_score_batches(asked, offered, numbers):
            slots = np.clip((scores - low[rows, None]) // width, -1, bins, out=scores)
            slots += 1 + (bins + 2) * np.arange(len(slots))[:, None]
            counts[rows].flat = np.bincount(slots.ravel(), minlength=counts[rows].size)
        lists = {"low": low, "counts": counts[:, 1:].ravel()}
        lists = {
            name: pa.array([values] * len(asked), _LONG_LIST_TYPE)
            for name, values in lists.items()
        }
        return pa.table({"query_block": asked["query_block"], **lists})

    def choose(histograms: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in histograms:
            total += (
                from_list_array(batch["counts"])[0]
                .reshape(len(batch), -1, bins + 1)
                .sum(axis=0)
            )
        from_here_up = np.cumsum(total[:, ::-1], axis=1)[:, ::-1]
        chosen = np.maximum((from_here_up[:, :bins] >= k).sum(axis=1) - 1, 0)
        yield pa.record_batch(
            {
                "query_block": batch["query_block"][:1],
                "low": [batch["low"][0].values.to_numpy() + chosen * width],
                "above": [from_here_up[np.arange(len(chosen)), chosen + 1]],
            }
        )

    block = "query_block int, low array<long>"
    histograms = tiles.applyInArrow(count, f"{block}, counts array<long>")
    return histograms.groupBy("query_block").applyInArrow(
        choose, f"{block}, above array<long>"
    )


def _select_tile_top_k(
    asked: pa.Table, offered: pa.Table, k: int, numbers: type
) -> pa.Table:
    """A tile's scores above each query's k-th, and its first ties up to the number still needed."""
    kth = from_list_array(asked["low"])[0]
    needed = k - from_list_array(asked["above"])[0]
    query_ids, _ = _unpack_block(asked)
    found = [np.zeros((3, 0), np.int64)]
    for rows, candidate_ids, scores in _iter_score_batches(asked, offered, numbers):
        query, candidate = np.nonzero(scores >= kth[rows, None])
        score = scores[query, candidate]
        ties = np.flatnonzero(score == kth[rows][query])
        place = np.arange(len(ties)) - np.searchsorted(query[ties], query[ties])
        surplus = ties[place >= needed[rows][query[ties]]]
        hits = np.stack([query_ids[rows][query], candidate_ids[candidate], score])
        found.append(np.delete(hits, surplus, axis=1))
    return pa.table(list(np.hstack(found)), ["query_id", "vec_id", "score"])


def _iter_score_batches(
    asked: pa.Table, offered: pa.Table, numbers: type
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For a few queries at a time: their rows, the candidates' ascending ids, and the scores."""
    (query_ids, queries), (candidate_ids, candidates) = _unpack_block(
        asked
    ), _unpack_block(offered)
    if not len(candidate_ids):
        return
    order = np.argsort(candidate_ids)
    shared = min(queries.shape[1], candidates.shape[1])
    candidate_ids = candidate_ids[order]
    candidates = candidates[order, :shared].T.astype(numbers)
    own = np.minimum(np.searchsorted(candidate_ids, query_ids), len(candidate_ids) - 1)
    for first in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        rows = slice(first, first + _QUERY_BATCH_SIZE)
        scores = (queries[rows, :shared].astype(numbers) @ candidates).astype(np.int64)
        finds_itself = np.flatnonzero(candidate_ids[own[rows]] == query_ids[rows])
        scores[finds_itself, own[rows][finds_itself]] = -2 * int(_MAX_SCORE)
        yield rows, candidate_ids, scores


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block, and its vectors as the rows of a matrix."""
    ids, vectors = block["members"].combine_chunks().flatten().flatten()
    values, bounds = from_list_array(vectors)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[owners(bounds), concat_ranges(0, lengths)] = values
    return ids.to_numpy(), matrix
