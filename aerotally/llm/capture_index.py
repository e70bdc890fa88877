"""Web archive index: captures ordered by URL key and timestamp using an external merge sort.

Each task sorts its captures into runs and range-partitions them on shared splitters. The runs in
each key range are then merged with a loser tree (Knuth, TAOCP 5.4.1). Splitters are full sort keys,
so even the captures of a single hot URL can be spread across many ranges.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.arrays import to_list_array, lengths_to_offsets
from aerotally.llm.tables import settle
from aerotally.llm.tasks import Batches, map_batches, map_groups
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.operators.skew import get_shuffle_partitions, skewed_join
from aerotally.sources.scratch import release

_SAMPLES_PER_RANGE = 20
_URL_PATTERN = r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[0-9]*)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalise a URL to its sort-friendly form (SURT), so common variants share one key.

    ``https://www.Example.org:443/a/?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``. Values that
    are not URLs with a host are only lowercased, and null becomes an empty string.
    """
    url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    surt_key = F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.regexp_replace(port, "^:(80|443|)$", ""),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
        F.when(sorted_query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""),
    )
    return F.when(host != "", surt_key).otherwise(url)


def build_capture_index(
    captures_df: DataFrame, *, range_rows: int = 100_000
) -> DataFrame:
    """Add ``url_key``, ``position``, ``capture_number`` and ``n_captures`` columns to the captures.

    Captures are sorted by the key of their ``url``, then ``timestamp``, with ``page_id``, ``file``
    and ``offset`` as tiebreakers. ``position`` is the 0-based global index, and ``capture_number``
    runs from 1 to ``n_captures`` within each URL key. Nulls sort first, duplicate rows get
    consecutive positions, and existing columns with these output names are replaced. Each task
    merges about ``range_rows`` captures.
    """
    spark = captures_df.sparkSession
    captures_df = captures_df.drop("position", "capture_number", "n_captures")
    captures_df = captures_df.withColumn("url_key", url_key(F.col("url")))
    sort_cols = [
        "url_key",
        "timestamp",
        _long_to_sort_key("page_id"),
        "file",
        _long_to_sort_key("offset"),
    ]
    sort_key = F.concat_ws(
        "\0", *(F.coalesce(col, F.lit("")) for col in sort_cols)
    ).cast("binary")
    keyed_df = settle(
        captures_df.select(sort_key.alias("key"), F.struct("*").alias("capture"))
    )

    splitters = _compute_range_boundaries(keyed_df.select("key"), range_rows)
    entries_schema = keyed_df.select(
        F.array(F.struct("key", "capture")).alias("entries")
    ).schema.toDDL()
    splitters_bc = spark.sparkContext.broadcast(splitters)
    runs_df = map_batches(
        keyed_df,
        _build_sorted_runs,
        f"range int, {entries_schema}",
        splitters=splitters_bc,
    )
    merged_schema = (
        f"range long, rank long, {keyed_df.select('capture').schema.toDDL()}"
    )
    merged_df = settle(
        map_groups(runs_df, "range", len(splitters) + 1, _merge_runs, merged_schema)
    )
    release(keyed_df)

    range_sizes = dict(merged_df.groupBy("range").count().collect())
    range_offsets = lengths_to_offsets(
        [range_sizes.get(range_id, 0) for range_id in range(len(splitters) + 1)]
    )
    indexed_df = merged_df.select(
        "capture",
        (F.get(F.lit(range_offsets), "range") + F.col("rank")).alias("position"),
    )
    indexed_df = indexed_df.withColumn("url_key", F.col("capture.url_key"))
    url_stats_df = indexed_df.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    capture_number = (F.col("position") - F.col("first") + 1).alias("capture_number")
    return skewed_join(indexed_df, url_stats_df, "url_key").select(
        "capture.*", "position", capture_number, "n_captures"
    )


def kway_merge_order(runs: Sequence[Iterator[bytes]]) -> Iterator[int]:
    """Merge sorted runs, yielding the source run index of each key in ascending key order.

    Each internal node of the loser tree stores the loser of its comparison, so replacing the winner
    with its successor takes one comparison per level. Ties go to the earlier run.
    """
    num_runs = len(runs)

    def next_entry(run_idx: int) -> tuple[bool, bytes, int]:
        key = next(runs[run_idx], None)
        return key is None, key or b"", run_idx

    winners = [None] * num_runs + [next_entry(run_idx) for run_idx in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, _, run_idx = winners[1] if num_runs else (True, b"", 0)
    while not exhausted:
        yield run_idx
        winner = next_entry(run_idx)
        node = (num_runs + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, _, run_idx = winner


def _compute_range_boundaries(keys: DataFrame, range_rows: int) -> list[bytes]:
    """Sample the keys and return sorted boundaries for ranges of at most about ``range_rows`` rows."""
    num_keys = keys.count()
    num_ranges = max(
        -(-num_keys // range_rows), get_shuffle_partitions(keys.sparkSession)
    )
    sample_modulus = max(num_keys // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample_df = keys.where(
        F.pmod(F.xxhash64("key"), F.lit(sample_modulus)) == 0
    ).distinct()
    ranked_df = (
        SkewSafeWindow.of(sample_df, [], ["key"]).running_sum(place=F.lit(1)).rows()
    )
    boundaries_df = ranked_df.where(F.col("place") % _SAMPLES_PER_RANGE == 0)
    return sorted(boundaries_df.toArrow()["key"].to_pylist())


def _long_to_sort_key(col_name: str) -> Column:
    """Encode a 64-bit integer column as a fixed-width hex string that preserves sort order."""
    return F.lpad(F.hex(F.col(col_name).cast("long").bitwiseXOR(-(1 << 63))), 16, "0")


def _build_sorted_runs(batches: Batches, splitters: Broadcast) -> Batches:
    """Sort each batch into a run and emit one row of entries per non-empty key range."""
    for batch in batches:
        sorted_run = batch.sort_by("key")
        range_ids = [
            bisect_left(splitters.value, key) for key in sorted_run["key"].to_pylist()
        ]
        unique_range_ids, range_sizes = np.unique(
            np.array(range_ids, np.int32), return_counts=True
        )
        entries = to_list_array(
            sorted_run.to_struct_array(), lengths_to_offsets(range_sizes)
        )
        yield pa.record_batch({"range": unique_range_ids, "entries": entries})


def _merge_runs(number: int, batches: Batches) -> Batches:
    runs = pa.concat_arrays([batch["entries"] for batch in batches])
    keys, captures = runs.flatten().flatten()
    offsets = lengths_to_offsets(runs.value_lengths().to_numpy()).tolist()
    key_iterators = [
        (key.as_py() for key in keys[start:end]) for start, end in pairwise(offsets)
    ]
    sorted_indices = []
    for run_idx in kway_merge_order(key_iterators):
        sorted_indices.append(offsets[run_idx])
        offsets[run_idx] += 1
    rank_columns = {
        "range": np.full(len(sorted_indices), number),
        "rank": np.arange(len(sorted_indices)),
    }
    yield pa.record_batch({**rank_columns, "capture": captures.take(sorted_indices)})
