"""Pack documents into training sequences of several lengths, grouped into load-balanced steps."""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.arrays import lengths_to_offsets
from aerotally.llm.tables import deduplicate_documents, total_text_bytes
from aerotally.llm.tasks import Batches, map_groups, slice_text_batches
from aerotally.llm.tokens import broadcast_tokenizer, encoder_for

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "rank",
)
_IDS_PER_POOL = 1 << 32
_length_key = attrgetter("length")


class Chunk(NamedTuple):
    """A contiguous span of one document's tokens. Chunks sort by length."""

    length: int
    doc: int
    start: int

    def cut(self, length: int) -> tuple[Chunk, Chunk]:
        """Split the chunk into its first ``length`` tokens and the remainder."""
        remainder = Chunk(self.length - length, self.doc, self.start + length)
        return self._replace(length=length), remainder


Window = list[Chunk]


def pack_documents(
    docs: DataFrame,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    tiers: Sequence[int] = (128, 256, 512, 1024),
    ranks: int = 8,
    rank_tokens: int = 4096,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Chunk and pack documents into sequences of the sizes in ``tiers``; return one row per chunk.

    A chunk is ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens,
    stored in ``ids`` (little-endian 32-bit). It is placed at ``offset`` in sequence ``sequence_id``
    of size ``window``, which worker ``rank`` trains on in step ``step_id``. All sequences in a step
    have the same size, and each of the ``ranks`` workers gets ``rank_tokens`` tokens with roughly
    equal attention cost.

    Documents are hash-partitioned by id into pools of about ``pool_bytes``, which mixes the sources
    and makes the result independent of the input layout. Each pool has at most one partial sequence,
    which is of the largest size, and only the last step of each tier can be partial.

    ``end_id`` is appended to every document, so it is the only token of a null or empty text. Rows
    with a null id are dropped, and duplicate ids are resolved by keeping the maximum text.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or ranks < 1 or rank_tokens < tiers[-1]:
        raise ValueError(
            "tiers and ranks must be positive, and a rank must hold the longest tier"
        )
    docs = deduplicate_documents(docs)
    num_pools = max(-(-total_text_bytes(docs) // pool_bytes), 1)
    return map_groups(
        docs.withColumn("pool", F.pmod(F.xxhash64("doc_id"), F.lit(num_pools))),
        "pool",
        num_pools,
        _pack_pool,
        ", ".join(f"{name} long" for name in _INTEGER_COLUMNS) + ", ids binary",
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id=end_id,
        tiers=tiers,
        ranks=ranks,
        rank_tokens=rank_tokens,
    )


def assemble_sequences(chunks: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and ``piece_lengths`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = chunks.groupBy("sequence_id", "window", "step_id", "rank").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (F.col("window") - F.col("n_tokens")).cast("int")
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    output_cols = {
        "piece_lengths": F.col("pieces.length"),
        "ids": F.concat(token_bytes, padding),
    }
    return sequences.withColumns(output_cols).drop("pieces")


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[Window]]:
    """Pack documents of the given lengths into windows, keyed by size in ``tiers`` (ascending).

    Each document is split into chunks of the largest size plus a remainder, and each chunk is
    assigned to the smallest tier it fits in. From largest to smallest, each tier packs its own
    chunks and fills its gaps with chunks from smaller tiers, which then pack whatever remains.
    """
    pending, windows_by_size = [
        Chunk(length, doc_idx, 0) for doc_idx, length in enumerate(lengths)
    ], {}
    for size, next_size in zip(
        reversed(tiers), [*reversed(tiers[:-1]), 0], strict=True
    ):
        pending = sorted(
            Chunk(min(size, length - offset), doc_idx, start + offset)
            for length, doc_idx, start in pending
            for offset in range(0, length, size)
        )
        tier_start = bisect_right(pending, next_size, key=_length_key)
        windows = _best_fit_decreasing(pending[tier_start:], size)
        del pending[tier_start:]
        windows_by_size[size] = _fill_gaps(windows, size, pending)
    if pending:
        windows_by_size[tiers[-1]].append(pending)
    return windows_by_size


def plan_steps(
    windows: list[Window], ranks: int, per_rank: int
) -> list[list[list[Window]]]:
    """Group same-size windows into steps, each with a batch of ``per_rank`` windows per rank.

    A step takes as long as its slowest rank, and attention cost is quadratic in chunk length. The
    most expensive remaining window is therefore assigned to the least loaded rank of any full step.
    """
    sorted_windows = sorted(windows, key=_attention_cost, reverse=True)
    num_full_step_windows = len(windows) - len(windows) % (ranks * per_rank)
    rank_batches = _balance_windows(
        sorted_windows[:num_full_step_windows],
        num_full_step_windows // per_rank,
        per_rank,
    )
    if num_full_step_windows < len(windows):
        rank_batches += _balance_windows(
            sorted_windows[num_full_step_windows:], ranks, per_rank
        )
    return [rank_batches[i : i + ranks] for i in range(0, len(rank_batches), ranks)]


def _best_fit_decreasing(chunks: list[Chunk], size: int) -> list[Window]:
    """Place each chunk, longest first, in the fullest window it fits. Expects ascending input."""
    windows, gaps = [], []
    for chunk in reversed(chunks):
        best_fit_idx = bisect_left(gaps, (chunk.length, 0))
        if best_fit_idx == len(gaps):
            gap, window_idx = size, len(windows)
            windows.append([])
        else:
            gap, window_idx = gaps.pop(best_fit_idx)
        windows[window_idx].append(chunk)
        if gap > chunk.length:
            insort(gaps, (gap - chunk.length, window_idx))
    return windows


def _fill_gaps(windows: list[Window], size: int, pending: list[Chunk]) -> list[Window]:
    """Return the windows that ``pending`` can fill exactly; move the others' chunks back into it."""

    def remaining_capacity(window: Window) -> int:
        return size - sum(map(_length_key, window))

    def add_whole_chunks(window: Window) -> int:
        gap = remaining_capacity(window)
        while num_fitting := bisect_right(pending, gap, key=_length_key):
            window.append(pending.pop(num_fitting - 1))
            gap -= window[-1].length
        return gap

    # Splitting a document loses context, so only split to fill gaps that whole chunks cannot.
    for window in sorted(windows, key=remaining_capacity):
        add_whole_chunks(window)
    windows = sorted(windows, key=remaining_capacity)
    num_filled = 0
    while num_filled < len(windows):
        if not (gap := add_whole_chunks(windows[num_filled])):
            num_filled += 1
        elif pending:
            head, remainder = pending.pop(0).cut(gap)
            windows[num_filled].append(head)
            insort(pending, remainder)
        else:
            pending += sorted(windows.pop())
    return windows


def _attention_cost(window: Window) -> int:
    return sum(chunk.length**2 for chunk in window)


def _balance_windows(
    sorted_windows: list[Window], num_batches: int, capacity: int
) -> list[list[Window]]:
    """Return ``num_batches`` balanced batches of up to ``capacity`` windows, by descending cost."""
    rank_batches = [[] for _ in range(num_batches)]
    load_heap = [(0, batch_idx) for batch_idx in range(num_batches)]
    for window in sorted_windows:
        load, batch_idx = heapq.heappop(load_heap)
        rank_batches[batch_idx].append(window)
        if len(rank_batches[batch_idx]) < capacity:
            heapq.heappush(load_heap, (load + _attention_cost(window), batch_idx))
    return sorted(rank_batches, key=lambda batch: -sum(map(_attention_cost, batch)))


def _pack_pool(
    number: int,
    batches: Batches,
    tokenizer: Broadcast,
    end_id: int,
    tiers: list[int],
    ranks: int,
    rank_tokens: int,
) -> Batches:
    encoder = encoder_for(tokenizer.value)
    tokens_by_doc = {}
    for docs in slice_text_batches(batches):
        token_ids, doc_offsets = encoder.encode(docs["text"], end_id)
        token_arrays = np.split(token_ids.astype("<u4", copy=False), doc_offsets[1:-1])
        tokens_by_doc.update(zip(docs["doc_id"].to_pylist(), token_arrays, strict=True))
    sorted_docs = sorted(tokens_by_doc.items())

    sequence_id = step_id = number * _IDS_PER_POOL
    for size, windows in plan_windows(
        [len(token_ids) for _, token_ids in sorted_docs], tiers
    ).items():
        for step in plan_steps(windows, ranks, rank_tokens // size):
            metadata_rows, token_bytes = [], []
            for rank, window in (
                (r, window) for r, batch in enumerate(step) for window in batch
            ):
                offsets = lengths_to_offsets(list(map(_length_key, window)))
                for (length, doc_idx, start), offset in zip(
                    window, offsets[:-1], strict=True
                ):
                    doc_id, token_ids = sorted_docs[doc_idx]
                    placement = (sequence_id, offset, size, step_id, rank)
                    metadata_rows.append(
                        (doc_id, start, length, len(token_ids), *placement)
                    )
                    token_bytes.append(token_ids[start : start + length].tobytes())
                sequence_id += 1
            step_id += 1
            columns = dict(
                zip(_INTEGER_COLUMNS, np.array(metadata_rows, np.int64).T, strict=True)
            )
            yield pa.record_batch(
                {**columns, "ids": pa.array(token_bytes, pa.binary())}
            )
