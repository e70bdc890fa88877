"""Benchmark decontamination: find document passages that reproduce benchmark items.

Item-sized windows slide over each document one word at a time, and each is hashed to a 64-bit
SimHash (Charikar, STOC 2002). Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) retrieves
all item fingerprints within a Hamming radius, and candidates are verified by exact cosine
similarity of weighted shingles.

This finds near duplicates, but no radius covers every passage above the similarity threshold.
Prefix filtering (Bayardo, Ma and Srikant, WWW 2007) on shingles finds the rest, with no false
negatives.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.arrays import lengths_to_offsets, concat_ranges
from aerotally.llm.tables import (
    quoted_columns,
    settle,
    total_text_bytes,
    valid_utf8_text,
)
from aerotally.llm.tasks import Batches, map_batches, slice_text_batches
from aerotally.llm.words import ALPHANUMERIC, TokenizedTexts, normalize_texts, shingles
from aerotally.operators.combine import union_by_name
from aerotally.operators.skew import broadcast_if_small, skewed_join
from aerotally.sources.scratch import release

_FINGERPRINT_BLOCKS = 4
_WORDS_PER_FEATURE = 2
_WINDOW_BATCH_SIZE = 4096
_CANDIDATE_BATCH_SIZE = 1 << 20
_WINDOWS_PER_ITEM = 3
_FILTER_MASK = (1 << 20) - 1
_ROUNDING_TOLERANCE = 1e-6
_PASSAGE_COLUMNS = ["first_word", "n_words", "hamming", "similarity"]
_LEAK_SCHEMA = "doc_id long, wording long, first_word long, n_words long, hamming long, similarity double"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    radius: int = 11,
    size_step: float = 1.125,
    wave_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where a document reproduces a benchmark item.

    Each row has the best passage's ``first_word``, ``n_words``, ``hamming`` distance and
    ``similarity``, the cosine similarity of the passage's and the item's ``width``-word shingles.
    An item shingle that occurs in ``n`` distinct items has weight ``1 / sqrt(n)``, so a prompt
    shared by many items contributes little. Case and punctuation are ignored. A passage is any
    window of the item's length, clipped to the document boundaries. Every document with a passage
    at or above ``threshold``, which must be positive, is found.

    Items whose lengths are within a factor of ``size_step`` share a window size, and each is
    indexed by its first, middle and last window of that size; 1 gives each length its own size.
    Passages with a window within ``radius`` bits are verified first, followed by all others whose
    shingle overlap could score as high, so neither setting affects which passage is returned.
    Executors hold about ``wave_bytes`` of items at a time; a larger benchmark requires multiple
    passes over the corpus.

    Rows with a null id or no words, on either side, never match. An item with fewer than ``width``
    words is a single shingle. Rows with duplicate ids are all searched and reported as one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), valid_utf8_text()).dropna()
    items = benchmark.select(F.col("item_id").cast("long"), valid_utf8_text()).dropna()
    num_passes = max(-(-total_text_bytes(items) // wave_bytes), 1)
    item_schema = "item_id long, words array<long>, shingles array<long>"
    items = map_batches(items, _tokenize_items, item_schema, width=width)
    items = settle(items.withColumn("wording", F.xxhash64("words")))
    unique_items = settle(_add_shingle_frequencies(items))
    pass_results = []
    for pass_idx in range(num_passes):
        pass_items = unique_items.where(
            F.pmod("wording", F.lit(num_passes)) == pass_idx
        ).toArrow()
        benchmark_index = BenchmarkIndex(
            pass_items, width, threshold, radius, size_step
        )
        index = spark.sparkContext.broadcast(benchmark_index)
        pass_results.append(
            settle(map_batches(docs, _search_documents, _LEAK_SCHEMA, index=index))
        )
        index.unpersist()
    release(unique_items)
    leaks = skewed_join(
        union_by_name(pass_results),
        items.select("wording", "item_id").distinct(),
        "wording",
    )
    best = F.min_by(
        F.struct(*_PASSAGE_COLUMNS), F.struct(-F.col("similarity"), *_PASSAGE_COLUMNS)
    ).alias("best")
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag, match count ``n_items`` and closest leak."""
    leak = F.struct("item_id", "first_word", "n_words", "similarity")
    closest = F.min_by(leak, F.struct(-F.col("similarity"), "item_id")).alias("closest")
    leaks = find_leaks(docs, benchmark, **options)
    per_document = leaks.groupBy("doc_id").agg(F.count("*").alias("n_items"), closest)
    return (
        docs.select("doc_id")
        .join(per_document, "doc_id", "left")
        .fillna(0, "n_items")
        .select(
            "doc_id",
            (F.col("n_items") > 0).alias("contaminated"),
            "n_items",
            "closest.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows whose id is null or is reported by `find_leaks`, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, **options).select("doc_id")
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    clean_docs = docs_with_id.join(
        broadcast_if_small(contaminated_ids, contaminated_ids.count()),
        "doc_id",
        "left_anti",
    )
    return clean_docs.select(*quoted_columns(docs))


def window_simhashes(features: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Compute the SimHash of every sliding window of 64-bit features, for each window size.

    A bit is set if more than half of the window's features have it set. The 64 prefix sums are
    packed into lanes of machine words; carries between lanes cancel when two sums are subtracted.
    """
    max_size = max(sizes)
    lane_dtype = np.min_scalar_type(max_size)
    stride = max(_WINDOW_BATCH_SIZE, max_size)
    simhashes = [
        np.empty(max(len(features) - size + 1, 0), np.uint64) for size in sizes
    ]
    for start in range(0, len(features), stride):
        chunk = features[start : start + stride + max_size - 1]
        bits = np.unpackbits(chunk.view(np.uint8)).astype(lane_dtype, copy=False)
        prefix_sums = np.zeros((len(chunk) + 1, 8 * lane_dtype.itemsize), np.uint64)
        np.cumsum(
            bits.view(np.uint64).reshape(len(chunk), -1), axis=0, out=prefix_sums[1:]
        )
        for size, output in zip(sizes, simhashes, strict=True):
            end_sums = prefix_sums[size : size + stride]
            counts = (end_sums - prefix_sums[: len(end_sums)]).view(lane_dtype)
            output[start : start + len(end_sums)] = np.packbits(
                counts > size // 2
            ).view(np.uint64)
    return simhashes


class HammingIndex:
    """Index for finding all 64-bit fingerprints within Hamming distance ``radius`` of a query.

    Two such fingerprints differ by at most ``radius // 4`` bits in at least one of their four
    16-bit blocks. Each block therefore has a lookup table that stores a fingerprint under every
    key within that distance of its block value.
    """

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self._prints, self._radius = prints, radius
        values = np.arange(1 << 16, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _FINGERPRINT_BLOCKS]
        self._tables = []
        for block in _split_fingerprints(prints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=len(values))
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )
        self._queries_at_once = max(_CANDIDATE_BATCH_SIZE // (1 + (len(keys) >> 16)), 1)

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, matching fingerprint indices and distances. Pairs may repeat."""
        for start in range(0, len(queries), self._queries_at_once):
            batch = queries[start : start + self._queries_at_once]
            for block, (occupied, offsets, postings) in zip(
                _split_fingerprints(batch), self._tables, strict=True
            ):
                hits = np.flatnonzero(occupied.take(block))
                keys = block[hits].astype(np.intp)
                counts = offsets[keys + 1] - offsets[keys]
                query_idx = np.repeat(hits, counts)
                candidate_idx = postings[concat_ranges(offsets[keys], counts)]
                distances = np.bitwise_count(
                    batch[query_idx] ^ self._prints[candidate_idx]
                )
                matches = np.flatnonzero(distances <= self._radius)
                yield start + query_idx[matches], candidate_idx[matches], distances[
                    matches
                ]


class BenchmarkIndex:
    """Search index over deduplicated benchmark items.

    Each item has a content hash (``wording``), word fingerprints (``words``) and the frequencies
    of the shingles it shares with other items (``common``).
    """

    def __init__(
        self,
        items: pa.Table,
        width: int,
        threshold: float,
        radius: int,
        size_step: float,
    ) -> None:
        self._width = width
        self._radius = radius
        self._size_step = size_step
        self.threshold = threshold
        self.wordings = items["wording"].to_pylist()
        self._words = [
            words.values.to_numpy().view(np.uint64) for words in items["words"]
        ]
        self._lengths = np.array([len(words) for words in self._words], np.int64)
        self._holders = [
            dict(frequencies or []) for frequencies in items["common"].to_pylist()
        ]

    def candidates(
        self, words: TokenizedTexts, prints: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of SimHash matches, as rows of (text, item, start, end, distance)."""
        for feature_words, by_size in self._tables.items():
            simhashes = window_simhashes(shingles(prints, feature_words), list(by_size))
            for size, queries in zip(by_size, simhashes, strict=True):
                index, item_indices, offsets = by_size[size]
                for positions, entry_idx, distances in index.search(queries):
                    text_idx = (
                        np.searchsorted(
                            words.bounds, positions + size // 2, side="right"
                        )
                        - 1
                    )
                    start = positions - offsets[entry_idx]
                    item_idx = item_indices[entry_idx]
                    first = np.maximum(start, words.bounds[text_idx])
                    end = np.minimum(
                        start + self._lengths[item_idx], words.bounds[text_idx + 1]
                    )
                    yield np.column_stack([text_idx, item_idx, first, end, distances])

    def overlaps(
        self, words: TokenizedTexts, prints: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text, item, starts) for each run of windows containing an item's prefix shingles."""
        for width, (
            hash_filter,
            keys,
            item_indices,
            batch_size,
        ) in self._telling.items():
            text_shingles = shingles(prints, width).view(np.int64)
            filter_hits = np.flatnonzero(hash_filter[text_shingles & _FILTER_MASK])
            for batch in np.split(
                filter_hits, range(batch_size, len(filter_hits), batch_size)
            ):
                low = np.searchsorted(keys, text_shingles[batch])
                counts = np.searchsorted(keys, text_shingles[batch], side="right") - low
                item_idx = item_indices[concat_ranges(low, counts)]
                positions = np.repeat(batch, counts)
                text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
                order = np.argsort(item_idx, kind="stable")
                text_idx, item_idx, positions = (
                    text_idx[order],
                    item_idx[order],
                    (positions - words.bounds[text_idx])[order],
                )
                min_starts = positions + width - self._lengths[item_idx]
                is_new_run = (
                    (np.diff(text_idx) != 0)
                    | (np.diff(item_idx) != 0)
                    | (min_starts[1:] > positions[:-1])
                )
                for first, end in pairwise(
                    np.unique([0, *np.flatnonzero(is_new_run) + 1, len(positions)])
                ):
                    yield int(text_idx[first]), int(item_idx[first]), np.arange(
                        min_starts[first], positions[end - 1] + 1
                    )

    def contenders(
        self, item_idx: int, text: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple]:
        """Return each window's start, passage range and similarity upper bound, highest first.

        The upper bound is the cosine similarity with the passage's norm computed as if its shingles
        were all distinct. Windows whose upper bound is below the threshold are pruned.
        """
        width, keys, counts, weights = self._vectors[item_idx]
        firsts = np.maximum(starts, 0)
        ends = np.minimum(starts + self._lengths[item_idx], len(text))
        text_shingles = shingles(text[firsts[0] : ends[-1]], width).view(np.int64)
        key_idx = np.searchsorted(keys, text_shingles) % len(keys)
        in_item = keys[key_idx] == text_shingles
        terms = [
            in_item * counts[key_idx] * weights[key_idx],
            np.where(in_item, weights[key_idx], 1),
        ]
        prefix_sums = np.zeros((2, len(text_shingles) + 1))
        np.cumsum(terms, axis=1, out=prefix_sums[:, 1:])
        low = np.minimum(firsts - firsts[0], len(text_shingles))
        high = np.maximum(ends - firsts[0] - width + 1, low)
        dots, squared_norms = prefix_sums[:, high] - prefix_sums[:, low]
        upper_bounds = dots / np.sqrt(
            np.where(dots, squared_norms, 1) * (counts**2 * weights).sum()
        )
        upper_bounds *= 1 + _ROUNDING_TOLERANCE
        selected = np.flatnonzero(upper_bounds >= self.threshold)
        selected = selected[np.argsort(-upper_bounds[selected], kind="stable")]
        return zip(
            *(
                values[selected].tolist()
                for values in (starts, firsts, ends, upper_bounds)
            ),
            strict=True,
        )

    def distance(self, item_idx: int, text: np.ndarray, start: int) -> int:
        """Return the minimum Hamming distance of an item's windows to the text at ``start``."""
        feature_words, size, offsets, simhashes = self._windows(item_idx)
        for window_idx, position in enumerate(start + offsets):
            first = max(position, 0)
            end = max(position + size + feature_words - 1, 0)
            if len(features := shingles(text[first:end], feature_words)):
                simhashes[window_idx] ^= window_simhashes(features, [len(features)])[0][
                    0
                ]
        return int(np.bitwise_count(simhashes).min())

    def similarity(self, item_idx: int, passage: np.ndarray) -> float:
        """Return the cosine similarity of an item's and a passage's weighted shingle counts."""
        width = min(self._width, self._lengths[item_idx])
        frequencies = self._holders[item_idx]
        item_counts, passage_counts = (
            Counter(shingles(words, width).view(np.int64).tolist())
            for words in (self._words[item_idx], passage)
        )

        def weighted_dot(left: Counter, right: Counter) -> float:
            return math.fsum(
                n * right.get(s, 0) / frequencies.get(s, 1) for s, n in left.items()
            )

        dot = weighted_dot(item_counts, passage_counts)
        return dot and dot / math.sqrt(
            weighted_dot(item_counts, item_counts)
            * weighted_dot(passage_counts, passage_counts)
        )

    def _windows(self, item_idx: int) -> tuple[int, int, np.ndarray, np.ndarray]:
        """Return the words per feature, size, offsets and SimHashes of an item's indexed windows."""
        words = self._words[item_idx]
        feature_words = min(_WORDS_PER_FEATURE, len(words))
        features = shingles(words, feature_words)
        size = _round_down_window_size(len(features), self._size_step)
        offsets = np.unique(
            np.linspace(0, len(features) - size, _WINDOWS_PER_ITEM, dtype=int)
        )
        return (
            feature_words,
            size,
            offsets,
            window_simhashes(features, [size])[0][offsets],
        )

    @cached_property
    def _vectors(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Sparse vector for each item: (shingle width, sorted shingles, counts, squared weights)."""
        vectors = []
        for words, frequencies in zip(self._words, self._holders, strict=True):
            width = min(self._width, len(words))
            keys, counts = np.unique(
                shingles(words, width).view(np.int64), return_counts=True
            )
            weights = np.array([1 / frequencies.get(key, 1) for key in keys.tolist()])
            vectors.append((width, keys, counts, weights))
        return vectors

    @cached_property
    def _telling(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Prefix index by width: (hash filter, sorted prefix shingles, item indices, batch size).

        An item's prefix consists of its rarest shingles, enough that the remainder accounts for
        less than ``threshold`` of its norm. A passage with no prefix shingle cannot reach the
        threshold.
        """
        grouped = defaultdict(list)
        for item_idx, (width, keys, counts, weights) in enumerate(self._vectors):
            order = np.argsort(weights, kind="stable")
            norms = np.sqrt(np.cumsum((counts**2 * weights)[order]))
            prefix = keys[
                order[norms * (1 + _ROUNDING_TOLERANCE) >= self.threshold * norms[-1]]
            ]
            grouped[width].append((prefix, np.full(len(prefix), item_idx)))
        tables = {}
        for width, entries in grouped.items():
            keys, item_indices = map(np.concatenate, zip(*entries, strict=True))
            counts = np.bincount(keys & _FILTER_MASK, minlength=_FILTER_MASK + 1)
            order = np.argsort(keys)
            batch_size = max(_CANDIDATE_BATCH_SIZE // (1 + counts.max()), 1)
            tables[width] = (counts > 0, keys[order], item_indices[order], batch_size)
        return tables

    @cached_property
    def _tables(
        self,
    ) -> dict[int, dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]]:
        """SimHash tables by words per feature and window size: (index, item indices, offsets)."""
        grouped = defaultdict(list)
        for item_idx in range(len(self._words)):
            feature_words, size, offsets, simhashes = self._windows(item_idx)
            grouped[feature_words, size].append(
                (simhashes, np.full(len(offsets), item_idx), offsets)
            )
        tables = defaultdict(dict)
        for (feature_words, size), entries in grouped.items():
            simhashes, item_indices, offsets = map(
                np.concatenate, zip(*entries, strict=True)
            )
            tables[feature_words][size] = (
                HammingIndex(simhashes, self._radius),
                item_indices,
                offsets,
            )
        return tables


def _split_fingerprints(prints: np.ndarray) -> np.ndarray:
    return prints.view(np.uint16).reshape(-1, _FINGERPRINT_BLOCKS).T


def _round_down_window_size(length: int, step: float) -> int:
    """Round ``length`` down to a size in a roughly geometric sequence with ratio ``step``."""
    size = 1
    while (next_size := max(int(size * step), size + 1)) <= length:
        size = next_size
    return size


def _add_shingle_frequencies(items: DataFrame) -> DataFrame:
    """Deduplicate items by ``wording`` and add ``common``, a map of shared shingle to item count."""
    unique_items = items.dropDuplicates(["wording"])
    item_shingles = unique_items.select(
        "wording", F.explode("shingles").alias("shingle")
    )
    frequencies = (
        item_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    frequency_map = F.map_from_entries(
        F.collect_list(F.struct("shingle", "holders"))
    ).alias("common")
    item_frequencies = (
        skewed_join(item_shingles, frequencies, "shingle")
        .groupBy("wording")
        .agg(frequency_map)
    )
    return unique_items.join(item_frequencies, "wording", "left").select(
        "wording", "words", "common"
    )


def _tokenize_items(batches: Batches, width: int) -> Batches:
    list_type = pa.list_(pa.int64())
    schema = pa.schema(
        {"item_id": pa.int64(), "words": list_type, "shingles": list_type}
    )
    for items in slice_text_batches(batches):
        words = TokenizedTexts(normalize_texts(items["text"]), ALPHANUMERIC)
        item_fingerprints = np.split(words.fingerprints(), words.bounds[1:-1])
        rows = [
            {
                "item_id": item_id,
                "words": fingerprints.view(np.int64),
                "shingles": np.unique(
                    shingles(fingerprints, min(width, len(fingerprints)))
                ).view(np.int64),
            }
            for item_id, fingerprints in zip(
                items["item_id"].to_pylist(), item_fingerprints, strict=True
            )
            if len(fingerprints)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _search_documents(batches: Batches, index: Broadcast) -> Batches:
    benchmark_index: BenchmarkIndex = index.value
    for docs in slice_text_batches(batches):
        words = TokenizedTexts(normalize_texts(docs["text"]), ALPHANUMERIC)
        fingerprints, distances = words.fingerprints(), {}
        for candidates in benchmark_index.candidates(words, fingerprints):
            for *passage, distance in candidates.tolist():
                distances[tuple(passage)] = min(
                    distance, distances.get(tuple(passage), distance)
                )

        doc_ids, best_matches = docs["doc_id"].to_pylist(), {}
        for (text_idx, item_idx, first, end), distance in sorted(
            distances.items(), reverse=True
        ):
            similarity = benchmark_index.similarity(item_idx, fingerprints[first:end])
            if (
                similarity
                >= best_matches.get((text_idx, item_idx), [benchmark_index.threshold])[
                    -1
                ]
            ):
                best_matches[text_idx, item_idx] = (
                    first - words.bounds[text_idx],
                    end - first,
                    distance,
                    similarity,
                )
        _search_beyond_radius(benchmark_index, words, fingerprints, best_matches)
        if best_matches:
            rows = (
                (
                    doc_ids[text_idx],
                    benchmark_index.wordings[item_idx],
                    *best_matches[text_idx, item_idx],
                )
                for text_idx, item_idx in best_matches
            )
            columns = map(list, zip(*rows, strict=True))
            yield pa.record_batch(
                list(columns), ["doc_id", "wording", *_PASSAGE_COLUMNS]
            )


def _search_beyond_radius(
    benchmark_index: BenchmarkIndex,
    words: TokenizedTexts,
    prints: np.ndarray,
    best_matches: dict,
) -> None:
    """Update ``best_matches`` in place with the most similar passage for each text and item.

    Ties are broken in favour of the earliest passage.
    """
    no_match = (math.inf, math.inf, None, benchmark_index.threshold)
    for text_idx, item_idx, starts in benchmark_index.overlaps(words, prints):
        text = prints[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        for start, first, end, upper_bound in benchmark_index.contenders(
            item_idx, text, starts
        ):
            *best_span, _, best_similarity = best_matches.get(
                (text_idx, item_idx), no_match
            )
            if upper_bound < best_similarity:
                break
            similarity = benchmark_index.similarity(item_idx, text[first:end])
            if (-similarity, first, end - first) < (-best_similarity, *best_span):
                distance = benchmark_index.distance(item_idx, text, start)
                best_matches[text_idx, item_idx] = (
                    first,
                    end - first,
                    distance,
                    similarity,
                )
