"""Pivot selection and Voronoi partitioning by Jaccard distance, for the sets within one task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aerotally.llm.arrays import from_list_array, concat_ranges, segment_sums

PIVOT_CANDIDATES = 16

_MAX_LEAF_PAIRS = 256
_ROW_BATCH_SIZE = 512
_PASSAGE_BATCH_SIZE = 1024
# Floating-point tolerance: rounding error must only ever widen a window or shrink a core.
_EPSILON = 1e-9


class ShingleSets:
    """Shingle sets, each represented by its ``size`` and shared ``passages`` with ``weights``."""

    def __init__(self, rows: pa.Table) -> None:
        self.sizes = rows["size"].to_numpy()
        passages, self._bounds = from_list_array(rows["passages"])
        self._weights, _ = from_list_array(rows["weights"])
        self._known, self._passages = np.unique(passages, return_inverse=True)

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles that each ``left`` set shares with each other set in ``right``."""
        (left_rows, left_entries), (right_rows, right_entries) = self._entries(
            left
        ), self._entries(right)
        in_left, in_right = np.zeros((2, len(self._known)), np.bool_)
        in_left[self._passages[left_entries]] = in_right[
            self._passages[right_entries]
        ] = True
        is_shared = in_left & in_right
        column_by_passage = np.where(is_shared, np.cumsum(is_shared) - 1, -1)

        def build_dense_block(
            n_rows: int, rows: np.ndarray, entries: np.ndarray, columns: range
        ) -> np.ndarray:
            column_idx = column_by_passage[self._passages[entries]] - columns.start
            in_block = (column_idx >= 0) & (column_idx < len(columns))
            weights = np.zeros((n_rows, len(columns)))
            weights[rows[in_block], column_idx[in_block]] = self._weights[
                entries[in_block]
            ]
            return weights

        counts = np.zeros((len(left), len(right)))
        all_columns = range(int(is_shared.sum()))
        for start in all_columns[::_PASSAGE_BATCH_SIZE]:
            columns = all_columns[start : start + _PASSAGE_BATCH_SIZE]
            right_indicator = np.sign(
                build_dense_block(len(right), right_rows, right_entries, columns)
            )
            counts += (
                build_dense_block(len(left), left_rows, left_entries, columns)
                @ right_indicator.T
            )
        return counts

    def distances(self, members: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance from each member to each pivot's shared passages."""
        intersection = self.intersections(members, pivots)
        pivot_sizes = segment_sums(self._weights, self._bounds)[pivots]
        return 1 - intersection / (
            self.sizes[members, None] + pivot_sizes - intersection
        )

    def _entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._bounds[members + 1] - self._bounds[members]
        return np.repeat(np.arange(len(members)), lengths), concat_ranges(
            self._bounds[members], lengths
        )


@dataclass(frozen=True)
class VoronoiCells:
    """Cell assignments for a group of sets. The last cell holds outliers far from every pivot."""

    home: np.ndarray
    in_window: np.ndarray
    in_core: np.ndarray


@dataclass(frozen=True)
class JaccardSpace:
    """A Jaccard metric space in which sets match if their similarity is at least ``percent``."""

    percent: int

    @property
    def radius(self) -> float:
        """The maximum distance between matching sets."""
        return 1 - self.percent / 100

    @property
    def reach(self) -> float:
        """The radius of a pivot's cell, chosen so that its window stays below distance 1."""
        return (1 - self.radius) * 2 / 3

    def pivots(self, sets: ShingleSets, candidates: np.ndarray) -> np.ndarray:
        """Greedily select the most central candidates that are more than ``reach`` apart."""
        distances = sets.distances(candidates, candidates)
        selected = []
        for candidate in np.argsort(distances.sum(axis=0), kind="stable"):
            if (distances[candidate, selected] > self.reach).all():
                selected.append(candidate)
        return candidates[selected]

    def cells(
        self, sets: ShingleSets, members: np.ndarray, pivots: np.ndarray
    ) -> VoronoiCells:
        """Assign each member to its nearest cell and find the cells where it may have a match.

        By the triangle inequality, a set with a match in a cell is within ``reach + radius`` of
        that cell's pivot, and at most ``2 * radius`` further from it than from its nearest pivot.
        Sets within ``radius / 2`` of a pivot form its core and all match each other.
        """
        distances = sets.distances(members, pivots)
        min_distance = distances.min(axis=1)
        window_limit = (
            np.minimum(min_distance + 2 * self.radius, self.reach + self.radius)
            + _EPSILON
        )
        in_outlier_window = min_distance >= self.reach - self.radius - _EPSILON
        return VoronoiCells(
            home=np.where(
                min_distance <= self.reach, distances.argmin(axis=1), len(pivots)
            ),
            in_window=np.column_stack(
                [distances <= window_limit[:, None], in_outlier_window]
            ),
            in_core=min_distance <= self.radius / 2 - _EPSILON,
        )

    def links(
        self, sets: ShingleSets, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each matching ``(left, right)`` pair exactly once, in bounded batches.

        Self-matches are excluded. Regions are recursively split by new pivots for as long as that
        reduces the number of comparisons.
        """
        regions = [(left, right)]
        while regions:
            left, right = regions.pop()
            if (
                len(left) > PIVOT_CANDIDATES
                and len(left) * len(right) > _MAX_LEAF_PAIRS
            ):
                pivots = self.pivots(sets, left[:: -(-len(left) // PIVOT_CANDIDATES)])
                cell_ids = self.cells(sets, left, pivots).home
                in_window = self.cells(sets, right, pivots).in_window
                subregions = [
                    (left[cell_ids == c], right[in_window[:, c]])
                    for c in np.unique(cell_ids)
                ]
                if sum(len(a) * len(b) for a, b in subregions) <= 0.8 * len(left) * len(
                    right
                ):
                    regions += subregions
                    continue
            for start in range(0, len(left), _ROW_BATCH_SIZE):
                yield self._compare(sets, left[start : start + _ROW_BATCH_SIZE], right)

    def _compare(
        self, sets: ShingleSets, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        intersection = sets.intersections(left, right)
        union = sets.sizes[left, None] + sets.sizes[right] - intersection
        rows, columns = np.nonzero(
            (100 * intersection >= self.percent * union) & (left[:, None] != right)
        )
        return left[rows], right[columns]
