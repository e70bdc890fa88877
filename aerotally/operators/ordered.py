"""Skew-safe window functions over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.operators.skew import find_heavy_groups, get_shuffle_partitions
from aerotally.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class _MergeableAggregate:
    """An aggregate that can be computed by merging partial results from consecutive slices."""

    over_frame: Callable[[Column], Column]
    of_slice: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


_SUM = _MergeableAggregate(
    F.sum, F.sum, lambda partial, carry: F.coalesce(partial + carry, partial, carry)
)
_MIN = _MergeableAggregate(F.min, F.min, F.least)


@dataclass(frozen=True)
class SkewSafeWindow:
    """Builder for running aggregates over rows partitioned by ``keys`` and sorted by ``order``.

    A standard window processes each group in one task, which fails when a single plane, hub or
    placeholder passenger accounts for much of a table. Here, only non-skewed groups use a standard
    window. Skewed groups are range-partitioned into slices; each slice is windowed separately and
    then merged with one carry row that aggregates the preceding slices.

    Keys must not be null, and ``order`` must be unique within a group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    _ordinary: DataFrame | None
    _sliced: DataFrame | None
    _has_task_per_slice: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> SkewSafeWindow:
        """Create a window over ``df``. With no keys, all rows form a single group.

        Skewed groups are detected by sampling ``df``. If it is expensive to compute, pass a
        cheaper DataFrame with about the same number of rows per key as ``sized_like``.
        """
        keys, order = tuple(keys), tuple(order)
        if not keys:
            return cls(keys, order, None, _slice(df, order))
        skewed_hashes = find_heavy_groups(
            df if sized_like is None else sized_like, keys
        )
        if not skewed_hashes:
            return cls(keys, order, df, None)
        is_skewed = F.xxhash64(*keys).isin(skewed_hashes)
        return cls(
            keys, order, df.where(~is_skewed), _slice(df.where(is_skewed), keys + order)
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        if self._sliced is None:
            return self._ordinary
        sliced = self._sliced.drop(_SLICE_COLUMN)
        return sliced if self._ordinary is None else self._ordinary.unionByName(sliced)

    def where(self, condition: Column) -> SkewSafeWindow:
        """Filter rows. Dropped rows are excluded from subsequent window frames."""
        return self._apply(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def running_sum(self, **values: Column) -> SkewSafeWindow:
        """Add the sum of each value from the group's first row through the current row."""
        return self._scan(values, _SUM, Window.currentRow, backwards=False)

    def remaining_sum(self, **values: Column) -> SkewSafeWindow:
        """Add the sum of each value from the current row through the group's last row."""
        return self._scan(values, _SUM, Window.currentRow, backwards=True)

    def last_known(self, **values: Column) -> SkewSafeWindow:
        """Forward-fill each value from the last non-null row, including the current row."""
        return self._nearest(values, Window.currentRow, backwards=False)

    def previous(self, **values: Column) -> SkewSafeWindow:
        """Add each value from the nearest preceding row where it is not null."""
        return self._nearest(values, -1, backwards=False)

    def following(self, **values: Column) -> SkewSafeWindow:
        """Add each value from the nearest following row where it is not null."""
        return self._nearest(values, -1, backwards=True)

    def least_previous(self, **values: Column) -> SkewSafeWindow:
        """Add the minimum of each value over all preceding rows."""
        return self._scan(values, _MIN, -1, backwards=False)

    def least_following(self, **values: Column) -> SkewSafeWindow:
        """Add the minimum of each value over all following rows."""
        return self._scan(values, _MIN, -1, backwards=True)

    def _nearest(
        self, values: dict[str, Column], frame_end: int, backwards: bool
    ) -> SkewSafeWindow:
        last_by = F.min_by if backwards else F.max_by
        aggregate = _MergeableAggregate(
            lambda value: F.last(value, ignorenulls=True),
            lambda value: last_by(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            ),
            F.coalesce,
        )
        return self._scan(values, aggregate, frame_end, backwards)

    def _scan(
        self,
        values: dict[str, Column],
        aggregate: _MergeableAggregate,
        frame_end: int,
        backwards: bool,
    ) -> SkewSafeWindow:
        # Look ahead by reversing the sort order, because Spark takes quadratic time to evaluate
        # a frame that ends at UNBOUNDED FOLLOWING.
        direction = F.desc if backwards else F.asc

        def build_window_columns(partition_keys: Sequence[str]) -> dict[str, Column]:
            window = Window.partitionBy(*partition_keys).orderBy(
                *map(direction, self.order)
            )
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: aggregate.over_frame(value).over(frame)
                for name, value in values.items()
            }

        def scan_slices(df: DataFrame) -> DataFrame:
            slice_keys = [*self.keys, _SLICE_COLUMN]
            carry_columns = {name: f"_carried_{name}" for name in values}
            preceding_slices = (
                Window.partitionBy(*self.keys)
                .orderBy(direction(_SLICE_COLUMN))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            carry_df = (
                df.groupBy(*slice_keys)
                .agg(
                    *(
                        aggregate.of_slice(values[name]).alias(carry_columns[name])
                        for name in values
                    )
                )
                .withColumns(
                    {
                        c: aggregate.over_frame(F.col(c)).over(preceding_slices)
                        for c in carry_columns.values()
                    }
                )
            )
            if not self._has_task_per_slice:
                # The window's own hash partitioning would assign several slices to the same task.
                df = df.repartitionById(
                    get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN
                )
            # Safe to broadcast: at most one row per skewed group plus one per slice, both bounded.
            return (
                df.withColumns(build_window_columns(slice_keys))
                .join(F.broadcast(carry_df), slice_keys)
                .withColumns(
                    {
                        n: aggregate.merge(F.col(n), F.col(c))
                        for n, c in carry_columns.items()
                    }
                )
                .drop(*carry_columns.values())
            )

        result = self._apply(
            lambda df: df.withColumns(build_window_columns(self.keys)), scan_slices
        )
        return replace(result, _has_task_per_slice=True)

    def _apply(
        self,
        transform_ordinary: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> SkewSafeWindow:
        return replace(
            self,
            _ordinary=(
                None if self._ordinary is None else transform_ordinary(self._ordinary)
            ),
            _sliced=None if self._sliced is None else transform_sliced(self._sliced),
        )


def _slice(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows into numbered slices of roughly equal size, one per task."""
    num_slices = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_slices, *order).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    # Range bounds are resampled on every evaluation, so materialize to keep slice ids stable.
    return materialize(partitioned)
