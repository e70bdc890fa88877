"""A common interface for reading input tables, independent of their storage."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.functions.temporal import SNAPSHOT_TIME, Moment, moment
from aerotally.operators.skew import find_heavy_groups, get_shuffle_partitions
from aerotally.sources.files import StoragePath
from aerotally.sources.layouts import BucketLayout, TimeLayout
from aerotally.sources.schema import (
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    TYPED_INPUTS,
    require_columns,
    get_schema,
)

# These tables are only populated by load jobs, so they may be missing from a source.
OPTIONAL_TABLES = frozenset({"spares", "part_vendors", "licenses", "maintenance_tasks"})
# Columns that order an employee's changes from oldest to newest.
VERSION_COLUMNS = ["changed_at", "change_id"]

# Target on-disk bytes per deduplication task. The data is roughly 30 times larger in memory.
_STORED_BYTES_PER_TASK = 8 << 20


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given ``schema``."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each employee's latest change by ``changed_at``, breaking ties by ``change_id``."""
    version = F.struct(*VERSION_COLUMNS)
    output_cols = [
        "change_id",
        "changed_at",
        *(column.name for column in EMPLOYEES.supplied),
    ]
    return changes.groupBy("employee_id").agg(
        *(F.max_by(c, version).alias(c) for c in output_cols)
    )


class Dataset(ABC):
    """A collection of named tables, read with their declared schemas.

    If the ``employees`` table is missing, it is derived from the ``employee_changes`` feed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table physically exists."""

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read an existing physical table."""

    def _found_schema(self, name: str) -> StructType:
        return self._read(name).schema

    def may_hold_copies(self, name: str) -> bool:
        """Return whether the table may contain duplicate rows."""
        return TYPED_INPUTS[name].redelivered

    def _holder(self, name: str) -> str:
        """Return the name of the physical table that backs ``name``."""
        return (
            EMPLOYEE_CHANGES.name
            if name == EMPLOYEES.name and not self.has(name)
            else name
        )

    def scan(self, name: str) -> DataFrame:
        """Read rows without deduplicating. Use this when duplicates cannot affect the result."""
        if self._holder(name) != name:
            return get_latest_changes(self.scan(EMPLOYEE_CHANGES.name)).select(
                EMPLOYEES.columns
            )
        if self.has(name):
            return self._read(name)
        if name in OPTIONAL_TABLES:
            return create_empty_table(self.spark, get_schema(name))
        raise LookupError(f"{self} has no table {name}")

    def table(
        self, name: str, *columns: str, now: Moment | None = SNAPSHOT_TIME
    ) -> DataFrame:
        """Return deduplicated rows with the given stored or computed columns (default: all stored).

        Deduplication requires a shuffle, so only the key and requested columns are shuffled.
        """
        table_spec = TYPED_INPUTS[name]
        df = self.scan(name)
        output_cols = list(columns) or df.columns
        for column in table_spec.computed.keys() & output_cols:
            df = df.withColumn(column, table_spec.computed[column](moment(now)))
        projected_df = df.select(*dict.fromkeys(table_spec.key + output_cols))
        return self.without_copies(name, projected_df).select(*output_cols)

    def around(
        self, layout: TimeLayout, start: Column | None, end: Column | None
    ) -> DataFrame:
        """Return a table's rows from ``start`` to ``end``, plus any that cannot be pruned."""
        return self.table(layout.of)

    def lookup(
        self, layout: BucketLayout, value: object | None, *columns: str
    ) -> DataFrame:
        """Select ``columns`` from rows whose bucket column equals ``value``, or all rows if None."""
        df = self.table(layout.of, *dict.fromkeys([layout.column, *columns]))
        matched_df = df if value is None else df.where(F.col(layout.column) == value)
        return matched_df.select(*columns)

    def versioned_employees(self) -> DataFrame:
        """Return employees with the ``VERSION_COLUMNS`` of their latest change (null if unknown)."""
        if not self.has(EMPLOYEES.name):
            return get_latest_changes(self.scan(EMPLOYEE_CHANGES.name))
        null_version = {
            c: F.lit(None).cast(EMPLOYEE_CHANGES.schema[c].dataType)
            for c in VERSION_COLUMNS
        }
        return self.scan(EMPLOYEES.name).withColumns(null_version)

    def last_key(self, name: str) -> int | None:
        """Return the table's maximum key if it is known without a scan, otherwise None."""
        return None

    def without_copies(self, name: str, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, which must come from a scan of the table and include its key."""
        if not self.may_hold_copies(name):
            return df
        if num_partitions := self._tasks_for(name):
            # Repartition first, or Spark would buffer every row a task reads or joins in memory.
            df = self._without_crowds(name, df).repartition(num_partitions, *df.columns)
        return df.distinct()

    def gathered(self, layout: BucketLayout, buckets: int, *columns: str) -> DataFrame:
        """Return deduplicated ``columns`` of the layout's table, with few buckets per partition."""
        name = layout.of
        num_partitions = self._tasks_for(layout.of)
        df = self.scan(name).select(*columns)
        df = self._without_crowds(name, df) if num_partitions else df
        return layout.gather(df, buckets, num_partitions, distinct=True)

    def with_computed(self, name: str, now: Moment | None = SNAPSHOT_TIME) -> DataFrame:
        """Return deduplicated rows with all stored columns followed by the computed columns."""
        return self.table(
            name, *self.scan(name).columns, *TYPED_INPUTS[name].computed, now=now
        )

    def keys(self, name: str) -> DataFrame:
        """Return the table's primary keys, which may contain duplicates for a redelivered table."""
        backing_table = self._holder(name)
        keys = self.scan(backing_table).select(*TYPED_INPUTS[name].key)
        return keys if backing_table == name else keys.distinct()

    def verify(self, names: Iterable[str]) -> None:
        """Raise ``SchemaMismatch`` if a named table has a missing column or type mismatch."""
        for name in map(self._holder, names):
            if self.has(name):
                require_columns(name, self._found_schema(name), get_schema(name))

    def _stored_bytes(self, name: str) -> int:
        """Return the table's on-disk size in bytes, or 0 if unknown."""
        return 0

    def _tasks_for(self, name: str) -> int | None:
        """Return the partition count the table needs, or None if a default shuffle is enough."""
        num_partitions = self._stored_bytes(name) // _STORED_BYTES_PER_TASK + 1
        min_partitions = min(
            get_shuffle_partitions(self.spark),
            self.spark.sparkContext.defaultParallelism,
        )
        return num_partitions if num_partitions > min_partitions else None

    def _without_crowds(self, name: str, df: DataFrame) -> DataFrame:
        """Deduplicate only the hot keys in ``df``, whose duplicates would overload a single task."""
        key = TYPED_INPUTS[name].key
        if not (hot_key_hashes := find_heavy_groups(self.scan(name), key)):
            return df
        is_hot_key = F.xxhash64(*key).isin(hot_key_hashes)
        return df.where(~is_hot_key).union(df.where(is_hot_key).distinct())


class Extract(Dataset):
    """A dataset backed by a folder with one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder)

    def __str__(self) -> str:
        return f"the extract in {self.folder}"

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return StoragePath(self.spark, self.path(name)).exists()

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(get_schema(name)).parquet(self.path(name))

    def _found_schema(self, name: str) -> StructType:
        # With an explicit schema Spark reads missing columns as null, so infer it from the files.
        return self.spark.read.parquet(self.path(name)).schema

    def _stored_bytes(self, name: str) -> int:
        return StoragePath(self.spark, self.path(name)).size()


class Frames(Dataset):
    """A dataset backed by caller-supplied DataFrames, such as catalog tables.

    Each DataFrame must have its declared columns, in any order. Extra columns are ignored.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        super().__init__(spark)
        self._tables = dict(tables)
        self.verify(self._tables)

    def __str__(self) -> str:
        return f"the dataset of {sorted(self._tables)}"

    def has(self, name: str) -> bool:
        return name in self._tables

    def _read(self, name: str) -> DataFrame:
        return self._tables[name].select(get_schema(name).names)

    def _found_schema(self, name: str) -> StructType:
        return self._tables[name].schema


class OverlayDataset(Dataset):
    """A dataset that reads tables from ``top`` and falls back to ``base`` for missing ones."""

    def __init__(self, top: Dataset, base: Dataset) -> None:
        super().__init__(top.spark)
        self._top, self._base = top, base

    def __str__(self) -> str:
        return f"{self._top} over {self._base}"

    def has(self, name: str) -> bool:
        return self._layer(name).has(name)

    def around(
        self, layout: TimeLayout, start: Column | None, end: Column | None
    ) -> DataFrame:
        return self._layer(layout.of).around(layout, start, end)

    def lookup(
        self, layout: BucketLayout, value: object | None, *columns: str
    ) -> DataFrame:
        return self._layer(layout.of).lookup(layout, value, *columns)

    def versioned_employees(self) -> DataFrame:
        return self._layer(self._holder(EMPLOYEES.name)).versioned_employees()

    def last_key(self, name: str) -> int | None:
        return self._layer(name).last_key(name)

    def _read(self, name: str) -> DataFrame:
        return self._layer(name)._read(name)

    def may_hold_copies(self, name: str) -> bool:
        return self._layer(name).may_hold_copies(name)

    def _stored_bytes(self, name: str) -> int:
        return self._layer(name)._stored_bytes(name)

    def _layer(self, name: str) -> Dataset:
        return self._top if self._top.has(name) else self._base
