"""Merge-on-read tables with one row per key, updated by appending."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.sources.store import Transaction, MergeFunction, Snapshot, Store


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table whose contents are ``fold`` applied to all rows ever merged into it.

    A merge writes only the keys in the incoming batch, so its cost scales with the batch rather
    than the table. Reads combine these deltas. ``fold`` must give the same result however its
    input is split and re-aggregated.
    """

    name: str
    fold: MergeFunction

    @classmethod
    def of_totals(cls, name: str, keys: Sequence[str]) -> MergedTable:
        """Define a table that sums all non-key columns by key."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            value_fields = [column for column in df.schema if column.name not in keys]
            sums = [F.sum(c.name).cast(c.dataType).alias(c.name) for c in value_fields]
            return df.groupBy(*keys).agg(*sums)

        return cls(name, sum_by_key)

    def start_with(self, store: Store, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not already exist in the store."""
        with store.change() as txn:
            if not txn.has(self.name):
                self.merge(txn, df)

    def merge(self, txn: Transaction, df: DataFrame) -> None:
        """Merge a batch into the table, creating the table if needed."""
        txn.append(self.name, df, fold=self.fold)

    def compacted(self, store: Store) -> DataFrame:
        """Compact the table into one folder that any Parquet reader can use; return its rows."""
        with store.change() as txn:
            if len(txn.folders(self.name)) > 1:
                txn.replace(self.name, self.read(txn))
        return self.read(store)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows, one per key."""
        df = snapshot.scan(self.name)
        return self.fold(df) if len(snapshot.folders(self.name)) > 1 else df
