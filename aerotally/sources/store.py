"""Transactional table storage: plain Parquet folders and a manifest listing the current ones.

Every write goes to a new folder. One small manifest then commits all writes of a transaction
atomically, so a job that fails midway leaves the existing tables unchanged. A store supports one
writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from aerotally.sources.dataset import (
    VERSION_COLUMNS,
    Dataset,
    create_empty_table,
    get_latest_changes,
)
from aerotally.sources.files import STORE_CODEC, StoragePath, ManagedFolder
from aerotally.sources.layouts import LAYOUTS, BucketLayout, Layout, TimeLayout
from aerotally.sources.schema import EMPLOYEE_CHANGES, EMPLOYEES, require_columns

MANIFEST_FOLDER = "_manifests"
TABLE_FOLDER = "tables"
FOLDERS_PER_MERGE = 32

# Tables holding the employee changes merged into a store, and the version of each stored employee.
MERGED_CHANGES = "current_employees"
EMPLOYEE_VERSIONS = "employee_versions"

_log = logging.getLogger(__name__)
_made_in_this_run: dict[str, ManagedFolder] = {}

MergeFunction = Callable[[DataFrame], DataFrame]
TableWriter = Callable[[DataFrame, str], None]


class IncompletePurgeError(RuntimeError):
    """Raised when a commit succeeded but data it had to purge remains in an earlier run's files."""

    def __init__(self, description: str, folders: Sequence[str]) -> None:
        self.folders = list(folders)
        super().__init__(
            f"the store no longer uses these folders of earlier runs, but they hold {description}; "
            f"delete them and run the job again: {', '.join(folders)}"
        )


class Snapshot(Dataset):
    """A view of a store's tables as of one manifest."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, Any]
    ) -> None:
        super().__init__(spark)
        self.root = root
        self._manifest = manifest

    def __str__(self) -> str:
        return f"the store in {self.root}"

    def names(self) -> list[str]:
        """Return the sorted names of all tables in the store."""
        return sorted(self._manifest["tables"])

    def originals(self) -> list[str]:
        """Return the names of the tables that are not layouts of another table in the store."""
        return [
            n for n in self.names() if n not in LAYOUTS or not self.has(LAYOUTS[n].of)
        ]

    def has(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def schema(self, name: str) -> StructType:
        """Return the table's schema as of its creation or last overwrite."""
        return StructType.fromJson(self._manifest["tables"][name]["schema"])

    def folders(self, name: str, label: str = "") -> list[str]:
        """Return the table's Parquet folders, optionally filtered by a ``label`` prefix."""
        entry = self._manifest["tables"].get(name, {})
        folders_by_owner = {**entry.get("shared", {}), name: entry.get("folders", [])}
        return [
            f"{self._home(owner)}/{folder}"
            for owner, folders in folders_by_owner.items()
            for folder in folders
            if folder.startswith(label)
        ]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as a stream's progress."""
        return self._manifest["notes"].get(name, default)

    def appended(
        self, name: str, label: str, extra: Sequence[StructField] = ()
    ) -> DataFrame:
        """Return the rows appended under ``label``, plus ``extra`` columns written with them."""
        return self._rows_in(
            self.folders(name, label), StructType([*self.schema(name), *extra])
        )

    def parts_of(self, layout: Layout) -> int | None:
        """Return the number of buckets or files configured for a layout."""
        return self.note(f"parts:{layout.name}")

    def around(
        self, layout: TimeLayout, first: Column | None, last: Column | None
    ) -> DataFrame:
        if self.has(layout.name):
            return layout.around(self, first, last)
        return super().around(layout, first, last)

    def lookup(
        self, layout: BucketLayout, value: object | None, *columns: str
    ) -> DataFrame:
        if not self.has(layout.name):
            return super().lookup(layout, value, *columns)
        df = self.scan(layout.name) if value is None else layout.lookup(self, value)
        return df.select(*columns)

    def has_unsettled_changes(self) -> bool:
        """Return whether ``employees`` has pending changes that must be merged on read."""
        return self.note(MERGED_CHANGES, []) != self.folders(MERGED_CHANGES)

    def versioned_employees(self) -> DataFrame:
        versions_df = create_empty_table(self.spark, EMPLOYEE_CHANGES.schema).select(
            "employee_id", *VERSION_COLUMNS
        )
        if self.has(EMPLOYEE_VERSIONS):
            versions_df = self.scan(EMPLOYEE_VERSIONS)
        stored_df = self.appended(EMPLOYEES.name, "").join(
            versions_df, "employee_id", "left"
        )
        if self.has_unsettled_changes():
            return get_latest_changes(
                stored_df.unionByName(self._changes_unlike(versions_df))
            )
        return stored_df

    def last_key(self, name: str) -> int | None:
        if not self.has(name) or (
            name == EMPLOYEES.name and self.has_unsettled_changes()
        ):
            return None
        return self._manifest["tables"][name].get("last_key")

    def verify(self, names: Iterable[str]) -> None:
        """Do nothing, since a store's tables are validated on write."""

    def _read(self, name: str) -> DataFrame:
        if name == EMPLOYEES.name and self.has_unsettled_changes():
            return self.versioned_employees().select(EMPLOYEES.columns)
        return self.appended(name, label="")

    def _rows_in(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _changes_unlike(self, versions_df: DataFrame) -> DataFrame:
        return self.scan(MERGED_CHANGES).join(
            versions_df, ["employee_id", *VERSION_COLUMNS], "left_anti"
        )

    def may_hold_copies(self, name: str) -> bool:
        return False

    def _home(self, name: str) -> str:
        return f"{self.root}/{TABLE_FOLDER}/{name}"


class Transaction(Snapshot):
    """An open transaction. It reads its own writes, which others cannot see until it commits.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.spark, base.root, deepcopy(base._manifest))
        self._written: list[ManagedFolder] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        writer: TableWriter | None = None,
        buckets: int | None = None,
        arranged_as: str | None = None,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Pass ``buckets`` if ``df`` is already partitioned into that many buckets of the table's
        layout, so that writing the layout does not shuffle it again. If ``arranged_as`` also names
        that layout, the table and layout share files and the data is written only once.
        """
        writer = writer or _get_shared_writer(arranged_as, buckets)
        self._manifest["tables"][name] = {
            "schema": df.schema.jsonValue(),
            "folders": [self._write(name, df, "whole", writer)],
            "buckets": buckets,
            "arranged_as": arranged_as,
        }
        self._renew_layouts(name)

    def replace_employees(self, versioned_df: DataFrame, settled: bool = False) -> None:
        """Overwrite employees and their versions. ``settled`` marks all merged changes applied."""
        versioned_df = versioned_df.persist()
        try:
            self.replace(EMPLOYEES.name, versioned_df.select(EMPLOYEES.columns))
            self.replace(
                EMPLOYEE_VERSIONS, versioned_df.select("employee_id", *VERSION_COLUMNS)
            )
        finally:
            versioned_df.unpersist()
        self.set_note(MERGED_CHANGES, self.folders(MERGED_CHANGES) if settled else [])

    def arrange(
        self, layout: Layout, df: DataFrame | None, num_parts: int | None
    ) -> None:
        """Build a layout from ``df``, or its base table if None. Later writes keep it in sync."""
        self.set_note(f"parts:{layout.name}", num_parts)
        if df is None:
            self._renew(layout)
        else:
            self.replace(layout.name, df)

    def append(
        self,
        name: str,
        df: DataFrame,
        label: str = "added",
        fold: MergeFunction = lambda df: df,
    ) -> DataFrame:
        """Append ``fold(df)``, creating the table if needed, and return the written rows.

        Columns outside the table's schema stay in the files, where ``appended`` can read them. Once
        a label has ``FOLDERS_PER_MERGE`` folders, they are compacted into one under a longer label.
        This tiered compaction keeps a stream's folder count low and limits write amplification.
        """
        df = fold(df)
        entry = {"schema": df.schema.jsonValue(), "folders": []}
        entry = self._manifest["tables"].setdefault(name, entry)
        require_columns(name, df.schema, self.schema(name))
        entry["folders"].append(self._write(name, df, label))
        entry.pop("last_key", None)

        read_parquet = self.spark.read.schema(df.schema).parquet
        tier_folders = self.folders(name, f"{label}-")
        written_df = read_parquet(tier_folders[-1])
        for layout_name in self._layouts_of(name):
            self.append(layout_name, written_df.select(self.schema(name).names))
        while len(tier_folders) >= FOLDERS_PER_MERGE:
            entry["folders"] = [
                f for f in entry["folders"] if not f.startswith(f"{label}-")
            ]
            label += "_merged"
            entry["folders"].append(
                self._write(name, fold(read_parquet(*tier_folders)), label)
            )
            tier_folders = self.folders(name, f"{label}-")
        return written_df

    def rewrite(self, name: str, transform: MergeFunction) -> None:
        """Write a new version of the table by applying a row-wise ``transform``.

        Appended rows keep their label and the extra columns that were written with them.
        """
        buckets = self._buckets_of(name)
        arranged_as = self._arranged_as(name)

        def rewrite_label(label: str) -> str:
            if label == "whole" and (
                writer := _get_shared_writer(arranged_as, buckets)
            ):
                return self._write(
                    name, transform(self.appended(name, "whole-")), label, writer
                )
            df = self.spark.read.parquet(*self.folders(name, f"{label}-"))
            return self._write(name, transform(df), label)

        labels = {
            folder.rpartition("-")[0]
            for folder in self._manifest["tables"][name]["folders"]
        }
        self._manifest["tables"][name] = {
            "schema": transform(self.scan(name)).schema.jsonValue(),
            "folders": [rewrite_label(label) for label in sorted(labels)],
            "buckets": buckets,
            "arranged_as": arranged_as,
        }
        self._renew_layouts(name)

    def rewrite_columns(
        self, name: str, column_exprs: Mapping[str, Column], drop: Sequence[str] = ()
    ) -> None:
        """Write a new version of the table with columns added, recomputed or dropped."""
        self.rewrite(name, lambda df: df.withColumns(dict(column_exprs)).drop(*drop))

    def set_last_key(self, name: str, key: int) -> None:
        """Record the table's maximum key. The next write to the table invalidates it."""
        self._manifest["tables"][name]["last_key"] = key

    def drop(self, name: str) -> None:
        """Drop a table from the manifest if it exists, without deleting its files."""
        self._manifest["tables"].pop(name, None)

    def set_note(self, name: str, value: Any) -> None:
        """Set a JSON-serializable metadata value to commit with this transaction."""
        self._manifest["notes"][name] = value

    def _layouts_of(self, name: str) -> list[str]:
        return [
            key
            for key, layout in LAYOUTS.items()
            if layout.of == name and self.has(key)
        ]

    def _renew_layouts(self, name: str) -> None:
        for layout_name in self._layouts_of(name):
            self._renew(LAYOUTS[layout_name])

    def _renew(self, layout: Layout) -> None:
        """Rebuild a layout from its base table.

        Pre-partitioned rows skip the shuffle, and files already in the layout are shared.
        """
        name, num_parts = layout.of, self.parts_of(layout)
        if isinstance(layout, BucketLayout) and self._buckets_of(name) == num_parts:
            base_folders = self.folders(name, "whole-")
            schema = self.schema(name)
            appended_df = self._rows_in(
                [f for f in self.folders(name) if f not in base_folders], schema
            )
            df = layout.gather(appended_df, num_parts)
            writer = partial(layout.save_gathered, buckets=num_parts)
            if self._arranged_as(name) == layout.name:
                self.replace(layout.name, df, writer)
                shared_folders = [folder.rpartition("/")[2] for folder in base_folders]
                self._manifest["tables"][layout.name]["shared"] = {name: shared_folders}
            else:
                self.replace(
                    layout.name, self._rows_in(base_folders, schema).union(df), writer
                )
        else:
            self.replace(layout.name, self.scan(name))

    def _buckets_of(self, name: str) -> int | None:
        return self._manifest["tables"][name].get("buckets")

    def _arranged_as(self, name: str) -> str | None:
        return self._manifest["tables"][name].get("arranged_as")

    def _write(
        self, name: str, df: DataFrame, label: str, writer: TableWriter | None = None
    ) -> str:
        folder = ManagedFolder(self.spark, self._home(name), label)
        self._written.append(folder)
        _made_in_this_run[str(folder)] = folder
        _log.info("writing %s", folder)
        if writer:
            writer(df, str(folder))
        elif layout := LAYOUTS.get(name):
            layout.save(df, str(folder), self.parts_of(layout))
        else:
            df.write.parquet(str(folder), compression=STORE_CODEC)
        return folder.name

    def _discard(self) -> None:
        for folder in self._written:
            folder.remove()


class Store(Snapshot):
    """The committed tables under ``root``, as of opening or the last transaction or refresh."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        location = StoragePath(spark, root)
        super().__init__(spark, str(location), {"tables": {}, "notes": {}})
        self._manifests = location / MANIFEST_FOLDER
        self.version = 0
        if latest_manifest := self._manifests.last_child("*.json"):
            self._load(int(latest_manifest.removesuffix(".json")))

    def refresh(self) -> None:
        """Load the latest committed version of the store."""
        version = self.version
        while self._manifest_file(version + 1).exists():
            version += 1
        self._load(version)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or rolls back if the block fails.

        Raises ``FileExistsError`` if a concurrent transaction committed first.
        """
        self.refresh()
        txn = Transaction(self)
        base_manifest = self._manifest
        version = self.version + 1
        try:
            yield txn
        except Exception:
            txn._discard()
            raise
        if txn._manifest != base_manifest:
            self._manifest_file(version).create_text(json.dumps(txn._manifest))
            self._manifest, self.version = txn._manifest, version
            _log.info("published version %d of %s", version, self)

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders left by superseded versions and interrupted jobs.

        They are not deleted automatically, since a reader may still be using one. Clean them up
        only while no transaction is running.
        """
        tables_path = StoragePath(self.spark, self.root) / TABLE_FOLDER
        existing_folders = {
            f"{self._home(name)}/{folder}"
            for name in tables_path.children()
            for folder in (tables_path / name).children()
        }
        return sorted(
            existing_folders.difference(*(self.folders(name) for name in self.names()))
        )

    def retire(self, predicate: Callable[[str], bool]) -> list[str]:
        """Delete matching unused folders written by this run, and return the other matches."""
        remaining_folders = []
        for folder in filter(predicate, self.unused_folders()):
            if managed_folder := _made_in_this_run.pop(folder, None):
                managed_folder.remove()
            else:
                remaining_folders.append(folder)
        return remaining_folders

    def _manifest_file(self, version: int) -> StoragePath:
        return self._manifests / f"{version:012d}.json"

    def _load(self, version: int) -> None:
        if version != self.version:
            self._manifest = json.loads(self._manifest_file(version).read_text())
            self.version = version


def _get_shared_writer(
    layout_name: str | None, buckets: int | None
) -> TableWriter | None:
    return (
        partial(LAYOUTS[layout_name].save_shared, buckets=buckets)
        if layout_name
        else None
    )
