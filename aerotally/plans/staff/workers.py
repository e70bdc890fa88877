"""Backfill and sync the maintenance worker roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotally.operators.loading import copy_missing_tables
from aerotally.operators.roster import (
    ROSTER_TABLE,
    enrol,
    filter_maintenance_employees,
    with_added_flag,
    build_missing_roster_rows,
)
from aerotally.sources.dataset import Dataset
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.store import Store


def maintenance_employees(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees whose current job is maintenance."""
    return filter_maintenance_employees(open_dataset(spark, source).table("employees"))


def unenrolled_workers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows that ``backfill_maintenance_workers`` would insert, as a dry run."""
    dataset = open_dataset(spark, source)
    return build_missing_roster_rows(
        dataset.table("employees"), dataset.table(ROSTER_TABLE)
    )


def backfill_maintenance_workers(
    spark: SparkSession, source: Source, *, store_root: str | None = None
) -> DataFrame:
    """Add any missing current maintenance employees to the roster at level 1.

    Returns the stored roster, with ``added`` flagging workers absent from the source roster.
    The backfill is idempotent.
    """
    dataset = open_dataset(spark, source)
    return _update_roster(
        open_store(spark, store_root), dataset, dataset.scan("employees")
    )


def sync_maintenance_workers(
    spark: SparkSession, source: Source, *, store_root: str | None = None
) -> DataFrame:
    """Add employees with a maintenance job in any insert or update to the roster at level 1.

    A later job change does not remove them. Returns the stored roster, with ``added`` flagging
    workers absent from the source roster. Replaying changes is idempotent.
    """
    dataset = open_dataset(spark, source)
    return _update_roster(
        open_store(spark, store_root), dataset, dataset.scan("employee_changes")
    )


def _update_roster(store: Store, dataset: Dataset, employees: DataFrame) -> DataFrame:
    source_roster = dataset.table(ROSTER_TABLE)
    with store.change() as txn:
        copy_missing_tables(txn, dataset, [ROSTER_TABLE])
        enrol(txn, employees)
    return with_added_flag(store.table(ROSTER_TABLE), source_roster)
