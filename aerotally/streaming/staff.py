"""Tables maintained from the employee change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerotally.operators.loading import copy_missing_tables
from aerotally.operators.roster import (
    CURRENT_EMPLOYEES,
    ROSTER_TABLE,
    apply_changes,
    enrol,
    with_added_flag,
    apply_employee_changes,
)
from aerotally.sources.dataset import Dataset
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.store import Store
from aerotally.streaming.runtime import (
    DEFAULT_BATCHES,
    create_empty_batch,
    start_store_sink,
    read_table_stream,
)


def start_roster_stream(
    changes: DataFrame, dataset: Dataset, store: Store, every: str | None = None
) -> StreamingQuery:
    """Add employees with a maintenance job in any change to the roster, seeded from ``dataset``."""
    with store.change() as txn:
        copy_missing_tables(txn, dataset, [ROSTER_TABLE])
    return start_store_sink(changes, store, ROSTER_TABLE, enrol, every)


def start_current_employees_stream(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each employee's latest change into ``current_employees``, regardless of arrival order.

    If the store contains ``employees``, reports see each change as soon as its batch is committed.
    """
    CURRENT_EMPLOYEES.start_with(store, create_empty_batch(changes))
    return start_store_sink(
        changes, store, CURRENT_EMPLOYEES.name, apply_changes, every
    )


def stream_maintenance_workers(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the maintenance roster from the employee change stream.

    Returns the stored roster, with ``added`` flagging workers who are not in the source roster.
    """
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    changes = read_table_stream(
        dataset, "employee_changes", store, "roster_feed", batches
    )
    start_roster_stream(changes, dataset, store).awaitTermination()
    return with_added_flag(store.table(ROSTER_TABLE), dataset.table(ROSTER_TABLE))


def stream_employee_upsert(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert streamed changes, including late and duplicate ones, and return current employees."""
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    changes = read_table_stream(
        dataset, "employee_changes", store, "employee_feed", batches
    )
    start_current_employees_stream(changes, store).awaitTermination()
    return apply_employee_changes(store)
