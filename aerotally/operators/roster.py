"""Apply employee change records to the employee table and the maintenance roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.text import normal_code
from aerotally.sources.dataset import get_latest_changes
from aerotally.sources.merged import MergedTable
from aerotally.sources.schema import (
    EMPLOYEES,
    ENTRY_LEVEL,
    MAINTENANCE_JOB,
    MAINTENANCE_WORKERS,
)
from aerotally.sources.store import MERGED_CHANGES, Transaction, Store

ROSTER_TABLE = MAINTENANCE_WORKERS.name


def filter_maintenance_employees(employees: DataFrame) -> DataFrame:
    """Return the employee rows, current or historical, with the maintenance job code."""
    return employees.where(normal_code("job_code") == MAINTENANCE_JOB)


def build_missing_roster_rows(employees: DataFrame, roster: DataFrame) -> DataFrame:
    """Build an entry-level roster row for each maintenance employee not yet on the roster."""
    candidates = (
        filter_maintenance_employees(employees).select("employee_id").distinct()
    )
    missing = candidates.join(roster, "employee_id", "left_anti")
    return missing.withColumn("maintenance_level", F.lit(ENTRY_LEVEL).cast("smallint"))


def enrol(draft: Transaction, employees: DataFrame) -> None:
    """Append missing workers to the roster. This is insert-only, so replays are idempotent."""
    draft.append(
        ROSTER_TABLE, build_missing_roster_rows(employees, draft.scan(ROSTER_TABLE))
    )


def with_added_flag(roster: DataFrame, previous_roster: DataFrame) -> DataFrame:
    """Add an ``added`` flag that is true for workers absent from ``previous_roster``."""
    existing = previous_roster.select("employee_id", F.lit(False).alias("added"))
    return roster.join(existing, "employee_id", "left").fillna({"added": True})


def current_employees(changes: DataFrame) -> DataFrame:
    """Return the latest change for each employee, with the job code normalized."""
    return get_latest_changes(changes).withColumn("job_code", normal_code("job_code"))


# Retains ``changed_at`` and ``change_id`` so that a late-arriving change cannot overwrite a newer one.
CURRENT_EMPLOYEES = MergedTable(MERGED_CHANGES, current_employees)


def apply_changes(draft: Transaction, changes: DataFrame) -> None:
    """Merge a batch of changes and update the roster, if present, in the same transaction.

    Changes newer than the stored rows are immediately visible to readers of ``employees``.
    """
    CURRENT_EMPLOYEES.merge(draft, changes)
    if draft.has(ROSTER_TABLE):
        enrol(draft, changes)


def apply_employee_changes(store: Store) -> DataFrame:
    """Write the merged changes into ``employees``, if the store has it, to avoid merge-on-read.

    Returns the compacted ``current_employees``, updated with any newer stored rows.
    """
    with store.change() as draft:
        if draft.has(EMPLOYEES.name) and draft.has_unsettled_changes():
            all_employees = draft.versioned_employees()
            draft.replace(
                MERGED_CHANGES,
                current_employees(all_employees.dropna(subset="change_id")),
            )
            draft.replace_employees(all_employees, settled=True)
    return CURRENT_EMPLOYEES.compacted(store)
