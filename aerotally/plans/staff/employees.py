"""Maintain the employee table from a change feed with late-arriving and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.temporal import SNAPSHOT_TIME, Moment
from aerotally.functions.text import normal_code
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.operators.roster import apply_changes, apply_employee_changes
from aerotally.sources.opening import Source, open_dataset, open_store


def employee_tenure(
    spark: SparkSession, source: Source, *, now: Moment | None = SNAPSHOT_TIME
) -> DataFrame:
    """Each employee's tenure: the month boundaries crossed since their start, whatever the day."""
    dataset = open_dataset(spark, source)
    return dataset.table("employees", "employee_id", "start_dt", "tenure", now=now)


def employee_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 history of each employee's home airport and job.

    The current row has a null ``valid_to``. For changes with the same timestamp, only the one with
    the highest ``change_id`` is kept.
    """
    changes = open_dataset(spark, source).scan("employee_changes")
    job_details = F.struct("home_airport", normal_code("job_code").alias("job_code"))
    versions = changes.groupBy(
        "employee_id", F.col("changed_at").alias("valid_from")
    ).agg(F.max_by(job_details, "change_id").alias("post"))
    return (
        SkewSafeWindow.of(versions, ["employee_id"], ["valid_from"], sized_like=changes)
        .previous(former_post=F.col("post"))
        .where(~F.col("post").eqNullSafe(F.col("former_post")))
        .following(valid_to=F.col("valid_from"))
        .rows()
        .select("employee_id", "valid_from", "valid_to", "post.*")
    )


def upsert_employees(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert the change feed into the stored ``current_employees`` table and return it.

    The feed is split by ``change_id`` range into ``deliveries`` batches, each committed separately,
    so an interruption loses at most one batch. The upsert is idempotent and keeps the latest change
    regardless of arrival order. The store's ``employees`` and roster tables are also updated if
    they exist.
    """
    changes = open_dataset(spark, source).scan("employee_changes")
    store = open_store(spark, store_root)
    min_id, max_id = (
        changes.agg(F.min("change_id"), F.max("change_id")).fillna(0).head()
    )
    ids_per_batch = (max_id - min_id) // deliveries + 1
    for start in range(min_id, max_id + 1, ids_per_batch):
        batch = changes.where(
            F.col("change_id").between(start, min(start + ids_per_batch - 1, max_id))
        )
        with store.change() as txn:
            apply_changes(txn, batch)
    return apply_employee_changes(store)
