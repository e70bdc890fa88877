"""Earliest start times for tasks that must wait for earlier tasks on shared resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.ordered import SkewSafeWindow
from aerotally.operators.skew import skewed_join
from aerotally.sources.scratch import materialize, materialize_and_count, release


def compute_earliest_starts(task_resources: DataFrame) -> DataFrame:
    """Return the earliest ``start`` of every ``task`` that is not fixed.

    Each row of ``task_resources`` maps a task to a required ``resource``, with the task's
    ``planned`` start and positive ``duration`` as intervals. Each resource runs its tasks in order
    of planned start and task id. Tasks with ``is_fixed`` start as planned and precede all others.

    Each iteration propagates delays through the full queue of every resource affected by the
    previous one, so the iteration count depends on how often a dependency chain switches resource,
    not on how many tasks it contains.
    """
    task_resources = materialize(task_resources)
    latest_end = F.max(F.col("planned") + F.col("duration")).alias("free_from")
    availability = task_resources.where("is_fixed").groupBy("resource").agg(latest_end)
    pending_tasks = skewed_join(
        task_resources.where("NOT is_fixed"), availability, "resource", "left"
    )
    window_args = (["resource"], ["planned", "task"], task_resources)
    queues = materialize(
        SkewSafeWindow.of(pending_tasks, *window_args)
        .running_sum(through=F.col("duration"))
        .rows()
        .selectExpr(
            *("resource", "planned", "task"),
            "through - duration AS work_before",
            "greatest(planned, free_from) AS ready",
        )
    )
    initial_starts = queues.groupBy("task").agg(
        F.max("ready").alias("start"), F.lit(True).alias("moved")
    )
    starts, changed_count = materialize_and_count(initial_starts, F.col("moved"))
    while changed_count:
        schedule = queues.join(starts, "task")
        affected_resources = schedule.where("moved").select("resource").distinct()
        # A task cannot start before any predecessor's start plus the total duration of the tasks
        # from that predecessor up to, but excluding, this one.
        delayed_starts = (
            SkewSafeWindow.of(
                skewed_join(schedule, affected_resources, "resource", "left_semi"),
                *window_args,
            )
            .least_previous(head_start=F.col("work_before") - F.col("start"))
            .rows()
            .where("work_before - head_start > start")
            .groupBy("task")
            .agg(F.max(F.col("work_before") - F.col("head_start")).alias("pushed"))
        )
        updated_starts = starts.join(delayed_starts, "task", "left").selectExpr(
            "task", "coalesce(pushed, start) AS start", "pushed IS NOT NULL AS moved"
        )
        previous_starts, (starts, changed_count) = starts, materialize_and_count(
            updated_starts, F.col("moved")
        )
        release(previous_starts)
    release(task_resources, queues)
    return starts.drop("moved")
