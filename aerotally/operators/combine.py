"""Helpers to union DataFrames, explode rows and run Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def explode_events(*events: Mapping[str, Column]) -> Column:
    """Explode each row into one row per mapping, for use in ``select``. Omitted columns are null."""
    names = list(dict.fromkeys(name for event in events for name in event))
    structs = [
        F.struct(*(event.get(n, F.lit(None)).alias(n) for n in names))
        for event in events
    ]
    return F.inline(F.array(*structs))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small tables do not leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
