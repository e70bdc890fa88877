"""Materialize intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerotally.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="aerotally-"))
    return context.getCheckpointDir()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "aerotally")
    folder.remove_on_exit()
    return str(folder)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a temporary folder on shared storage that is removed on application exit."""
    return ManagedFolder(
        spark, _get_session_folder(spark, get_checkpoint_folder(spark)), label
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the
    result only when it is small.
    """
    folder = create_scratch_folder(df.sparkSession, "rows")
    df.write.parquet(str(folder))
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(str(folder))
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in a single Spark job."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of `materialize`. They must not be read afterwards."""
    for df in dfs:
        _table_folders.pop(df).remove()
