"""Resolve the paths passed to jobs into datasets and stores."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import SparkSession

from aerotally.sources.dataset import Dataset, Extract
from aerotally.sources.files import StoragePath
from aerotally.sources.scratch import create_scratch_folder
from aerotally.sources.store import MANIFEST_FOLDER, Store

Source = str | PathLike | Dataset


def open_dataset(spark: SparkSession, source: Source) -> Dataset:
    """Open ``source``, which may be an extract folder, a store root or an existing dataset."""
    if isinstance(source, Dataset):
        return source
    if StoragePath(spark, f"{source}/{MANIFEST_FOLDER}").exists():
        return Store(spark, str(source))
    return Extract(spark, str(source))


def open_store(spark: SparkSession, root: str | None) -> Store:
    """Open the store at ``root`` or, if omitted, a temporary one removed on application exit."""
    return Store(spark, str(root or create_scratch_folder(spark, "trial")))
