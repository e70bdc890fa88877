"""Helpers for running Python on executors: code shipping, batch size limits and file access."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import aerotally
from aerotally.llm.tables import valid_utf8_text
from aerotally.operators.skew import get_shuffle_partitions
from aerotally.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 1_900_000
_PACKAGE_ARCHIVE = "aerotally-tasks.zip"


@cache
def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size unless already configured."""
    # Several copies of each batch are held off-heap, in both the JVM and Python.
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    if any(path.endswith(_PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(aerotally.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = create_scratch_folder(spark, "code") / _PACKAGE_ARCHIVE
    archive_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(str(archive_path))


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **options
) -> DataFrame:
    """Apply ``func(batches, **options)`` to the Arrow batches of each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches, **options)
        _release_memory()

    prepare_executors(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    n_groups: int,
    func: Callable[..., Batches],
    schema: str,
    **options,
) -> DataFrame:
    """Apply ``func(group_id, batches, **options)`` to each of ``n_groups`` groups.

    Column ``key`` holds the integer group ID. Groups are assigned to partitions round-robin and
    each task processes one at a time, so they can be sized to fit in memory regardless of the
    number of shuffle partitions.
    """

    def process_groups(batches: Batches) -> Batches:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_by_sorted_key(batch, batch[key].to_numpy())
        )
        for group_id, group_chunks in groupby(
            chunks, lambda chunk: chunk[key][0].as_py()
        ):
            yield from func(
                group_id, (chunk.drop_columns(key) for chunk in group_chunks), **options
            )

    n_partitions = min(n_groups, get_shuffle_partitions(df.sparkSession))
    partitioned = df.repartitionById(
        n_partitions, (F.col(key) % n_partitions).cast("int")
    )
    return map_batches(
        (
            partitioned.sortWithinPartitions(key)
            if n_groups > n_partitions
            else partitioned
        ),
        process_groups,
        schema,
    )


def map_text_column(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a ``return_type`` column computed by applying ``func`` to slices of ``text``."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [func(chunk["text"]) for chunk in slices] or [func(texts)]
        )

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(apply_in_slices, batches)
        _release_memory()

    prepare_executors(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on it.
    return F.arrow_udf(process_partition, return_type).asNondeterministic()(
        valid_utf8_text()
    )


def slice_text_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        yield from _split_by_sorted_key(
            batch, (np.cumsum(lengths) - lengths) // target_bytes
        )


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file on shared storage for writing from inside a task."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random access from inside a task."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _split_by_sorted_key(
    batch: pa.RecordBatch, sorted_keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into one slice per distinct key, given per-row keys in ascending order."""
    _, offsets, counts = np.unique(sorted_keys, return_index=True, return_counts=True)
    return map(batch.slice, offsets, counts)


def _release_memory() -> None:
    """Return unused memory to the OS; reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
