"""Helpers for reading tables as streams and writing streams to a store exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.cipher import Cipher
from aerotally.operators.encryption import encrypt_ticket_lines, decrypt_ticket_lines
from aerotally.sources.dataset import Dataset, Extract, create_empty_table
from aerotally.sources.files import StoragePath
from aerotally.sources.store import Transaction, Store

DEFAULT_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000

# State is never evicted, so it would outgrow the JVM heap used by the default state store provider.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    dataset: Dataset,
    table: str,
    store: Store,
    staging_table: str,
    batches: int = DEFAULT_BATCHES,
    columns: tuple[str, ...] = ("*",),
    cipher: Cipher | None = None,
) -> DataFrame:
    """Read a table, including duplicates, as a stream of about ``batches`` micro-batches.

    A directory in an extract is streamed in place, so later runs pick up newly added files.
    Spark cannot stream the other sources, so they are split into files once, as ``staging_table``
    in the store, and must not change afterwards. With ``cipher``, staged ticket lines are
    encrypted.
    """
    source_df = dataset.scan(table).select(*columns)
    if (
        isinstance(dataset, Extract)
        and StoragePath(dataset.spark, dataset.path(table)).is_folder()
    ):
        return _read_folder_stream(dataset.path(table), source_df, batches)

    row_count = source_df.count()

    def write_batch_files(df: DataFrame, folder: str) -> None:
        df.write.option("maxRecordsPerFile", math.ceil(row_count / batches)).parquet(
            folder
        )

    with store.change() as txn:
        if not txn.has(staging_table):
            txn.replace(
                staging_table,
                encrypt_ticket_lines(source_df, cipher) if cipher else source_df,
                write_batch_files,
            )
            txn.set_note(
                staging_table,
                {"folder": txn.folders(staging_table)[0], "rows": row_count},
            )
    if store.note(staging_table)["rows"] != row_count:
        raise ValueError(
            f"{table} changed after it was streamed; deliver it as a folder of files"
        )
    stream = _read_folder_stream(
        store.note(staging_table)["folder"], store.scan(staging_table), batches
    )
    return decrypt_ticket_lines(stream, cipher) if cipher else stream


def deduplicate_stream(stream: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Emit one row per ``key``, with ``value_columns``, in the micro-batch where it first appears.

    Keys stay in the state store indefinitely, because a duplicate can arrive at any time. This
    uses an aggregation rather than ``dropDuplicates``, which would shuffle all duplicates of a row
    to one task without partial aggregation. A key is new if all its rows have the same batch
    timestamp.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            is_new.alias("is_new"),
            *(F.max(column).alias(column) for column in value_columns),
        )
        .where("is_new")
        .drop("is_new")
    )


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return create_empty_table(stream.sparkSession, stream.schema)


def start_store_sink(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the store using ``process_batch``.

    The batch ID is committed in the same transaction as the writes. On restart, Spark replays
    the interrupted batch; if it was already committed, the replay is a no-op. The query runs at
    ``trigger_interval`` (e.g. ``"1 minute"``) or, without one, stops after processing all
    available data.
    """
    last_batch_key = f"last_batch:{name}"
    checkpoint = StoragePath(store.spark, f"{store.root}/checkpoints/{name}")
    if store.note(last_batch_key) is not None and not checkpoint.exists():
        raise RuntimeError(f"{store} holds batches of {name}, but {checkpoint} is gone")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful operators must run fully and exactly once, even on replay, to commit their state.
        batch.persist().count()
        try:
            with store.change() as txn:
                if batch_id > txn.note(last_batch_key, -1):
                    process_batch(txn, batch)
                    txn.set_note(last_batch_key, batch_id)
        finally:
            batch.unpersist()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", str(checkpoint)
    )
    with _apply_default_settings(store.spark, _ROCKSDB_STATE_SETTINGS):
        return writer.outputMode("update").trigger(**trigger).start()


def _read_folder_stream(folder: str, static_df: DataFrame, batches: int) -> DataFrame:
    files_per_batch = min(
        len(static_df.inputFiles()) // batches or 1, _MAX_FILES_PER_BATCH
    )
    reader = static_df.sparkSession.readStream.schema(static_df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session, so a new query inherits them."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)
