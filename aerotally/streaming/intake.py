"""Streaming ingestion of raw ticket sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.cipher import Cipher
from aerotally.functions.temporal import SNAPSHOT_DATE
from aerotally.operators.combine import union_by_name
from aerotally.operators.delivery import StagedDelivery
from aerotally.operators.encryption import (
    ensure_encryption_key,
    get_cipher,
    encrypt_tickets,
    encrypt_ticket_lines,
)
from aerotally.operators.lines import filter_lines_by_target
from aerotally.operators.loading import (
    LOADED_LABEL,
    STREAMED_LABEL,
    append_lines,
    copy_missing_tables,
    get_loaded_rows,
)
from aerotally.operators.validation import (
    LENGTH_EXCEEDED,
    MISSING_VALUE,
    NO_PARENT,
    SURPLUS_VALUES,
    TYPE_MISMATCH,
)
from aerotally.sources.dataset import Dataset, OverlayDataset, create_empty_table
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.schema import LOAD_LINES, TICKETS
from aerotally.sources.store import Transaction, Store
from aerotally.streaming.runtime import (
    DEFAULT_BATCHES,
    create_empty_batch,
    start_store_sink,
    read_table_stream,
)

QUARANTINE_TABLE = "quarantined_tickets"
STORED_STATUS = "stored"
# In priority order: a line with several validation errors is quarantined under the first match.
REJECTION_REASONS = (
    SURPLUS_VALUES,
    MISSING_VALUE,
    TYPE_MISMATCH,
    LENGTH_EXCEEDED,
    "no_flight",
    "no_reservation",
)


def start_ticket_ingestion_stream(
    lines_df: DataFrame,
    dataset: Dataset,
    store: Store,
    cipher: Cipher,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid ticket lines to the store's ``tickets`` table and quarantine invalid ones.

    If the store has no tickets, it is seeded from ``dataset`` and new ticket numbers continue from
    there. Lines already stored by a batch load are skipped. Birth dates and the raw values of
    quarantined lines are encrypted. Flight and reservation lookups fall back to ``dataset`` when
    the store lacks them.
    """
    spark = store.spark
    with store.change() as txn:
        ensure_encryption_key(txn, cipher)
        if dataset.has(TICKETS.name):
            copy_missing_tables(txn, dataset, [TICKETS.name], cipher)
        elif not txn.has(TICKETS.name):
            txn.replace(
                TICKETS.name,
                encrypt_tickets(create_empty_table(spark, TICKETS.schema), cipher),
            )
        if not txn.has(QUARANTINE_TABLE):
            empty_df = create_empty_batch(lines_df).withColumn(
                "status", F.lit(STORED_STATUS)
            )
            txn.replace(QUARANTINE_TABLE, encrypt_ticket_lines(empty_df, cipher))

    def ingest_batch(txn: Transaction, batch_df: DataFrame) -> None:
        ensure_encryption_key(txn, cipher)
        with StagedDelivery(batch_df, [TICKETS], SNAPSHOT_DATE, cipher) as delivery:
            rejections_df = _get_rejection_statuses(
                delivery.faults([TICKETS], OverlayDataset(txn, dataset))
            )
            quarantined_df = txn.append(
                QUARANTINE_TABLE,
                encrypt_ticket_lines(batch_df.join(rejections_df, "line_id"), cipher),
            )
            append_lines(
                txn,
                delivery,
                [TICKETS],
                quarantined_df.select("line_id"),
                STREAMED_LABEL,
            )

    return start_store_sink(
        filter_lines_by_target(lines_df, [TICKETS]),
        store,
        "ticket_intake",
        ingest_batch,
        trigger_interval,
    )


def stream_ticket_intake(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest raw tickets as a stream, storing valid ones encrypted and quarantining the rest.

    Each line is validated independently of its batch. Returns every line's ``status``, with the
    flight, price and reservation of those that were stored.
    """
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    cipher = get_cipher(spark, key, store_root)
    lines_df = read_table_stream(
        dataset, LOAD_LINES, store, "ticket_intake_feed", batches, cipher=cipher
    )
    start_ticket_ingestion_stream(lines_df, dataset, store, cipher).awaitTermination()
    source_lines_df = filter_lines_by_target(dataset.scan(LOAD_LINES), [TICKETS])
    loaded_df = get_loaded_rows(store, TICKETS.name, LOADED_LABEL).join(
        source_lines_df, ["line_id", "batch_id"], "left_semi"
    )
    stored_df = union_by_name(
        [get_loaded_rows(store, TICKETS.name, STREAMED_LABEL), loaded_df]
    ).select(
        "line_id",
        F.lit(STORED_STATUS).alias("status"),
        "flight",
        "price",
        "reservation",
    )
    return union_by_name(
        [stored_df, store.scan(QUARANTINE_TABLE).select("line_id", "status")]
    )


def _get_rejection_statuses(errors_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and highest-priority rejection ``status`` of each invalid line."""
    error = F.col("fault")
    status = F.when(
        error == NO_PARENT, F.concat(F.lit("no_"), "column_name")
    ).otherwise(error)
    primary_status = F.min_by(
        status, F.array_position(F.lit(list(REJECTION_REASONS)), status)
    )
    return errors_df.groupBy("line_id").agg(primary_status.alias("status"))
