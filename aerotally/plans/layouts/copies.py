"""Jobs that write the layouts defined in ``aerotally.sources.layouts``.

That module also provides the layout lookups. A layout is built from the store's table, falling back
to the source table if the store does not have it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import zero_fill_columns
from aerotally.functions.temporal import SNAPSHOT_TIME
from aerotally.operators.encryption import (
    ensure_encryption_key,
    get_cipher,
    is_encrypted,
    get_optional_cipher,
    purge_plaintext_folders,
)
from aerotally.operators.fleet import next_flights
from aerotally.operators.layouts import add_missing_layouts, write_layout
from aerotally.operators.loading import copy_missing_tables, load_batches
from aerotally.operators.skew import prefilter_by_key_ranges
from aerotally.plans.fleet.usage import km_flown
from aerotally.plans.sales.passengers import flight_manifest
from aerotally.sources.dataset import OverlayDataset
from aerotally.sources.layouts import (
    FLIGHTS_BY_ARRIVAL,
    FLIGHTS_BY_DEPARTURE,
    TICKETS_BY_FLIGHT,
    TimeLayout,
)
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.schema import LOAD_LINES
from aerotally.sources.scratch import materialize


def layout_flights_by_arrival(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write flights sorted by arrival for range scans, and return each with its file."""
    return _write_flight_layout(spark, source, FLIGHTS_BY_ARRIVAL, store_root, files)


def layout_flights_by_departure(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write flights sorted by departure for range scans, and return each with its file."""
    return _write_flight_layout(spark, source, FLIGHTS_BY_DEPARTURE, store_root, files)


def layout_tickets_by_flight(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write tickets bucketed by flight for manifests and joins, and return each with its bucket.

    ``buckets`` defaults to the session's number of shuffle partitions.
    """
    store = open_store(spark, store_root)
    cipher = get_optional_cipher(spark, key)
    with store.change() as txn:
        ensure_encryption_key(txn, cipher)
        write_layout(
            txn, TICKETS_BY_FLIGHT, open_dataset(spark, source), buckets, cipher
        )
    bucketed_tickets = TICKETS_BY_FLIGHT.read(store)
    return bucketed_tickets.select(
        "ticket_number", "flight", "price", "reservation", "bucket"
    )


def maintain_layouts(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
    now: datetime | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Load flights and tickets into a store with all layouts, encrypt it, and report from them.

    Returns each plane's kilometres flown in the past year, its next departure time, and the number
    of flights and passengers departing at that time. Each step commits atomically, so the job is
    safe to rerun at any time.
    """
    data = open_dataset(spark, source)
    store = open_store(spark, store_root)
    cipher = get_cipher(spark, key, store_root)
    now = now or datetime.now()
    current_cipher = cipher if is_encrypted(store) else None
    tables = ["flights", "tickets"]
    with store.change() as txn:
        ensure_encryption_key(txn, current_cipher)
        copy_missing_tables(txn, data, tables, current_cipher, for_layouts=True)
        add_missing_layouts(txn)
    load_batches(store, data.scan(LOAD_LINES), data, tables, now.date(), current_cipher)
    with store.change() as txn:
        ensure_encryption_key(txn, cipher)
    purge_plaintext_folders(store)

    overlay = OverlayDataset(store, data)
    upcoming = materialize(next_flights(overlay, now, "flight_number"))
    manifests = prefilter_by_key_ranges(
        flight_manifest(spark, overlay), upcoming, "flight_number"
    )
    bookings = upcoming.join(
        manifests.groupBy("flight_number").count(), "flight_number", "left"
    )
    per_plane = bookings.groupBy("plane").agg(
        F.min("departs").alias("next_departure"),
        F.count("*").alias("next_flights"),
        F.sum("count").alias("next_passengers"),
    )
    report = km_flown(spark, overlay, now=now).join(per_plane, "plane", "left")
    return report.withColumns(zero_fill_columns("next_flights", "next_passengers"))


def _write_flight_layout(
    spark: SparkSession,
    source: Source,
    layout: TimeLayout,
    store_root: str | None,
    files: int | None,
) -> DataFrame:
    store = open_store(spark, store_root)
    with store.change() as txn:
        write_layout(txn, layout, open_dataset(spark, source), files)
    columns = [
        "flight_number",
        "plane",
        "departure_dt_tm",
        "arrival_dt_tm",
        "stored_file",
    ]
    return layout.read(store).select(columns)
