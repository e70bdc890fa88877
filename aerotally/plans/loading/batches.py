"""Jobs that load raw batches into all tables or into the tables of one subject area.

All jobs share the same semantics. A single invalid line rejects its whole batch, and the batch's
lines are written to ``rejected_lines`` with their rejection reasons. Tables missing from the store
are first copied from the source. Batches that were already processed are skipped, so jobs are
idempotent; resubmitting a batch with different lines is an error. ``key`` is required for an
encrypted store, and passing it for an unencrypted store encrypts that store. If ``today`` or
``now`` is None, the system clock is used.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.geodesy import geo_point
from aerotally.functions.temporal import SNAPSHOT_DATE, SNAPSHOT_TIME
from aerotally.operators.encryption import (
    get_cipher,
    get_optional_cipher,
    purge_plaintext_folders,
)
from aerotally.operators.layouts import add_missing_layouts
from aerotally.operators.loading import (
    LOAD_BATCHES,
    load_batches,
    get_loaded_rows,
    recreate_tables,
)
from aerotally.operators.roster import ROSTER_TABLE
from aerotally.plans.sql_api.register import register_all
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.schema import LOAD_LINES, TABLES
from aerotally.sources.store import IncompletePurgeError, Store


def build_and_report(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
    now: datetime | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Build the whole store from scratch and report flight revenue from the stored data.

    Recreates the tables, loads the raw batches, writes the layouts, and registers the SQL functions
    and views over the result. An interrupted build can be rerun.

    Birth dates are encrypted on write. Any plaintext birth dates that this run stored under the
    root are purged. If an earlier run left any behind, the job raises `IncompletePurgeError`,
    which lists their folders.
    """
    data = open_dataset(spark, source)
    store = open_store(spark, store_root)
    cipher = get_cipher(spark, key, store_root)
    now = now or datetime.now()
    recreate_tables(store, data, cipher, for_layouts=True)
    load_batches(store, data.scan(LOAD_LINES), data, today=now.date(), cipher=cipher)
    with store.change() as txn:
        add_missing_layouts(txn)
    if unpurged_folders := purge_plaintext_folders(store):
        raise IncompletePurgeError("plain birth dates", unpurged_folders)
    register_all(spark, store, now=now)
    report = spark.table("flight_revenue")
    return report.select("flight_number", "route_length", "tickets_sold", "revenue")


def load_dataset(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
    today: date | None = SNAPSHOT_DATE,
) -> DataFrame:
    """Load batches for all 15 tables in dependency order, and return each batch's outcome.

    Maintenance employees missing from the roster are enrolled before tasks are loaded.
    """
    return (
        _load(spark, source, TABLES, store_root, key, today)
        .scan(LOAD_BATCHES)
        .drop("checksum")
    )


def load_airports(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Load airports, rejecting invalid coordinates and duplicate codes. Return the new rows."""
    airports = _get_new_rows(
        _load(spark, source, ["airports"], store_root, key), "airports"
    )
    return airports.withColumn("srid", geo_point(F.col("lat"), F.col("lon"))["srid"])


def load_customers(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Load customer accounts, validating email addresses. Return the new rows with their IDs."""
    store = _load(spark, source, ["customer_accounts"], store_root, key)
    return _get_new_rows(store, "customer_accounts")


def load_employees(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Load employees and add the maintenance staff among them to the roster.

    Returns the new rows, with an ``enrolled`` flag for employees that loading added to the roster.
    """
    data = open_dataset(spark, source)
    source_roster_keys = data.keys(ROSTER_TABLE)
    store = _load(spark, data, ["employees"], store_root, key)
    newly_enrolled = store.keys(ROSTER_TABLE).join(
        source_roster_keys, "employee_id", "left_anti"
    )
    return (
        _get_new_rows(store, "employees")
        .join(newly_enrolled.withColumn("enrolled", F.lit(True)), "employee_id", "left")
        .fillna({"enrolled": False})
    )


def load_flights(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Load flights for existing planes and airports. Return the new rows with flight numbers."""
    return _get_new_rows(_load(spark, source, ["flights"], store_root, key), "flights")


def load_service_requests(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
    today: date | None = SNAPSHOT_DATE,
) -> DataFrame:
    """Load service requests, defaulting the creation date to ``today``. Return the new rows."""
    store = _load(spark, source, ["service_requests"], store_root, key, today)
    return _get_new_rows(store, "service_requests")


def load_tickets(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Load tickets for existing flights, with or without a reservation.

    Returns the new rows with their ticket numbers.
    """
    return _get_new_rows(_load(spark, source, ["tickets"], store_root, key), "tickets")


def load_part_orders(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Load spares, vendors and then orders, so that a parent's rejection cascades to its orders.

    Returns the new orders, enriched with the spare's unit of measure and the vendor name.
    """
    store = _load(
        spark, source, ["spares", "part_vendors", "part_orders"], store_root, key
    )
    orders = _get_new_rows(store, "part_orders")
    units = store.table("spares", "nsn", "uom").withColumnRenamed("nsn", "part_nsn")
    vendors = store.table("part_vendors").select(
        "vendor_id", F.col("name").alias("vendor_name")
    )
    enriched_orders = orders.join(units, "part_nsn").join(vendors, "vendor_id")
    return enriched_orders.select(*orders.columns, "uom", "vendor_name")


def load_flight_crew(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Load crew assignments, enforcing unique (employee, flight) pairs. Return the new rows."""
    store = _load(spark, source, ["flight_crew"], store_root, key)
    return get_loaded_rows(store, "flight_crew").drop("batch_id")


def _load(
    spark: SparkSession,
    source: Source,
    targets: Iterable[str],
    store_root: str | None,
    key: bytes | None,
    today: date | None = SNAPSHOT_DATE,
) -> Store:
    data = open_dataset(spark, source)
    store = open_store(spark, store_root)
    load_batches(
        store,
        data.scan(LOAD_LINES),
        data,
        targets,
        today,
        get_optional_cipher(spark, key),
    )
    return store


def _get_new_rows(store: Store, table_name: str) -> DataFrame:
    key_column, *value_columns = store.schema(table_name).names
    return get_loaded_rows(store, table_name).select(
        key_column, "line_id", *value_columns
    )
