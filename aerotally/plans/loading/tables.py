"""Jobs that create, read and overwrite whole stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.temporal import SNAPSHOT_TIME, Moment
from aerotally.functions.text import fold_text
from aerotally.operators.combine import explode_events, union_by_name
from aerotally.operators.encryption import ensure_encryption_key, get_optional_cipher
from aerotally.operators.layouts import add_missing_layouts
from aerotally.operators.loading import (
    copy_missing_tables,
    copy_tables,
    recreate_tables,
)
from aerotally.sources.dataset import Frames, create_empty_table
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.schema import CUSTOMER_ACCOUNTS, TABLES
from aerotally.sources.store import Store


def create_store(
    spark: SparkSession, store_root: str, *, key: bytes | None = None
) -> Store:
    """Create any tables and layouts missing from the store, empty and ready for loading."""
    store = Store(spark, store_root)
    cipher = get_optional_cipher(spark, key)
    empty_dataset = Frames(
        spark, {name: create_empty_table(spark, TABLES[name].schema) for name in TABLES}
    )
    with store.change() as txn:
        ensure_encryption_key(txn, cipher)
        copy_missing_tables(txn, empty_dataset, TABLES, cipher)
        add_missing_layouts(txn)
    return store


def read_table(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "flights",
    now: Moment | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Return a deduplicated table with its computed columns.

    Fails if the table does not match its declaration.
    """
    data = open_dataset(spark, source)
    data.verify([table])
    return data.with_computed(table, now)


def replace_table(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "part_orders",
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Overwrite one stored table with the source table, and return the stored rows.

    Batches previously loaded into the table still count as processed and will not be reloaded.
    """
    store = open_store(spark, store_root)
    cipher = get_optional_cipher(spark, key)
    with store.change() as txn:
        ensure_encryption_key(txn, cipher)
        copy_tables(txn, open_dataset(spark, source), [table], cipher)
    return store.table(table)


def replace_tables(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Recreate all 15 tables in the store from the source's rows. Idempotent.

    Returns a profile of the written data: the row count and null count of every stored column.
    """
    store = open_store(spark, store_root)
    recreate_tables(store, open_dataset(spark, source), get_optional_cipher(spark, key))
    return union_by_name(_profile_table(name, store.table(name)) for name in TABLES)


def normalise_emails(
    spark: SparkSession, source: Source, *, store_root: str | None = None
) -> DataFrame:
    """Normalise the email addresses of stored accounts in the same way as newly loaded ones."""
    store = open_store(spark, store_root)
    accounts_table = CUSTOMER_ACCOUNTS.name
    with store.change() as txn:
        copy_missing_tables(txn, open_dataset(spark, source), [accounts_table])
        txn.rewrite_columns(accounts_table, {"email": fold_text("email")})
    return store.table(accounts_table)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("row_count"), *(F.count(c).alias(c) for c in df.columns)
    )
    column_stats = (
        {
            "table_name": F.lit(table_name),
            "column_name": F.lit(column),
            "column_no": F.lit(position),
            "row_count": F.col("row_count"),
            "null_count": F.col("row_count") - F.col(column),
        }
        for position, column in enumerate(df.columns, start=1)
    )
    return counts.select(explode_events(*column_stats))
