"""Write physical table layouts to a store."""

from __future__ import annotations

from pyspark.sql import SparkSession

from aerotally.functions.cipher import Cipher
from aerotally.operators.combine import run_concurrently
from aerotally.operators.encryption import PLAINTEXT_DOB_COLUMN, encrypt_tickets
from aerotally.operators.skew import get_shuffle_partitions
from aerotally.sources.dataset import Dataset, OverlayDataset
from aerotally.sources.layouts import LAYOUTS, BucketLayout, Layout
from aerotally.sources.store import Transaction

_MIN_BUCKETS = 8


def get_default_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count to use when none is specified for a layout."""
    return max(_MIN_BUCKETS, get_shuffle_partitions(spark))


def write_layout(
    txn: Transaction,
    layout: Layout,
    base: Dataset,
    num_parts: int | None = None,
    cipher: Cipher | None = None,
) -> None:
    """Rebuild a layout from the store's table, falling back to ``base`` if the store lacks it.

    By default, the bucket count follows the shuffle partition count and the file count follows
    the data size.
    """
    if isinstance(layout, BucketLayout):
        num_parts = num_parts or get_default_bucket_count(txn.spark)
    df = OverlayDataset(txn, base).table(layout.of)
    use_stored_table = txn.has(layout.of) and not (
        cipher and PLAINTEXT_DOB_COLUMN in df.columns
    )
    txn.arrange(
        layout, None if use_stored_table else encrypt_tickets(df, cipher), num_parts
    )


def add_missing_layouts(txn: Transaction) -> None:
    """Write any missing layouts. The store must already contain flights and tickets."""
    missing = [layout for name, layout in LAYOUTS.items() if not txn.has(name)]
    run_concurrently(txn.spark, lambda layout: write_layout(txn, layout, txn), missing)
