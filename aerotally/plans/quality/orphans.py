"""Enforce referential integrity in a store by quarantining orphan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.cipher import Cipher
from aerotally.operators.combine import run_concurrently, union_by_name
from aerotally.operators.encryption import (
    KeyMismatchError,
    ensure_encryption_key,
    encrypt_tickets,
    is_encrypted,
    matches_encryption_key,
    get_optional_cipher,
)
from aerotally.operators.skew import skewed_join
from aerotally.sources.dataset import OPTIONAL_TABLES, Dataset
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.schema import (
    EMPLOYEES,
    TABLES,
    Field,
    Table,
    group_by_dependency_tier,
)
from aerotally.sources.scratch import materialize, release
from aerotally.sources.store import Transaction, Snapshot


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds ``table``'s quarantined rows and their ``reasons``."""
    return f"orphaned_{table}"


def quarantine_orphans(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Store rows with valid foreign keys, and quarantine orphans along with their dependent rows.

    Returns each broken reference of a quarantined row; ``cause`` says whether the parent is
    ``absent`` or itself ``quarantined``. References to spares and vendors are not checked, as no
    source has them all. All tables are committed atomically, and a store that is cleaned in place
    keeps its previously quarantined rows.
    """
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    cipher = get_optional_cipher(spark, key)
    is_store = isinstance(dataset, Snapshot)
    if (
        is_store
        and is_encrypted(dataset)
        and not matches_encryption_key(dataset, cipher)
    ):
        raise KeyMismatchError(f"{dataset} is encrypted, and not under the key given")
    in_place = is_store and dataset.root == store.root
    with store.change() as txn:
        ensure_encryption_key(txn, cipher)
        for tier in group_by_dependency_tier(TABLES):
            run_concurrently(
                spark,
                lambda table: _split_valid_and_orphan_rows(
                    txn, dataset, table, cipher, in_place
                ),
                tier,
            )
    return union_by_name(
        store.scan(get_quarantine_table_name(table.name)).select(
            F.lit(table.name).alias("table_name"),
            F.concat_ws("/", *table.key).alias("row_key"),
            F.inline("reasons"),
        )
        for table in TABLES.values()
        if _get_enforced_foreign_keys(table)
    )


def _get_enforced_foreign_keys(table: Table) -> list[Field]:
    return [field for field in table.references if field.parent not in OPTIONAL_TABLES]


def _split_valid_and_orphan_rows(
    txn: Transaction,
    dataset: Dataset,
    table: Table,
    cipher: Cipher | None,
    in_place: bool,
) -> None:
    """Write a table's valid rows and quarantine its orphans. Parent tables must be split first."""
    dataset.verify([table.name])
    input_df = flagged_df = (
        dataset.versioned_employees()
        if table is EMPLOYEES
        else dataset.scan(table.name)
    )
    broken_refs = {
        f.name: _find_broken_references(txn, input_df, f)
        for f in _get_enforced_foreign_keys(table)
    }
    for column, broken_keys in broken_refs.items():
        flagged_df = skewed_join(flagged_df, broken_keys, column, "left")
    reasons = F.array_compact(F.array(*(f"{column}_reason" for column in broken_refs)))

    def deduplicate_and_encrypt(df: DataFrame) -> DataFrame:
        return encrypt_tickets(dataset.without_copies(table.name, df), cipher)

    valid_df = deduplicate_and_encrypt(
        flagged_df.where(F.size(reasons) == 0).select(input_df.columns)
    )
    quarantined_count = 0
    if table is EMPLOYEES:
        txn.replace_employees(valid_df, settled=in_place)
    else:
        txn.replace(table.name, valid_df)
    if broken_refs:
        if not in_place:
            txn.drop(get_quarantine_table_name(table.name))
        orphans_df = flagged_df.where(F.size(reasons) > 0).select(
            *input_df.columns, reasons.alias("reasons")
        )
        quarantined_count = txn.append(
            get_quarantine_table_name(table.name), deduplicate_and_encrypt(orphans_df)
        ).count()
    release(*broken_refs.values())
    if (
        txn.scan(table.name).count() + quarantined_count
        != dataset.table(table.name, *table.key).count()
    ):
        raise RuntimeError(
            f"the kept and quarantined rows of {table.name} do not add up"
        )


def _find_broken_references(txn: Transaction, df: DataFrame, field: Field) -> DataFrame:
    """Return the distinct foreign key values that have no valid parent, each with its reason."""
    fk_values = df.select(field.name).dropna().distinct()
    fk_values = fk_values.join(
        txn.keys(field.parent).toDF(field.name), field.name, "left_anti"
    )
    cause = F.lit("absent")
    if txn.has(get_quarantine_table_name(field.parent)):
        quarantined_keys = (
            txn.scan(get_quarantine_table_name(field.parent))
            .select(TABLES[field.parent].key)
            .distinct()
        )
        fk_values = fk_values.join(
            quarantined_keys.toDF("aside"), F.col(field.name) == F.col("aside"), "left"
        )
        cause = F.when(F.col("aside").isNull(), cause).otherwise("quarantined")
    reason = F.struct(
        F.lit(field.name).alias("column_name"),
        F.col(field.name).cast("string").alias("parent_key"),
        cause.alias("cause"),
    )
    return materialize(
        fk_values.select(field.name, reason.alias(f"{field.name}_reason"))
    )
