"""Primary key and foreign key checks for incoming lines and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.combine import run_concurrently, union_by_name
from aerotally.operators.lines import filter_lines_by_target
from aerotally.operators.skew import skewed_join
from aerotally.operators.validation import (
    get_incoming_keys,
    lookup_by_target_table,
    find_duplicate_keys,
    get_max_identity_keys,
    references,
    get_stored_keys,
    find_orphan_references,
)
from aerotally.sources.dataset import OPTIONAL_TABLES, Dataset
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.schema import (
    LOAD_LINES,
    TABLES,
    TYPED_INPUTS,
    Field,
    Table,
    get_parent_tables,
)
from aerotally.sources.scratch import materialize


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming lines whose primary key is already stored or appears on an earlier line.

    ``first_line_id`` is the earliest line with the key. Identity keys cannot collide, so tables
    that use them are skipped.
    """
    dataset = open_dataset(spark, source)
    natural_key_tables = [table for table in TABLES.values() if not table.identity]
    duplicates = find_duplicate_keys(
        dataset.scan(LOAD_LINES), natural_key_tables, dataset
    )
    return duplicates.select(
        "line_id", "target_table", "row_key", "in_store", "first_line_id"
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming foreign keys that would have no parent even if every incoming line loaded.

    A parent key is valid if it is already stored, is the natural key of an incoming line, or falls
    in the range of identity keys that would be assigned to the parent table's incoming lines.
    """
    dataset = open_dataset(spark, source)
    lines = dataset.scan(LOAD_LINES)
    tables = list(TABLES.values())
    parent_tables = get_parent_tables(tables)
    natural_key_tables = [table for table in parent_tables if not table.identity]
    identity_tables = [table for table in parent_tables if table.identity]

    known_keys = union_by_name(
        [
            get_stored_keys(dataset, parent_tables),
            get_incoming_keys(lines, natural_key_tables),
        ]
    )
    pending_identity_ranges = (
        filter_lines_by_target(lines, identity_tables)
        .groupBy("target_table")
        .count()
        .withColumn(
            "last_key",
            lookup_by_target_table(
                get_max_identity_keys(dataset, identity_tables)
            ).cast("bigint"),
        )
        .withColumnRenamed("target_table", "key_table")
    )
    key = F.col("row_key").try_cast("bigint")
    last_key = F.col("last_key")
    return (
        find_orphan_references(references(lines, tables), known_keys)
        .join(F.broadcast(pending_identity_ranges), "key_table", "left")
        .where(
            last_key.isNull() | ~key.between(last_key + 1, last_key + F.col("count"))
        )
        .select("line_id", "column_name", "target_table", "key_table", "row_key")
        .withColumnsRenamed({"key_table": "parent_table", "row_key": "missing_key"})
    )


def audit_stored_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stored foreign key value that has no parent, with its child row count.

    References to an optional table that the source does not include, such as the spares catalogue
    in an extract, are skipped.
    """
    dataset = open_dataset(spark, source)
    foreign_keys = [
        (table, field)
        for table in TYPED_INPUTS.values()
        for field in table.references
        if dataset.has(table.name)
        and (field.parent not in OPTIONAL_TABLES or dataset.has(field.parent))
    ]
    return union_by_name(
        run_concurrently(spark, lambda fk: _find_orphans(dataset, *fk), foreign_keys)
    )


def _find_orphans(dataset: Dataset, table: Table, field: Field) -> DataFrame:
    """Count orphans per missing key. Keys are found first so only orphan child rows are shuffled."""
    child_rows = (
        dataset.scan(table.name)
        .select(*table.key, F.col(field.name).alias("value"))
        .dropna()
    )
    fk_values = child_rows.select("value").distinct()
    parent_keys = dataset.keys(field.parent).toDF("value")
    missing_keys = materialize(fk_values.join(parent_keys, "value", "left_anti"))
    return (
        dataset.without_copies(
            table.name, skewed_join(child_rows, missing_keys, "value", "left_semi")
        )
        .groupBy(
            F.lit(table.name).alias("child_table"),
            F.lit(field.name).alias("child_column"),
            F.col("value").cast("string").alias("missing_key"),
        )
        .agg(F.count("*").alias("child_rows"))
    )
