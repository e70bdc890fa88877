"""Pre-load validation checks that apply each schema constraint independently to raw lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.text import is_email, is_longer_than
from aerotally.operators.combine import union_by_name
from aerotally.operators.lines import (
    LINE,
    explode_converted_fields,
    filter_lines_by_target,
    extract_typed_value,
)
from aerotally.operators.skew import skewed_join
from aerotally.sources.dataset import Dataset
from aerotally.sources.schema import EMAIL, Table

# Validation error codes.
SURPLUS_VALUES = "surplus"
MISSING_VALUE = "missing"
TYPE_MISMATCH = "type"
LENGTH_EXCEEDED = "length"
CHECK_VIOLATION = "check"
DUPLICATE_KEY = "duplicate_key"
NO_PARENT = "no_parent"

_TABLE_KEY_COLUMNS = ["row_key", "key_table"]


def is_missing_required_value() -> Column:
    """Return whether a required column is null, or omitted without a default.

    Applies to the output of ``explode_converted_fields``.
    """
    return ~F.col("optional") & F.col("text").isNull()


def type_or_length_error() -> Column:
    """Return the error code ``type`` for a failed cast, ``length`` for an overlong value, or null.

    Applies to the output of ``explode_converted_fields``.
    """
    cast_failed = F.col("text").isNotNull() & F.col("value").isNull()
    return F.when(cast_failed, TYPE_MISMATCH).when(
        is_longer_than(F.col("value"), F.col("length")), LENGTH_EXCEEDED
    )


def violates_check_constraint() -> Column:
    """Return whether a converted value violates its pattern, allowed values or range.

    Applies to the output of ``explode_converted_fields``. Null values pass.
    """
    value = F.col("value")
    lower = F.col("bounds")[0]
    upper = F.col("bounds")[1]
    return (
        F.when(F.col("kind") == EMAIL.name, ~is_email(value))
        .when(F.col("allowed").isNotNull(), ~F.array_contains("allowed", value))
        .when(
            F.col("bounds").isNotNull(), ~value.try_cast("bigint").between(lower, upper)
        )
    )


def find_lines_with_surplus_values(
    lines: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return lines with more values than the input schema's field count, added as ``width``."""
    expected_width = lookup_by_target_table(
        {table.name: len(table.supplied) for table in tables}
    )
    lines_with_width = filter_lines_by_target(lines, tables).withColumn(
        "width", expected_width
    )
    return lines_with_width.where(F.size("field_values") > F.col("width"))


def get_stored_keys(data: Dataset, tables: Sequence[Table]) -> DataFrame:
    """Return ``key_table`` and ``row_key`` for all stored rows, possibly with duplicates."""
    return union_by_name(
        data.keys(table.name).select(
            F.lit(table.name).alias("key_table"),
            _format_key([F.col(column) for column in table.key]).alias("row_key"),
        )
        for table in tables
    )


def get_incoming_keys(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return ``key_table`` and ``row_key`` for lines that supply a castable primary key."""
    key_exprs = [
        F.when(
            F.col("target_table") == table.name,
            _format_key([extract_typed_value(table, column) for column in table.key]),
        )
        for table in tables
    ]
    keyed_lines = filter_lines_by_target(lines, tables).select(
        *LINE,
        F.col("target_table").alias("key_table"),
        F.coalesce(*key_exprs).alias("row_key"),
    )
    return keyed_lines.where(F.col("row_key").isNotNull())


def get_max_identity_keys(data: Dataset, tables: Sequence[Table]) -> dict[str, int]:
    """Return the maximum key of each identity table, or 0 if it is empty.

    Only tables without a recorded last key are scanned.
    """
    max_keys = {table.name: data.last_key(table.name) for table in tables}
    tables_to_scan = [table for table in tables if max_keys[table.name] is None]
    if tables_to_scan:
        keys = union_by_name(
            data.keys(t.name).select(F.lit(t.name), *t.key).toDF("t", "k")
            for t in tables_to_scan
        )
        max_keys.update(keys.groupBy("t").max("k").collect())
    return {name: key or 0 for name, key in max_keys.items()}


def lookup_by_target_table(values: Mapping[str, int]) -> Column:
    """Look up each line's target table in ``values``, returning null if it is absent."""
    lookup_map = F.create_map(
        *(F.lit(part) for entry in values.items() for part in entry)
    )
    return lookup_map[F.col("target_table")]


def find_duplicate_keys(
    lines: DataFrame, tables: Sequence[Table], data: Dataset
) -> DataFrame:
    """Return lines with a duplicate primary key.

    The key is either already stored (``in_store``) or used by an earlier line (``first_line_id``).
    """
    incoming_keys = get_incoming_keys(lines, tables)
    duplicate_keys = (
        union_by_name(
            [
                incoming_keys.select(*_TABLE_KEY_COLUMNS, "line_id"),
                get_stored_keys(data, tables),
            ]
        )
        .groupBy(*_TABLE_KEY_COLUMNS)
        .agg(
            F.bool_or(F.col("line_id").isNull()).alias("in_store"),
            F.min("line_id").alias("first_line_id"),
            F.count("*").alias("claims"),
        )
        .where(F.col("first_line_id").isNotNull() & (F.col("claims") > 1))
    )
    is_duplicate = F.col("in_store") | (F.col("line_id") > F.col("first_line_id"))
    return skewed_join(
        incoming_keys, duplicate_keys.drop("claims"), _TABLE_KEY_COLUMNS
    ).where(is_duplicate)


def references(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the referenced ``key_table`` and ``row_key`` per converted, non-null foreign key."""
    fields = [(table, field) for table in tables for field in table.references]
    values = explode_converted_fields(lines, fields).where(F.col("value").isNotNull())
    parent_key_columns = [
        F.col("parent_table").alias("key_table"),
        F.col("value").alias("row_key"),
    ]
    return values.select(*LINE, "column_name", *parent_key_columns)


def find_orphan_references(
    foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Return the foreign keys, as produced by ``references``, that have no matching parent key."""
    return foreign_keys.join(
        parent_keys.select(*_TABLE_KEY_COLUMNS), _TABLE_KEY_COLUMNS, "left_anti"
    )


def _format_key(parts: Sequence[Column]) -> Column:
    """Concatenate key parts into a ``/``-separated string, or null if any part is null."""
    key_string = parts[0].cast("string")
    for part in parts[1:]:
        key_string = F.concat(key_string, F.lit("/"), part.cast("string"))
    return key_string
