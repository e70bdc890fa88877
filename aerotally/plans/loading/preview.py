"""Dry runs that preview how incoming lines, valid or not, would be loaded. Nothing is written."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.temporal import SNAPSHOT_DATE
from aerotally.operators.lines import (
    explode_converted_fields,
    select_input_fields,
    parse_lines,
)
from aerotally.operators.loading import assign_surrogate_keys
from aerotally.operators.validation import get_max_identity_keys
from aerotally.sources import schema
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.schema import LOAD_LINES, TABLES

_CELL_KEYS = ["line_id", "target_table", "column_name"]
_TEMPORAL_KINDS = (schema.DATE, schema.TIME)
_EXACT_NUMBER_KINDS = (
    schema.BIT,
    schema.TINYINT,
    schema.SMALLINT,
    schema.INT,
    schema.BIGINT,
    schema.MONEY,
)


def typed_lines(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "tickets",
    today: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Parse one table's lines into typed rows, with null for values that fail to convert."""
    lines = open_dataset(spark, source).scan(LOAD_LINES)
    return parse_lines(lines, TABLES[table], today).drop("target_table")


def assign_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the surrogate key each line of an identity table would get if all lines loaded.

    New keys continue from the table's maximum stored key without gaps, in ``line_id`` order.
    """
    data = open_dataset(spark, source)
    identity_tables = [table for table in TABLES.values() if table.identity]
    keyed_lines = assign_surrogate_keys(
        data.scan(LOAD_LINES), get_max_identity_keys(data, identity_tables)
    )
    return keyed_lines.select("line_id", "target_table", "new_id")


def defaulted_values(
    spark: SparkSession, source: Source, *, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each line's omitted columns that have a default, with the value they would get."""
    lines = open_dataset(spark, source).scan(LOAD_LINES)
    fields = select_input_fields(
        TABLES.values(), lambda field: field.default is not None
    )
    return (
        explode_converted_fields(lines, fields, today)
        .where("omitted")
        .select(*_CELL_KEYS, "value")
    )


def parsed_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw text and parsed value of each date or time; dates are cast to midnight."""
    parsed_values = _get_supplied_values(spark, source, _TEMPORAL_KINDS)
    return parsed_values.withColumn("value", F.col("value").cast("timestamp_ntz"))


def converted_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flag, integer or amount as raw text and, if it converts, in canonical form."""
    return _get_supplied_values(spark, source, _EXACT_NUMBER_KINDS)


def _get_supplied_values(
    spark: SparkSession, source: Source, kinds: tuple[schema.ColumnType, ...]
) -> DataFrame:
    lines = open_dataset(spark, source).scan(LOAD_LINES)
    values = explode_converted_fields(
        lines, select_input_fields(TABLES.values(), lambda f: f.kind in kinds)
    )
    supplied_values = values.where(~F.col("omitted") & F.col("text").isNotNull())
    return supplied_values.select(*_CELL_KEYS, "text", "value")
