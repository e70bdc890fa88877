"""Parse raw load lines using the schemas of their target tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.temporal import SNAPSHOT_DATE
from aerotally.sources.dataset import Dataset
from aerotally.sources.schema import LOAD_LINES, TODAY, Field, ColumnType, Table

BATCH_KEYS = ["target_table", "batch_id"]
LINE = ["line_id", *BATCH_KEYS]

_LAYOUT_SCHEMA = pa.schema(
    {
        "target_table": pa.string(),
        "value_no": pa.int32(),
        "column_name": pa.string(),
        "kind": pa.string(),
        "length": pa.int32(),
        "optional": pa.bool_(),
        "default_text": pa.string(),
        "parent_table": pa.string(),
        "allowed": pa.list_(pa.string()),
        "bounds": pa.list_(pa.int32()),
    }
)


def filter_lines_by_target(lines: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Return the lines whose target table exactly matches one of ``tables``."""
    return lines.where(
        F.col("target_table").isin(sorted({table.name for table in tables}))
    )


def extract_raw_value(table: Table, column: str, today: date = SNAPSHOT_DATE) -> Column:
    """Extract the raw text of one column from a line.

    The default applies only to omitted trailing fields. An explicit null stays null.
    """
    position = [field.name for field in table.supplied].index(column)
    text = F.get("field_values", position)
    default = _get_default_text(table.supplied[position], today)
    if default is None:
        return text
    return F.when(F.size("field_values") <= position, default).otherwise(text)


def extract_typed_value(
    table: Table, column: str, today: date = SNAPSHOT_DATE
) -> Column:
    """Extract one column from a line as its declared type, or null if the conversion fails."""
    kind = table.fields[table.columns.index(column)].kind
    return kind.convert(extract_raw_value(table, column, today)).alias(column)


def line_checksum() -> Column:
    """Hash a line's id and values into a decimal wide enough to sum over a batch."""
    return F.xxhash64("line_id", F.to_json("field_values")).cast("decimal(28,0)")


def parse_lines(
    lines: DataFrame, table: Table, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Parse the lines for one target table into typed columns, including invalid lines."""
    typed_columns = [
        extract_typed_value(table, field.name, today) for field in table.supplied
    ]
    return filter_lines_by_target(lines, [table]).select(*LINE, *typed_columns)


def get_stored_and_pending_rows(
    dataset: Dataset, table: Table, *columns: str
) -> DataFrame:
    """Return the given columns from a table's stored rows and its pending load lines.

    A line is included if all these columns convert, regardless of other errors in it or its batch.
    """
    stored = dataset.table(table.name, *columns)
    if not dataset.has(LOAD_LINES):
        return stored
    return stored.union(
        parse_lines(dataset.scan(LOAD_LINES), table).select(*columns).dropna()
    )


def select_input_fields(
    tables: Iterable[Table], predicate: Callable[[Field], bool] = lambda field: True
) -> list[tuple[Table, Field]]:
    """Return ``(table, field)`` pairs for the input fields that satisfy ``predicate``."""
    return [
        (table, field)
        for table in tables
        for field in table.supplied
        if predicate(field)
    ]


def explode_raw_fields(
    lines: DataFrame, fields: Sequence[tuple[Table, Field]], today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Explode lines into one row per field, so that a single scan can validate every table.

    Each row has the field's schema metadata, an ``omitted`` flag, and its raw or default
    ``text``.
    """
    field_specs = [
        {
            "target_table": table.name,
            "value_no": table.supplied.index(field) + 1,
            "column_name": field.name,
            "kind": field.kind.name,
            "length": field.length,
            "optional": field.optional,
            "default_text": _get_default_text(field, today),
            "parent_table": field.parent,
            "allowed": field.allowed,
            "bounds": field.bounds,
        }
        for table, field in fields
    ]
    field_specs_df = lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(field_specs, _LAYOUT_SCHEMA)
    )
    is_omitted = F.size("field_values") < F.col("value_no")
    raw_value = F.try_element_at("field_values", "value_no")
    text = F.when(is_omitted, F.col("default_text")).otherwise(raw_value)
    return (
        filter_lines_by_target(lines, (table for table, _ in fields))
        .join(F.broadcast(field_specs_df), "target_table")
        .withColumns({"omitted": is_omitted, "text": text})
        .drop("field_values")
    )


def explode_converted_fields(
    lines: DataFrame, fields: Sequence[tuple[Table, Field]], today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return ``explode_raw_fields`` plus the converted ``value`` as a string, or null if none."""
    column_types = dict.fromkeys(field.kind for _, field in fields)
    value = F.coalesce(*map(_normalized_value, column_types))
    # The explode stops the optimizer from inlining the conversion into every filter that reads it.
    return explode_raw_fields(lines, fields, today).withColumn(
        "value", F.explode(F.array(value))
    )


def _normalized_value(kind: ColumnType) -> Column:
    return F.when(
        F.col("kind") == kind.name, kind.convert(F.col("text")).cast("string")
    )


def _get_default_text(field: Field, today: date) -> str | None:
    return today.isoformat() if field.default == TODAY else field.default
