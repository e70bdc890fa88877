"""Helpers for writing small test extracts from partial rows, with defaults for other columns."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aerotally.sources.schema import get_schema

# Dummy encryption keys for tests.
KEY = bytes(range(32))
OTHER_KEY = bytes(range(100, 132))

_DEFAULT_PERSON = {"f_name": "Ada", "l_name": "Vane"}
_COLUMN_DEFAULTS = {
    "airports": {"name": "Field", "country": "Nowhere", "lat": 0.0, "lon": 0.0},
    "planes": {"manufacturer": "Acme", "model": "One", "capacity": 10},
    "customer_accounts": {**_DEFAULT_PERSON, "email": "ada@mail.test"},
    "reservations": {},
    "flights": {
        "plane": "N1",
        "origin": "AAA",
        "destination": "BBB",
        "departure_dt_tm": "2024-05-01 08:00",
        "arrival_dt_tm": "2024-05-01 09:00",
    },
    "tickets": {**_DEFAULT_PERSON, "flight": 1, "price": "1", "birth_dt": "1980-01-01"},
    "flight_crew": {"pilot": False},
    "service_requests": {
        "plane": "N1",
        "priority": 1,
        "maintenance_level": 1,
        "description": "Loose latch",
        "creation_dt": "2023-01-01",
    },
    "part_orders": {"part_nsn": 1, "vendor_id": 1, "qty": 1, "total_price": "1"},
    "employee_changes": {
        **_DEFAULT_PERSON,
        "change_type": "update",
        "changed_at": "2020-01-01",
        "home_airport": "AAA",
        "start_dt": "2020-01-01",
    },
    "maintenance_workers": {"maintenance_level": 1},
    "load_lines": {},
}


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_load_lines(*batches: tuple, first_id: int = 1) -> list[dict]:
    """Build load lines from ``(target, values, values, ...)`` batches, with IDs from ``first_id``."""
    lines = [
        {"batch_id": batch_id, "target_table": target, "field_values": values}
        for batch_id, (target, *batch) in enumerate(batches, start=first_id)
        for values in batch
    ]
    return [
        {"line_id": line_id, **line}
        for line_id, line in enumerate(lines, start=first_id)
    ]


def write_table(path: Path, table_name: str, partial_rows: list[dict]) -> None:
    """Write one Parquet file with the table's schema. Dates and decimals may be strings."""
    schema = to_arrow_schema(get_schema(table_name))
    filled_rows = [{**_COLUMN_DEFAULTS[table_name], **row} for row in partial_rows]
    columns = {
        c.name: [_coerce_value(row.get(c.name), c.type) for row in filled_rows]
        for c in schema
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema), path)


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write an extract with the given rows. Omitted tables are written empty."""
    for name in _COLUMN_DEFAULTS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    return Decimal(value) if pa.types.is_decimal(data_type) else value
