"""Airline table schemas: columns, primary and foreign keys, defaults, checks and computed columns.

Reading, validating and loading are all driven by these declarations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aerotally.functions import conversion
from aerotally.functions.money import unit_price
from aerotally.functions.temporal import minutes_crossed, months_crossed
from aerotally.functions.text import fold_text, normal_code


@dataclass(frozen=True)
class ColumnType:
    """A column type and its parser for raw text, which returns null for invalid input."""

    name: str
    spark_type: DataType
    convert: Callable[[Column], Column]


TEXT = ColumnType("text", StringType(), lambda text: text)
CODE = ColumnType("code", StringType(), normal_code)
EMAIL = ColumnType("email", StringType(), fold_text)
BIT = ColumnType("bit", BooleanType(), conversion.to_bit)
TINYINT = ColumnType("tiny", ShortType(), conversion.to_tiny)
SMALLINT = ColumnType("small", ShortType(), conversion.to_smallint)
INT = ColumnType("int", IntegerType(), conversion.to_int)
BIGINT = ColumnType("big", LongType(), conversion.to_bigint)
MONEY = ColumnType("money", DecimalType(19, 4), conversion.to_money)
LATITUDE = ColumnType("latitude", DoubleType(), conversion.to_latitude)
LONGITUDE = ColumnType("longitude", DoubleType(), conversion.to_degrees)
DATE = ColumnType("date", DateType(), conversion.to_date)
TIME = ColumnType("time", TimestampNTZType(), conversion.to_time)

# Sentinel default value that resolves to the load date.
TODAY = "today"

# Job codes, units of measure and inclusive ranges for the priority and level columns.
FLIGHT_CREW_JOB = "F"
MAINTENANCE_JOB = "M"
UNITS_OF_MEASURE = ("EA", "GAL", "L", "FT", "M", "LB", "KG")
PRIORITY_RANGE = (1, 3)
MAINTENANCE_LEVEL_RANGE = (1, 5)
ENTRY_LEVEL = 1


@dataclass(frozen=True)
class Field:
    """A stored column. ``length`` is in UTF-16 code units and ``default`` is raw text."""

    name: str
    kind: ColumnType
    length: int | None = None
    optional: bool = False
    default: str | None = None
    parent: str | None = None
    allowed: tuple[str, ...] | None = None
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first ``key_width`` fields form the primary key.

    An ``identity`` key is generated on load. ``computed`` columns are never stored: each is a
    function of the current time. ``redelivered`` tables have at-least-once delivery, so an
    extract may contain exact duplicate rows.
    """

    name: str
    fields: tuple[Field, ...]
    identity: bool = False
    key_width: int = 1
    redelivered: bool = False
    computed: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return [column.name for column in self.fields]

    @property
    def key(self) -> list[str]:
        """The names of the primary key columns."""
        return self.columns[: self.key_width]

    @property
    def supplied(self) -> tuple[Field, ...]:
        """The fields populated from a raw input line, in input order."""
        return self.fields[1:] if self.identity else self.fields

    @property
    def references(self) -> list[Field]:
        """The foreign key fields."""
        return [column for column in self.fields if column.parent]

    @property
    def schema(self) -> StructType:
        """The Spark schema of the stored columns."""
        return StructType([StructField(f.name, f.kind.spark_type) for f in self.fields])


_NAME_FIELDS = (Field("f_name", TEXT, 50), Field("l_name", TEXT, 50))

AIRPORTS = Table(
    "airports",
    (
        Field("iata_code", CODE, 3),
        Field("name", TEXT, 50),
        Field("street", TEXT, 50, optional=True),
        Field("city", TEXT, 50, optional=True),
        Field("state", TEXT, 50, optional=True),
        Field("postal_code", TEXT, 50, optional=True),
        Field("country", TEXT, 50),
        Field("lat", LATITUDE),
        Field("lon", LONGITUDE),
    ),
)
CUSTOMER_ACCOUNTS = Table(
    "customer_accounts",
    (
        Field("customer_id", BIGINT),
        *_NAME_FIELDS,
        Field("email", EMAIL, 50),
        Field("phone_country_code", SMALLINT, optional=True),
        Field("phone_subscriber_number", BIGINT, optional=True),
    ),
    identity=True,
)
PLANES = Table(
    "planes",
    (
        Field("registration_number", CODE, 50),
        Field("manufacturer", TEXT, 50),
        Field("model", TEXT, 50),
        Field("capacity", SMALLINT),
    ),
)
SPARES = Table(
    "spares",
    (
        Field("nsn", BIGINT),
        Field("description", TEXT, 50),
        Field("uom", CODE, 10, allowed=UNITS_OF_MEASURE),
    ),
)
PART_VENDORS = Table(
    "part_vendors",
    (
        Field("vendor_id", BIGINT),
        Field("name", TEXT, 50),
        Field("city", TEXT, 50),
        Field("state", TEXT, 50, optional=True),
        Field("postal_code", TEXT, 50, optional=True),
        Field("country", TEXT, 50),
    ),
    identity=True,
)
EMPLOYEES = Table(
    "employees",
    (
        Field("employee_id", BIGINT),
        Field("home_airport", CODE, 3, parent="airports"),
        *_NAME_FIELDS,
        Field("start_dt", DATE),
        Field(
            "job_code",
            CODE,
            1,
            optional=True,
            allowed=(FLIGHT_CREW_JOB, MAINTENANCE_JOB),
        ),
    ),
    identity=True,
    computed={"tenure": lambda now: months_crossed("start_dt", now)},
)
FLIGHTS = Table(
    "flights",
    (
        Field("flight_number", BIGINT),
        Field("plane", CODE, 50, parent="planes"),
        Field("origin", CODE, 3, parent="airports"),
        Field("departure_dt_tm", TIME),
        Field("departure_terminal", TEXT, 20, optional=True),
        Field("departure_gate", TEXT, 20, optional=True),
        Field("destination", CODE, 3, parent="airports"),
        Field("arrival_dt_tm", TIME),
        Field("arrival_terminal", TEXT, 20, optional=True),
        Field("arrival_gate", TEXT, 20, optional=True),
    ),
    identity=True,
    computed={
        "duration": lambda now: minutes_crossed("departure_dt_tm", "arrival_dt_tm")
    },
)
RESERVATIONS = Table(
    "reservations",
    (
        Field("reservation_id", BIGINT),
        Field("customer", BIGINT, parent="customer_accounts"),
    ),
    identity=True,
)
SERVICE_REQUESTS = Table(
    "service_requests",
    (
        Field("service_request_number", BIGINT),
        Field("plane", CODE, 50, parent="planes"),
        Field("priority", TINYINT, bounds=PRIORITY_RANGE),
        Field("maintenance_level", TINYINT, bounds=MAINTENANCE_LEVEL_RANGE),
        Field("description", TEXT, 255),
        Field("creation_dt", DATE, default=TODAY),
        Field("resolution_dt", DATE, optional=True),
    ),
    identity=True,
)
TICKETS = Table(
    "tickets",
    (
        Field("ticket_number", BIGINT),
        Field("flight", BIGINT, parent="flights"),
        Field("price", MONEY),
        *_NAME_FIELDS,
        Field("birth_dt", DATE),
        Field("reservation", BIGINT, optional=True, parent="reservations"),
    ),
    identity=True,
    redelivered=True,
)
MAINTENANCE_WORKERS = Table(
    "maintenance_workers",
    (
        Field("employee_id", BIGINT, parent="employees"),
        Field(
            "maintenance_level",
            TINYINT,
            default=str(ENTRY_LEVEL),
            bounds=MAINTENANCE_LEVEL_RANGE,
        ),
    ),
)
PART_ORDERS = Table(
    "part_orders",
    (
        Field("order_id", BIGINT),
        Field("part_nsn", BIGINT, parent="spares"),
        Field("vendor_id", BIGINT, parent="part_vendors"),
        Field("service_request", BIGINT, parent="service_requests"),
        Field("qty", INT),
        Field("total_price", MONEY),
    ),
    identity=True,
    redelivered=True,
    computed={"unit_price": lambda now: unit_price("total_price", "qty")},
)
LICENSES = Table(
    "licenses",
    (
        Field("license_number", BIGINT),
        Field("pilot_id", BIGINT, parent="employees"),
        Field("manufacturer", TEXT, 50),
        Field("model", TEXT, 50),
    ),
    identity=True,
)
MAINTENANCE_TASKS = Table(
    "maintenance_tasks",
    (
        Field("task_id", BIGINT),
        Field("maintenance_worker", BIGINT, parent="maintenance_workers"),
        Field("service_request", BIGINT, parent="service_requests"),
        Field("description", TEXT, 255),
        Field("tm_spent_in_minutes", INT),
    ),
    identity=True,
)
FLIGHT_CREW = Table(
    "flight_crew",
    (
        Field("crew_id", BIGINT, parent="employees"),
        Field("flight", BIGINT, parent="flights"),
        Field("pilot", BIT, default="0"),
    ),
    key_width=2,
    redelivered=True,
)

TABLES = {
    table.name: table
    for table in (
        AIRPORTS,
        CUSTOMER_ACCOUNTS,
        PLANES,
        SPARES,
        PART_VENDORS,
        EMPLOYEES,
        FLIGHTS,
        RESERVATIONS,
        SERVICE_REQUESTS,
        TICKETS,
        MAINTENANCE_WORKERS,
        PART_ORDERS,
        LICENSES,
        MAINTENANCE_TASKS,
        FLIGHT_CREW,
    )
}

# Change data capture (CDC) feed with the full employee row after each insert or update.
EMPLOYEE_CHANGES = Table(
    "employee_changes",
    (
        Field("change_id", BIGINT),
        Field("employee_id", BIGINT),
        Field("change_type", TEXT),
        Field("changed_at", TIME),
        *EMPLOYEES.supplied,
    ),
    redelivered=True,
)
TYPED_INPUTS = {**TABLES, EMPLOYEE_CHANGES.name: EMPLOYEE_CHANGES}

# New rows as raw text. Lines with the same target table and batch ID form a batch.
LOAD_LINES = "load_lines"
LOAD_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("target_table", StringType()),
        StructField("field_values", ArrayType(StringType())),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def get_schema(name: str) -> StructType:
    """Return the declared schema of a table or feed."""
    return LOAD_LINES_SCHEMA if name == LOAD_LINES else TYPED_INPUTS[name].schema


def require_columns(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaMismatch`` if any expected column is missing or has the wrong type."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    mismatches = [
        f"{column.name} should be {expected_type} but is {actual_types.get(column.name, 'missing')}"
        for column in expected_schema
        if actual_types.get(column.name)
        != (expected_type := column.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


def get_parent_tables(tables: Iterable[Table]) -> list[Table]:
    """Return the distinct tables referenced by the foreign keys of ``tables``."""
    parent_names = {column.parent for table in tables for column in table.references}
    return [table for table in TABLES.values() if table.name in parent_names]


def group_by_dependency_tier(names: Iterable[str]) -> list[list[Table]]:
    """Topologically sort the named tables into tiers; none references its own or a later tier."""
    tables = {name: TABLES[name] for name in names}
    sorter = TopologicalSorter()
    for name, table in tables.items():
        sorter.add(
            name,
            *(column.parent for column in table.references if column.parent in tables),
        )
    sorter.prepare()
    tiers = []
    while ready := sorter.get_ready():
        tiers.append([tables[name] for name in ready])
        sorter.done(*ready)
    return tiers
