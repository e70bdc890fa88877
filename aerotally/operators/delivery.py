"""Cast raw lines to their target schemas once and validate them against all constraints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aerotally.functions.cipher import Cipher
from aerotally.functions.text import is_email, is_longer_than
from aerotally.operators.combine import union_by_name
from aerotally.operators.encryption import ENCRYPTED_DOB_COLUMN, PLAINTEXT_DOB_COLUMN
from aerotally.operators.lines import (
    LINE,
    extract_raw_value,
    line_checksum,
    filter_lines_by_target,
    extract_typed_value,
)
from aerotally.operators.skew import prefilter_by_keys, skewed_join
from aerotally.operators.validation import (
    CHECK_VIOLATION,
    DUPLICATE_KEY,
    LENGTH_EXCEEDED,
    MISSING_VALUE,
    NO_PARENT,
    SURPLUS_VALUES,
    TYPE_MISMATCH,
)
from aerotally.sources.dataset import Dataset
from aerotally.sources.schema import (
    BIGINT,
    CODE,
    EMAIL,
    TABLES,
    TEXT,
    TICKETS,
    Field,
    Table,
)
from aerotally.sources.scratch import materialize, release

# Common typed columns that can hold any table's primary key: a code, a number, or two numbers.
_KEY_COLUMNS = ["key_table", "code", "number", "second_number"]


class StagedDelivery:
    """Context manager that stages the parsed lines for ``tables`` on shared storage until exit.

    ``rows`` contains each line's ids, its ``checksum``, its field-level validation errors
    (``faults``) and a struct of typed values named after its target table. If a cipher is given,
    birth dates are encrypted before staging.
    """

    def __init__(
        self,
        lines: DataFrame,
        tables: Sequence[Table],
        today: date,
        cipher: Cipher | None,
    ) -> None:
        bigint_columns = [
            f"{t.name}.{f.name}" for t in tables for f in t.supplied if f.kind is BIGINT
        ]
        min_max_exprs = [
            f"{agg}({c})"
            for c in ("line_id", *bigint_columns)
            for agg in ("min", "max")
        ]
        observation = Observation()
        metrics = [F.expr(e).alias(e) for e in ("count(*)", *min_max_exprs)]
        self.rows = materialize(
            _parse_lines(lines, tables, today, cipher).observe(observation, *metrics)
        )
        self._figures = observation.get
        self.id_span = (self._figures["max(line_id)"] or 0) - (
            self._figures["min(line_id)"] or 0
        )

    def __enter__(self) -> StagedDelivery:
        return self

    def __exit__(self, *exc_info: object) -> None:
        release(self.rows)

    def faults(self, tables: Sequence[Table], existing: Dataset) -> DataFrame:
        """Return each validation error (``fault``) for ``tables``, with its ``column_name`` if any.

        Primary and foreign keys are checked against ``existing``, so the given tables must not
        reference each other.
        """
        lines = filter_lines_by_target(self.rows, tables)
        value_errors = lines.select(*LINE, F.inline("faults"))
        # Each check is (table to look up, key columns, column to report or None for a primary key).
        key_checks = [
            (t, [f"{t.name}.{c}" for c in t.key], None)
            for t in tables
            if not t.identity
        ]
        for table in tables:
            key_checks += [
                (TABLES[f.parent], [f"{table.name}.{f.name}"], f.name)
                for f in table.references
            ]
        if not key_checks:
            return value_errors

        incoming_keys = [
            F.struct(
                *_typed_key_columns(key_table, columns),
                F.lit(name).cast("string").alias("column_name"),
            )
            for key_table, columns, name in key_checks
        ]
        incoming_keys = lines.select(*LINE, F.inline(F.array(*incoming_keys))).dropna(
            subset=_KEY_COLUMNS
        )
        stored_keys = union_by_name(
            self._stored_keys(
                existing,
                table,
                [cols[0] for key_table, cols, _ in key_checks if key_table is table],
            )
            for table in {
                key_table.name: key_table for key_table, _, _ in key_checks
            }.values()
        )
        max_key_count = self._figures["count(*)"] * max(
            len(table.references) + 1 for table in tables
        )
        is_incoming_pk = F.col("column_name").isNull() & F.col("line_id").isNotNull()
        in_store = F.col("in_store")
        first_line_id = F.col("first_line_id")
        violating_keys = (
            union_by_name(
                [
                    incoming_keys,
                    prefilter_by_keys(
                        stored_keys, incoming_keys, _KEY_COLUMNS, max_key_count
                    ),
                ]
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.bool_or(F.col("line_id").isNull()).alias("in_store"),
                F.min(F.when(is_incoming_pk, F.col("line_id"))).alias("first_line_id"),
                F.count_if(is_incoming_pk).alias("owners"),
                F.count("column_name").alias("children"),
            )
            .where("owners + int(in_store) > 1 OR (children > 0 AND NOT in_store)")
        )
        is_duplicate = is_incoming_pk & (in_store | (F.col("line_id") > first_line_id))
        error = (
            F.when(is_duplicate, DUPLICATE_KEY)
            .when(~is_incoming_pk & ~in_store, NO_PARENT)
            .alias("fault")
        )
        key_errors = skewed_join(incoming_keys, violating_keys, _KEY_COLUMNS).select(
            *LINE, "column_name", error
        )
        return value_errors.union(key_errors.dropna(subset="fault"))

    def _stored_keys(
        self, existing: Dataset, table: Table, lookup_columns: list[str]
    ) -> DataFrame:
        """Return a table's existing keys, limiting numeric keys to the range seen in the lines."""
        keys = existing.keys(table.name)
        if table.fields[0].kind is BIGINT:
            bounds = [
                self._figures[f"{agg}({c})"]
                for c in lookup_columns
                for agg in ("min", "max")
            ]
            bounds = [bound for bound in bounds if bound is not None] or [0]
            keys = keys.where(F.col(table.key[0]).between(min(bounds), max(bounds)))
        return keys.select(*_typed_key_columns(table, table.key))


def _typed_key_columns(table: Table, columns: list[str]) -> list[Column]:
    parts = ["''", *columns] if table.fields[0].kind is BIGINT else columns
    values = [list(TABLES).index(table.name), *parts, "0L", "0L"]
    return [
        F.expr(f"{value} AS {name}")
        for value, name in zip(values, _KEY_COLUMNS, strict=False)
    ]


def _parse_lines(
    lines: DataFrame, tables: Sequence[Table], today: date, cipher: Cipher | None
) -> DataFrame:
    typed_columns, table_errors = {}, []
    for table in tables:
        is_target = F.col("target_table") == table.name
        typed_struct = F.struct(
            *(extract_typed_value(table, field.name, today) for field in table.supplied)
        )
        typed_columns[table.name] = F.when(is_target, typed_struct)
        field_errors = [
            _first_validation_error(table, field, today) for field in table.supplied
        ]
        field_errors.append(
            F.when(F.size("field_values") > len(table.supplied), SURPLUS_VALUES)
        )
        field_names = F.split(
            F.lit(" ".join(field.name for field in table.supplied)), " "
        )
        table_errors.append(
            F.when(is_target, F.arrays_zip(field_names, F.array(*field_errors)))
        )
    check_results = F.coalesce(*table_errors).cast(
        "array<struct<column_name string, fault string>>"
    )

    # Sort each partition by target table so readers of one target can skip the others' data.
    rows = (
        filter_lines_by_target(lines, tables)
        .sortWithinPartitions("target_table")
        .withColumns(typed_columns)
    )
    output_columns = {name: F.col(name) for name in typed_columns}
    if cipher and TICKETS in tables:
        encrypted_dob = cipher.encrypt(
            output_columns[TICKETS.name][PLAINTEXT_DOB_COLUMN]
        )
        output_columns[TICKETS.name] = (
            output_columns[TICKETS.name]
            .withField(ENCRYPTED_DOB_COLUMN, encrypted_dob)
            .dropFields(PLAINTEXT_DOB_COLUMN)
        )
    return rows.select(
        *LINE,
        line_checksum().alias("checksum"),
        F.filter(check_results, lambda entry: entry["fault"].isNotNull()).alias(
            "faults"
        ),
        *(column.alias(name) for name, column in output_columns.items()),
    )


def _first_validation_error(table: Table, field: Field, today: date) -> Column:
    """Return the first validation error for one field of a parsed line, or null if it is valid."""
    value = F.col(f"{table.name}.{field.name}")
    is_missing = extract_raw_value(table, field.name, today).isNull()
    error = F.when(is_missing, None if field.optional else MISSING_VALUE)
    if field.kind in (TEXT, CODE, EMAIL):
        error = error.when(is_longer_than(value, F.lit(field.length)), LENGTH_EXCEEDED)
    else:
        error = error.when(value.isNull(), TYPE_MISMATCH)
    if field.kind is EMAIL:
        return error.when(~is_email(value), CHECK_VIOLATION)
    if field.allowed:
        return error.when(~value.isin(*field.allowed), CHECK_VIOLATION)
    return (
        error.when(~value.between(*field.bounds), CHECK_VIOLATION)
        if field.bounds
        else error
    )
