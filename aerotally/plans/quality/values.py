"""Field-level checks on incoming lines. Each is read-only and reports one kind of violation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.combine import union_by_name
from aerotally.operators.lines import (
    explode_raw_fields,
    explode_converted_fields,
    select_input_fields,
)
from aerotally.operators.validation import (
    SURPLUS_VALUES,
    violates_check_constraint,
    is_missing_required_value,
    type_or_length_error,
    find_lines_with_surplus_values,
)
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.schema import (
    CUSTOMER_ACCOUNTS,
    EMPLOYEES,
    LOAD_LINES,
    SPARES,
    TABLES,
    Table,
)


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per missing required value in the incoming lines.

    A column with a default may be omitted, but an explicit null is still a violation.
    """
    lines = open_dataset(spark, source).scan(LOAD_LINES)
    required_fields = select_input_fields(
        TABLES.values(), lambda field: not field.optional
    )
    violations = explode_raw_fields(lines, required_fields).where(
        is_missing_required_value()
    )
    return violations.select("line_id", "column_name", "target_table", "batch_id")


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each incoming value that does not conform to the target schema.

    ``fault`` is ``type`` if the value cannot be cast, ``length`` if it is too long, and
    ``surplus`` if it comes after the last expected field.
    """
    lines = open_dataset(spark, source).scan(LOAD_LINES)
    tables = list(TABLES.values())
    values = explode_converted_fields(lines, select_input_fields(tables)).withColumn(
        "fault", type_or_length_error()
    )
    surplus_lines = find_lines_with_surplus_values(lines, tables).withColumn(
        "fault", F.lit(SURPLUS_VALUES)
    )
    surplus_positions = F.explode(
        F.sequence(F.col("width") + 1, F.size("field_values"))
    )
    violations = union_by_name(
        [
            values.dropna(subset="fault"),
            surplus_lines.withColumn("value_no", surplus_positions),
        ]
    )
    return violations.select(
        "line_id", "value_no", "target_table", "column_name", "fault"
    )


def check_email(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming customers whose e-mail address does not match the required format."""
    return _find_check_violations(spark, source, CUSTOMER_ACCOUNTS, "email")


def check_unit_of_measure(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming spares whose unit of measure is not an allowed value."""
    return _find_check_violations(spark, source, SPARES, "uom")


def check_job_code(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming employees whose job code is not F, M or null."""
    return _find_check_violations(spark, source, EMPLOYEES, "job_code")


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming priorities outside 1 to 3 and maintenance levels outside 1 to 5."""
    lines = open_dataset(spark, source).scan(LOAD_LINES)
    bounded_fields = select_input_fields(
        TABLES.values(), lambda field: field.bounds is not None
    )
    violations = explode_converted_fields(lines, bounded_fields).where(
        violates_check_constraint()
    )
    bad_value = F.col("value").cast("smallint").alias("bad_value")
    return violations.select("line_id", "column_name", "target_table", bad_value)


def _find_check_violations(
    spark: SparkSession, source: Source, table: Table, column: str
) -> DataFrame:
    lines = open_dataset(spark, source).scan(LOAD_LINES)
    values = explode_converted_fields(
        lines, select_input_fields([table], lambda field: field.name == column)
    )
    return values.where(violates_check_constraint()).select(
        "line_id", "batch_id", F.col("value").alias(column)
    )
