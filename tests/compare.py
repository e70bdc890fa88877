"""Helpers for comparing job output with DuckDB's result on the same files."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aerotally.statements import load_statement


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _to_sorted_rows(df.toArrow())


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats match to 9 digits."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_reference_sql(
    df: DataFrame, job_name: str, folder: str | Path
) -> int:
    """Assert that ``df`` matches the job's reference SQL on an extract; return the row count."""
    expected = connect_duckdb(folder).sql(load_statement(job_name)).to_arrow_table()
    assert_same_table(df, expected)
    return expected.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_key(row: tuple) -> list:
        ordered_fields = sorted(zip(is_float, range(len(row)), row, strict=True))
        return [(value is not None, value) for _, _, value in ordered_fields]

    is_float = [pa.types.is_floating(column.type) for column in table.schema]
    columns = (column.to_pylist() for column in table.columns)
    return sorted(zip(*columns, strict=True), key=floats_last_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def count_node_output_rows(
    df: DataFrame, node_pattern: str, mentioning: str = ""
) -> int:
    """Run the query and sum the output rows of the matching physical plan nodes.

    A node matches if its name matches ``node_pattern`` and its description contains ``mentioning``.
    """
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if re.search(node_pattern, node.nodeName()) and mentioning in node.simpleString(
            1000
        ):
            metric = (
                "shuffleRecordsWritten"
                if node.nodeName() == "Exchange"
                else "numOutputRows"
            )
            total += node.metrics().apply(metric).value()
    return total


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
