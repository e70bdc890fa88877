"""Shared fixtures for the Spark session and test extracts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from aerotally.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.compare import count_node_output_rows
from tests.extracts import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small extract with ties, skewed keys, duplicates, orphan rows and invalid lines."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write an extract whose tables have no rows."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store_root(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def shuffled_into_buckets(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each bucketed table write during the test."""
    original_save = DataFrameWriter.saveAsTable
    row_counts = []

    def count_and_save(writer: DataFrameWriter, name: str) -> None:
        row_counts.append(count_node_output_rows(writer._df, "^Exchange"))
        original_save(writer, name)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", count_and_save)
    return row_counts
