"""Tests for the command-line interface and job discovery."""

from datetime import date
from pathlib import Path

import pytest

from aerotally.cli import main
from aerotally.jobs import discover_jobs
from aerotally.plans.customers.bookings import customer_tickets
from aerotally.plans.fleet.usage import km_flown
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_table,
    collect_sorted_rows,
)
from tests.extracts import KEY, make_load_lines, rows, write_extract, write_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_documents_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []


def test_options_are_passed_to_job(spark, awkward, tmp_path):
    output_path = str(tmp_path / "out")
    main(
        [
            "km_flown",
            awkward,
            "--plane",
            "n1",
            "--start",
            "2024-01-01",
            "--output",
            output_path,
        ]
    )
    expected_df = km_flown(spark, awkward, plane="N1", start="2024-01-01")
    assert_same_table(spark.read.parquet(output_path), expected_df.toArrow())


def test_encryption_key_is_read_from_file(spark, awkward, tmp_path, store_root):
    (tmp_path / "key").write_bytes(KEY)
    encryption_args = ["--store-root", store_root, "--key-file", str(tmp_path / "key")]
    main(["encrypt_birth_dates", awkward, *encryption_args])
    main(
        [
            "decrypt_birth_dates",
            store_root,
            *encryption_args,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "out")), "decrypt_birth_dates", awkward
    )


def test_load_dataset_populates_new_store(spark, tmp_path, store_root):
    load_lines = make_load_lines(
        ("reservations", ["1"]), ("customer_accounts", ["Ada", "Vane", "ADA@mail.test"])
    )
    write_table(tmp_path / "in" / "load_lines.parquet", "load_lines", load_lines)
    main(["create_store", store_root])
    main(["load_dataset", str(tmp_path / "in"), "--store-root", store_root])
    main(["create_store", store_root])
    assert collect_sorted_rows(customer_tickets(spark, store_root)) == [
        (1, "ada@mail.test", 1, None, None)
    ]


def test_load_and_report_jobs_can_use_system_clock(spark, tmp_path):
    extract = write_extract(
        tmp_path / "in",
        planes=rows("registration_number", ("N1",)),
        flights=rows(
            "flight_number arrival_dt_tm", (1, "2024-07-01"), (2, "2999-01-01")
        ),
        load_lines=make_load_lines(
            ("service_requests", ["N1", "1", "1", "Loose latch"])
        ),
    )
    start_date = date.today()
    main(
        [
            "load_service_requests",
            extract,
            "--today",
            "clock",
            "--output",
            str(tmp_path / "new"),
        ]
    )
    main(
        [
            "flight_phases",
            extract,
            "--now",
            "clock",
            "--output",
            str(tmp_path / "phases"),
        ]
    )
    assert (
        start_date
        <= spark.read.parquet(str(tmp_path / "new")).head().creation_dt
        <= date.today()
    )
    phases_df = spark.read.parquet(str(tmp_path / "phases")).select(
        "flight_number", "phase"
    )
    assert collect_sorted_rows(phases_df) == [(1, "completed"), (2, "upcoming")]


def test_sql_command_can_query_tables(spark, awkward, capsys):
    main(["sql", awkward, "--query", "SELECT count(*) AS tickets FROM carrier_tickets"])
    assert "900" in capsys.readouterr().out
