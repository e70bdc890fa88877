"""Tests for the output, atomicity and idempotency of the load jobs."""

from datetime import date

import pytest

from aerotally import Store
from aerotally.operators.loading import REJECTED_LINES
from aerotally.plans.loading.batches import (
    build_and_report,
    load_dataset,
    load_employees,
    load_service_requests,
    load_tickets,
)
from aerotally.plans.quality.keys import audit_stored_references
from aerotally.plans.staff.employees import upsert_employees
from aerotally.plans.staff.workers import (
    backfill_maintenance_workers,
    sync_maintenance_workers,
)
from aerotally.sources.schema import TABLES
from aerotally.sources.store import EMPLOYEE_VERSIONS
from tests.compare import assert_matches_reference_sql, collect_sorted_rows
from tests.extracts import KEY, make_load_lines, rows, write_extract
from tests.failures import stopped_after_writing

INITIAL_TABLES = {
    "airports": rows("iata_code", ("AAA",), ("BBB",)),
    "planes": rows("registration_number", ("N1",)),
    "flights": rows("flight_number", (1,)),
    "tickets": rows("ticket_number", (40,), (40,)),
    "service_requests": rows("service_request_number", (1,)),
    "employee_changes": rows("change_id employee_id job_code", (1, 7, "m ")),
}
TICKET_LINE = ["1", "9.5", "Ada", "NULL", "1980-1-1"]
MECHANIC_LINE = ["aaa", "Ada", "Vane", "20200101", "m"]


def read_store_tables(spark, store_root):
    store = Store(spark, store_root)
    return {name: collect_sorted_rows(store.scan(name)) for name in store.names()}


def test_rejected_batch_loads_no_rows_and_records_reasons(spark, tmp_path, store_root):
    invalid_line = ["2", "x", None, "Vane", "1980-1-1", None, "extra"]
    lines = make_load_lines(
        ("tickets", TICKET_LINE, invalid_line), ("tickets", TICKET_LINE, TICKET_LINE)
    )
    extract = write_extract(tmp_path / "in", **INITIAL_TABLES, load_lines=lines)
    loaded_df = load_tickets(spark, extract, store_root=store_root)
    assert collect_sorted_rows(
        loaded_df.select("ticket_number", "line_id", "l_name")
    ) == [
        (41, 3, "NULL"),
        (42, 4, "NULL"),
    ]
    store = Store(spark, store_root)
    assert collect_sorted_rows(store.keys("tickets")) == [(40,), (41,), (42,)]
    assert collect_sorted_rows(
        store.scan(REJECTED_LINES).select("line_id", "reasons", "field_values")
    ) == [
        (1, [], TICKET_LINE),
        (
            2,
            ["f_name: missing", "flight: no_parent", "price: type", "surplus"],
            invalid_line,
        ),
    ]


def test_incremental_load_processes_only_new_batches(spark, tmp_path, store_root):
    initial_lines = make_load_lines(("tickets", TICKET_LINE), ("tickets", ["bad"]))
    all_lines = initial_lines + make_load_lines(("tickets", TICKET_LINE), first_id=10)
    for name, lines in (
        ("first", initial_lines),
        ("both", all_lines),
        ("again", all_lines),
    ):
        extract = write_extract(tmp_path / name, **INITIAL_TABLES, load_lines=lines)
        loaded_df = load_tickets(spark, extract, store_root=store_root)
    assert collect_sorted_rows(loaded_df.select("ticket_number", "line_id")) == [
        (41, 1),
        (42, 10),
    ]
    store = Store(spark, store_root)
    assert (store.scan(REJECTED_LINES).count(), store.version) == (1, 2)


@pytest.mark.parametrize(
    ("batch", "first_line"),
    [([["bad"], TICKET_LINE], 1), ([TICKET_LINE], 1), ([["bad"]], 2)],
)
def test_modified_processed_batch_raises_instead_of_being_skipped(
    spark, tmp_path, store_root, batch, first_line
):
    original_extract = write_extract(
        tmp_path / "first",
        **INITIAL_TABLES,
        load_lines=make_load_lines(("tickets", ["bad"]))
    )
    load_tickets(spark, original_extract, store_root=store_root)
    modified_lines = [
        line | {"batch_id": 1}
        for line in make_load_lines(("tickets", *batch), first_id=first_line)
    ]
    modified_extract = write_extract(
        tmp_path / "second", **INITIAL_TABLES, load_lines=modified_lines
    )
    with pytest.raises(ValueError, match="new batch id"):
        load_tickets(spark, modified_extract, store_root=store_root)


def test_creation_date_defaults_to_today_only_when_omitted(spark, tmp_path):
    request_line = ["n1", "1", "1", "Loose latch"]
    lines = make_load_lines(
        ("service_requests", request_line), ("service_requests", [*request_line, None])
    )
    extract = write_extract(tmp_path, **INITIAL_TABLES, load_lines=lines)
    loaded_df = load_service_requests(spark, extract, today=date(2030, 1, 2))
    assert collect_sorted_rows(loaded_df.select("line_id", "creation_dt")) == [
        (1, date(2030, 1, 2))
    ]


def test_interrupted_load_commits_nothing_and_restart_loads_everything(
    spark, tmp_path, store_root
):
    task_fields = ["1", "Tightened", "30"]
    lines = make_load_lines(
        (
            "maintenance_tasks",
            ["7", *task_fields],
            ["8", *task_fields],
            ["9", *task_fields],
        ),
        ("maintenance_tasks", ["10", *task_fields]),
        ("maintenance_workers", ["9", "5"]),
        ("employees", MECHANIC_LINE, MECHANIC_LINE),
        ("employees", MECHANIC_LINE, ["ZZZ", *MECHANIC_LINE[1:]]),
    )
    extract = write_extract(tmp_path / "in", **INITIAL_TABLES, load_lines=lines)
    with stopped_after_writing("maintenance_workers", times=2):
        load_dataset(spark, extract, store_root=store_root)
    assert read_store_tables(spark, store_root) == {}

    load_result = collect_sorted_rows(
        load_dataset(spark, extract, store_root=store_root)
    )
    stored_tables = read_store_tables(spark, store_root)
    assert stored_tables.keys() >= TABLES.keys()
    assert stored_tables["maintenance_workers"] == [(7, 1), (8, 1), (9, 5)]
    assert [row[:2] for row in stored_tables["maintenance_tasks"]] == [
        (1, 7),
        (2, 8),
        (3, 9),
    ]
    assert audit_stored_references(spark, store_root).isEmpty()

    assert (
        collect_sorted_rows(load_dataset(spark, extract, store_root=store_root))
        == load_result
    )
    assert read_store_tables(spark, store_root) == stored_tables


def test_employee_load_recovers_from_failure_before_enrolment(
    spark, tmp_path, store_root
):
    extract = write_extract(
        tmp_path / "in",
        **INITIAL_TABLES,
        load_lines=make_load_lines(("employees", MECHANIC_LINE))
    )
    with stopped_after_writing("employees", times=2):
        load_employees(spark, extract, store_root=store_root)
    loaded_df = load_employees(spark, extract, store_root=store_root)
    assert collect_sorted_rows(
        loaded_df.select("employee_id", "job_code", "enrolled")
    ) == [(8, "M", True)]
    assert read_store_tables(spark, store_root)["maintenance_workers"] == [(8, 1)]


def test_build_is_restartable_between_stages(spark, awkward, store_root):
    with stopped_after_writing("airports", times=2):
        build_and_report(spark, awkward, store_root=store_root, key=KEY)
    assert Store(spark, store_root).names() == sorted([*TABLES, EMPLOYEE_VERSIONS])
    report_df = build_and_report(spark, awkward, store_root=store_root, key=KEY)
    assert_matches_reference_sql(report_df, "build_and_report", awkward)
    assert all(store_root in path for path in spark.table("fleet_status").inputFiles())


@pytest.mark.parametrize(
    ("job", "roster"),
    [
        (backfill_maintenance_workers, [(1, 4, False), (3, 1, True)]),
        (sync_maintenance_workers, [(1, 4, False), (2, 1, True), (3, 1, True)]),
    ],
)
def test_enrolment_is_insert_only(spark, tmp_path, store_root, job, roster):
    changes = [
        (1, 1, "F"),
        (2, 2, "M"),
        (3, 2, "F"),
        (4, 3, "m "),
        (4, 3, "m "),
        (5, 4, None),
    ]
    extract = write_extract(
        tmp_path / "in",
        employee_changes=rows("change_id employee_id job_code", *changes),
        maintenance_workers=rows("employee_id maintenance_level", (1, 4)),
    )
    for _ in range(2):
        assert collect_sorted_rows(job(spark, extract, store_root=store_root)) == roster


def test_upsert_updates_employees_and_maintenance_workers(spark, tmp_path, store_root):
    initial_extract = write_extract(
        tmp_path / "first",
        **INITIAL_TABLES,
        load_lines=make_load_lines(("employees", MECHANIC_LINE))
    )
    load_employees(spark, initial_extract, store_root=store_root)
    changes = rows("change_id employee_id job_code", (2, 7, "M"), (3, 7, "f "))
    update_extract = write_extract(tmp_path / "later", employee_changes=changes)
    upsert_employees(spark, update_extract, store_root=store_root)
    store = Store(spark, store_root)
    assert collect_sorted_rows(store.table("employees", "employee_id", "job_code")) == [
        (7, "F"),
        (8, "M"),
    ]
    assert collect_sorted_rows(store.table("maintenance_workers")) == [(7, 1), (8, 1)]


def test_interrupted_merge_preserves_previous_version(spark, awkward, store_root):
    with stopped_after_writing("current_employees", times=2):
        upsert_employees(spark, awkward, store_root=store_root, deliveries=3)
    previous_df = Store(spark, store_root).scan("current_employees")
    assert 0 < previous_df.groupBy().max("change_id").head()[0] <= 50
    for num_deliveries in (5, 1):
        merged_df = upsert_employees(
            spark, awkward, store_root=store_root, deliveries=num_deliveries
        )
        assert_matches_reference_sql(merged_df, "upsert_employees", awkward)
