"""Streams give the same tables for any batching, order, stop and replay."""

from datetime import date
from pathlib import Path

import pytest

from aerotally import Store
from aerotally.operators.roster import CURRENT_EMPLOYEES
from aerotally.sources.schema import EMPLOYEE_CHANGES
from aerotally.streaming.intake import stream_ticket_intake
from aerotally.streaming.repairs import stream_repair_costs
from aerotally.streaming.staff import (
    start_current_employees_stream,
    stream_employee_upsert,
    stream_maintenance_workers,
)
from aerotally.streaming.totals import (
    stream_airport_traffic,
    stream_customer_activity,
    stream_flight_revenue,
)
from tests.compare import assert_matches_reference_sql, collect_sorted_rows
from tests.extracts import KEY, rows, write_extract, write_table
from tests.failures import stopped_after_writing


def delete_last_checkpoint_commit(store_root):
    """Leave the checkpoint as if the query had died just after publishing its last batch."""
    (commits,) = Path(store_root).glob("checkpoints/*/commits")
    last = max(commits.glob("[0-9]*"), key=lambda path: int(path.name))
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    last.unlink()
    return int(last.name)


@pytest.mark.parametrize(
    ("job", "table", "options"),
    [
        (stream_maintenance_workers, "maintenance_workers", {}),
        (stream_employee_upsert, "current_employees", {}),
        (stream_ticket_intake, "tickets", {"key": KEY}),
        (stream_flight_revenue, "flight_totals", {}),
        (stream_customer_activity, "address_totals", {}),
        (stream_airport_traffic, "airport_traffic", {}),
        (stream_repair_costs, "monthly_repairs", {}),
    ],
)
def test_a_stop_before_or_after_publishing_loses_and_doubles_nothing(
    spark, awkward, store_root, job, table, options
):
    def run():
        return job(spark, awkward, store_root=store_root, batches=4, **options)

    with stopped_after_writing(table, times=3):
        run()
    assert_matches_reference_sql(run(), job.__name__, awkward)

    version = Store(spark, store_root).version
    assert delete_last_checkpoint_commit(store_root) == 3
    assert_matches_reference_sql(run(), job.__name__, awkward)
    assert Store(spark, store_root).version == version


def test_orders_wait_for_their_request_and_late_copies_are_dropped(
    spark, tmp_path, store_root
):
    def deliver(number, orders=(), requests=()):
        for name, given in (
            ("part_orders", rows("order_id service_request total_price", *orders)),
            (
                "service_requests",
                rows("service_request_number resolution_dt", *requests),
            ),
        ):
            write_table(
                tmp_path / "in" / f"{name}.parquet" / f"{number}.parquet", name, given
            )
        costs = stream_repair_costs(
            spark, tmp_path / "in", store_root=store_root, batches=1
        )
        return collect_sorted_rows(costs)

    may = date(2024, 5, 1)
    assert (
        deliver(1, orders=[(1, 7, "10"), (2, 8, "99")], requests=[(9, "2024-05-20")])
        == []
    )
    assert deliver(2, requests=[(7, "2024-05-31"), (8, None)]) == [("N1", may, 1, 10)]
    assert deliver(3, orders=[(1, 7, "10"), (3, 7, "-4"), (4, 9, "1")]) == [
        ("N1", may, 3, 7)
    ]


def test_a_single_file_that_changed_is_refused_rather_than_ignored(
    spark, tmp_path, store_root
):
    extract = write_extract(tmp_path / "in", flights=rows("flight_number", (1,)))
    stream_airport_traffic(spark, extract, store_root=store_root)
    write_extract(tmp_path / "in", flights=rows("flight_number", (1,), (2,)))
    with pytest.raises(ValueError, match="folder of files"):
        stream_airport_traffic(spark, extract, store_root=store_root)


def test_flight_totals_cannot_be_continued_as_of_another_time(spark, empty, store_root):
    stream_flight_revenue(spark, empty, store_root=store_root)
    with pytest.raises(ValueError, match="as of"):
        stream_flight_revenue(spark, empty, store_root=store_root, now="2025-01-01")


def test_a_running_stream_publishes_each_delivery_as_it_comes(
    spark, tmp_path, store_root
):
    inbox = tmp_path / "inbox"
    store = Store(spark, store_root)
    inbox.mkdir()
    changes = spark.readStream.schema(EMPLOYEE_CHANGES.schema).parquet(str(inbox))
    query = start_current_employees_stream(changes, store, every="100 milliseconds")
    try:
        for change_id, day, job, current in (
            (1, "2024-02-01", "m ", "M"),
            (2, "2024-01-01", "F", "M"),
            (3, "2024-02-01", None, None),
        ):
            change = rows(
                "change_id employee_id changed_at job_code", (change_id, 1, day, job)
            )
            write_table(tmp_path / "next.parquet", "employee_changes", change)
            (tmp_path / "next.parquet").rename(inbox / f"{change_id}.parquet")
            # The first wait may end on a poll that began before the file was there.
            query.processAllAvailable()
            query.processAllAvailable()
            stored = CURRENT_EMPLOYEES.read(Store(spark, store_root))
            assert collect_sorted_rows(stored.select("job_code")) == [(current,)]
    finally:
        query.stop()


def test_a_store_that_lost_its_checkpoint_is_refused(spark, awkward, store_root):
    with Store(spark, store_root).change() as draft:
        draft.set_note("last_batch:airport_traffic", 2)
    with pytest.raises(RuntimeError, match="is gone"):
        stream_airport_traffic(spark, awkward, store_root=store_root)


def test_streams_leave_the_session_settings_alone(spark, empty):
    before = spark.conf.getAll
    stream_airport_traffic(spark, empty)
    assert spark.conf.getAll == before
