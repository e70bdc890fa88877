"""Tests that jobs run sequentially on one persistent store never lose, duplicate or overwrite data."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerotally import Extract, Store
from aerotally.operators.graphs import connected_components
from aerotally.operators.roster import apply_changes
from aerotally.plans.loading.batches import load_employees, load_tickets
from aerotally.plans.loading.tables import replace_table
from aerotally.plans.privacy.birth_dates import encrypt_birth_dates
from aerotally.plans.staff.employees import upsert_employees
from aerotally.plans.staff.workers import maintenance_employees
from aerotally.sources.files import StoragePath
from aerotally.sources.scratch import create_scratch_folder
from aerotally.streaming.intake import stream_ticket_intake
from aerotally.streaming.repairs import stream_repair_costs
from aerotally.streaming.staff import stream_employee_upsert
from aerotally.streaming.totals import stream_customer_activity, stream_flight_revenue
from tests.compare import collect_sorted_rows
from tests.extracts import KEY, make_load_lines, rows, write_extract, write_table

TICKET_LINE = ["1", "9.5", "Ada", "Vane", "1980-1-1"]
CHANGE_COLUMNS = "change_id employee_id changed_at job_code"


@pytest.mark.parametrize(
    "jobs",
    [
        (stream_ticket_intake, encrypt_birth_dates),
        (stream_ticket_intake, load_tickets),
        (load_tickets, stream_ticket_intake),
    ],
)
def test_existing_tickets_are_preserved_and_lines_load_exactly_once(
    spark, tmp_path, store_root, jobs
):
    extract = write_extract(
        tmp_path / "in",
        flights=rows("flight_number", (1,)),
        tickets=rows("ticket_number", (1,), (2,), (3,)),
        load_lines=make_load_lines(
            ("tickets", TICKET_LINE), ("tickets", TICKET_LINE, ["bad"])
        ),
    )
    for job in jobs:
        job(spark, extract, store_root=store_root, key=KEY)
    stored_df = Store(spark, store_root).table("tickets", "ticket_number", "price")
    assert collect_sorted_rows(stored_df) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 9.5),
        (5, 9.5),
    ]
    line_status_df = stream_ticket_intake(
        spark, extract, store_root=store_root, key=KEY
    )
    assert collect_sorted_rows(line_status_df.select("line_id", "status")) == [
        (1, "stored"),
        (2, "stored"),
        (3, "missing"),
    ]


@pytest.mark.parametrize("job", [upsert_employees, stream_employee_upsert])
def test_upsert_ignores_stale_employee_changes(spark, tmp_path, store_root, job):
    initial_changes = rows(
        CHANGE_COLUMNS, (1, 7, "2024-05-01", "f "), (2, 8, "2024-05-01", "F")
    )
    late_changes = rows(
        CHANGE_COLUMNS,
        (3, 7, "2023-01-01", "M"),
        (4, 8, "2024-05-01", "M"),
        (1, 7, "2024-05-01", "f "),
    )
    initial_extract = write_extract(
        tmp_path / "first", employee_changes=initial_changes
    )
    replace_table(spark, initial_extract, table="employees", store_root=store_root)
    merged_df = job(
        spark,
        write_extract(tmp_path / "late", employee_changes=late_changes),
        store_root=store_root,
    )
    versions_df = merged_df.select("employee_id", "change_id", "job_code")
    assert collect_sorted_rows(versions_df) == [(7, 1, "F"), (8, 4, "M")]
    employees = Store(spark, store_root).table("employees", "employee_id", "job_code")
    assert collect_sorted_rows(employees) == [(7, "f "), (8, "M")]


def test_merged_changes_are_immediately_visible_to_reports_and_loads(
    spark, tmp_path, store_root
):
    initial_extract = write_extract(
        tmp_path / "first",
        airports=rows("iata_code", ("AAA",)),
        employee_changes=rows(
            CHANGE_COLUMNS, (1, 7, "2024-01-01", "F"), (2, 8, "2024-01-01", "F")
        ),
        load_lines=make_load_lines(("employees", ["AAA", "Ada", "Vane", "20200101"])),
    )
    replace_table(spark, initial_extract, table="employees", store_root=store_root)
    new_changes = rows(
        CHANGE_COLUMNS,
        (3, 7, "2024-02-01", "M"),
        (4, 8, "2023-01-01", "M"),
        (5, 20, "2024-02-01", "M"),
    )
    incremental_extract = Extract(
        spark, write_extract(tmp_path / "later", employee_changes=new_changes)
    )
    with Store(spark, store_root).change() as draft:
        apply_changes(draft, incremental_extract.scan("employee_changes"))
    assert collect_sorted_rows(
        maintenance_employees(spark, store_root).select("employee_id")
    ) == [(7,), (20,)]
    assert (
        load_employees(spark, initial_extract, store_root=store_root).head().employee_id
        == 21
    )


def count_scanned_rows(spark, action):
    """Run the action and return its total input record count from Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        return context.statusStore().stageList(
            None, False, False, empty_quantiles, None
        )

    baseline_stage_id = list_stages().head().stageId()
    action()
    stages_newest_first = list_stages().iterator()
    total = 0
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        total += stage.inputRecords()
    return total


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (stream_ticket_intake, {"key": KEY}),
        (stream_flight_revenue, {}),
        (stream_customer_activity, {}),
        (stream_repair_costs, {}),
    ],
)
def test_rows_scanned_per_batch_do_not_scale_with_history_size(
    spark, tmp_path, configure, monkeypatch, job, options
):
    configure("parquet.page.row.count.limit", 100)
    monkeypatch.setattr(
        "aerotally.sources.merged.MergedTable.compacted", lambda *_: None
    )

    def ingest_batch(folder, batch_number, keys):
        for name, records in {
            "flights": rows("flight_number", *zip(keys)),
            "customer_accounts": rows("customer_id", *zip(keys)),
            "reservations": rows(
                "reservation_id customer", *((key, key) for key in keys)
            ),
            "tickets": rows(
                "ticket_number flight reservation", *((key, key, key) for key in keys)
            ),
            "service_requests": rows("service_request_number", *zip(keys)),
            "part_orders": rows(
                "order_id service_request", *((key, -key) for key in keys)
            ),
            "load_lines": make_load_lines(
                ("tickets", [str(keys[0]), *TICKET_LINE[1:], str(keys[0])]),
                first_id=batch_number,
            ),
        }.items():
            path = folder / "in" / f"{name}.parquet" / f"{batch_number}.parquet"
            write_table(path, name, records)
            pq.write_table(pq.read_table(path), path, row_group_size=100)
        job(
            spark, folder / "in", store_root=str(folder / "store"), batches=1, **options
        )

    def measure_incremental_scan(history_size):
        folder = tmp_path / str(history_size)
        ingest_batch(folder, 1, range(1, history_size))
        return count_scanned_rows(
            spark,
            lambda: ingest_batch(folder, 2, range(history_size, history_size + 10)),
        )

    assert measure_incremental_scan(5000) <= 1.2 * measure_incremental_scan(500)


def test_connected_components_cleans_up_intermediate_results(spark):
    scratch_root = StoragePath(
        spark, str(create_scratch_folder(spark, "probe")).rpartition("/")[0]
    )
    folders_before = set(scratch_root.children())
    edges_df = spark.range(40).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    assert connected_components(edges_df).select("component").distinct().count() == 1
    assert len(set(scratch_root.children()) - folders_before) == 1
