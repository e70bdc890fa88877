"""Tests that layouts preserve all rows, sort or bucket them, and enable data skipping."""

from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerotally import Extract, Store
from aerotally.functions.temporal import moment
from aerotally.plans.fleet.status import next_flight
from aerotally.plans.fleet.usage import km_flown
from aerotally.plans.layouts.copies import (
    layout_flights_by_arrival,
    layout_flights_by_departure,
    layout_tickets_by_flight,
    maintain_layouts,
)
from aerotally.plans.loading.batches import build_and_report, load_tickets
from aerotally.plans.loading.tables import replace_table
from aerotally.plans.privacy.birth_dates import (
    encrypt_birth_dates,
    rotate_birth_date_key,
)
from aerotally.plans.sales.passengers import flight_manifest
from aerotally.sources.dataset import OverlayDataset
from aerotally.sources.layouts import (
    FLIGHTS_BY_ARRIVAL,
    FLIGHTS_BY_DEPARTURE,
    TICKETS_BY_FLIGHT,
)
from aerotally.sources.store import IncompletePurgeError
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_table,
    get_final_plan,
    count_node_output_rows,
    collect_sorted_rows,
)
from tests.extracts import KEY, OTHER_KEY, make_load_lines, rows, write_extract
from tests.failures import stopped_after_writing

parametrize_time_layouts = pytest.mark.parametrize(
    ("job", "layout"),
    [
        (layout_flights_by_arrival, FLIGHTS_BY_ARRIVAL),
        (layout_flights_by_departure, FLIGHTS_BY_DEPARTURE),
    ],
)


def assert_files_sorted(df, column):
    for path in df.inputFiles():
        values = pq.read_table(path)[column].to_pylist()
        assert values == sorted(values)


@parametrize_time_layouts
def test_files_cover_non_overlapping_time_ranges(
    spark, awkward, store_root, job, layout
):
    job(spark, awkward, store_root=store_root, files=3)
    layout_df = job(spark, awkward, store_root=store_root, files=12)
    file_ranges = collect_sorted_rows(
        layout_df.groupBy("stored_file").agg(F.min(layout.column), F.max(layout.column))
    )
    assert len(file_ranges) == 12
    assert all(
        a[1] <= b[0] for a, b in pairwise(sorted(row[1:] for row in file_ranges))
    )
    stored_df = layout.read(Store(spark, store_root)).drop("stored_file")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        Extract(spark, awkward).table("flights")
    )
    assert_files_sorted(stored_df, layout.column)


@parametrize_time_layouts
def test_range_scan_is_inclusive_and_skips_other_files(
    spark, medium, store_root, job, layout
):
    job(spark, medium, store_root=store_root, files=20)
    flights_df = Extract(spark, medium).table("flights")
    times = [time for (time,) in collect_sorted_rows(flights_df.select(layout.column))]
    start, end = times[1000], times[1100]
    result_df = layout.between(Store(spark, store_root), start, end)
    assert count_node_output_rows(result_df, "Scan") < len(times) / 5
    in_range = F.col(layout.column).between(moment(start), moment(end))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        flights_df.where(in_range)
    )


def test_tickets_are_bucketed_and_sorted_by_flight(spark, awkward, store_root):
    layout_tickets_by_flight(spark, awkward, store_root=store_root, buckets=3)
    layout_df = layout_tickets_by_flight(spark, awkward, store_root=store_root)
    buckets_by_flight = defaultdict(set)
    for flight, bucket in collect_sorted_rows(layout_df.select("flight", "bucket")):
        buckets_by_flight[flight].add(bucket)
    assert all(len(buckets) == 1 for buckets in buckets_by_flight.values())
    assert set().union(*buckets_by_flight.values()) == set(range(8))

    stored_df = TICKETS_BY_FLIGHT.table(Store(spark, store_root))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        Extract(spark, awkward).table("tickets")
    )
    assert_files_sorted(stored_df, "flight")


def test_bucket_pruning_works_with_fresh_catalog(spark, awkward, store_root):
    layout_tickets_by_flight(spark, awkward, store_root=store_root)
    for table in spark.catalog.listTables(pattern="tickets_by_flight_*"):
        spark.sql(f"DROP TABLE {table.name}")
    store = Store(spark, store_root)
    manifest_df = TICKETS_BY_FLIGHT.lookup(store, 1)
    assert len({path.rpartition("_")[2] for path in manifest_df.inputFiles()}) == 1
    tickets_df = Extract(spark, awkward).table("tickets")
    assert collect_sorted_rows(manifest_df) == collect_sorted_rows(
        tickets_df.where("flight = 1")
    )
    assert "Exchange" not in get_final_plan(
        TICKETS_BY_FLIGHT.table(store).groupBy("flight").count()
    )


def test_lookups_are_correct_after_encryption_rewrites_layout(
    spark, awkward, store_root
):
    layout_tickets_by_flight(spark, awkward, store_root=store_root)
    expected = collect_sorted_rows(
        TICKETS_BY_FLIGHT.lookup(Store(spark, store_root), 1).drop("birth_dt")
    )
    encrypt_birth_dates(spark, awkward, store_root=store_root, key=KEY)
    store = Store(spark, store_root)
    assert (
        collect_sorted_rows(TICKETS_BY_FLIGHT.lookup(store, 1).drop("encrypted_dob"))
        == expected
    )
    assert TICKETS_BY_FLIGHT.table(store).where("flight = 1").count() == len(expected)


def test_layouts_stay_in_sync_with_base_table_writes(
    spark, awkward, store_root, monkeypatch
):
    def assert_layout_in_sync():
        store = Store(spark, store_root)
        tickets_df = store.table("tickets")
        layout_df = TICKETS_BY_FLIGHT.read(store)
        assert collect_sorted_rows(
            TICKETS_BY_FLIGHT.table(store)
        ) == collect_sorted_rows(tickets_df)
        assert layout_df.where("bucket != pmod(hash(flight), 5)").isEmpty()
        manifest_df = flight_manifest(spark, store, flight=1)
        assert len({path.rpartition("_")[2] for path in manifest_df.inputFiles()}) == 1
        assert manifest_df.count() == tickets_df.where("flight = 1").count()

    job_kwargs = {"store_root": store_root}
    layout_tickets_by_flight(spark, awkward, buckets=5, **job_kwargs)
    assert not load_tickets(spark, awkward, **job_kwargs).isEmpty()
    assert_layout_in_sync()
    rotate_birth_date_key(spark, awkward, key=KEY, new_key=OTHER_KEY, **job_kwargs)
    assert_layout_in_sync()
    replace_table(spark, awkward, table="tickets", key=OTHER_KEY, **job_kwargs)
    monkeypatch.setattr("aerotally.sources.store.FOLDERS_PER_MERGE", 2)
    with Store(spark, store_root).change() as txn:
        ticket_df = txn.scan("tickets").where("ticket_number = 1")
        for number in (-1, -2, -3):
            txn.append(
                "tickets",
                ticket_df.withColumn("ticket_number", F.lit(number).cast("bigint")),
            )
    assert_layout_in_sync()


@pytest.mark.parametrize(
    ("job", "options"), [(km_flown, {"start": "2024-05-25"}), (next_flight, {})]
)
def test_reports_skip_flights_outside_time_range(
    spark, medium, store_root, job, options
):
    replace_table(spark, medium, table="flights", store_root=store_root)
    layout_flights_by_arrival(spark, medium, store_root=store_root, files=20)
    extract = Extract(spark, medium)
    report_df = job(spark, OverlayDataset(Store(spark, store_root), extract), **options)
    assert (
        count_node_output_rows(report_df, "Scan", "arrival_dt_tm")
        < extract.scan("flights").count() / 4
    )
    assert_same_table(report_df, job(spark, extract, **options).toArrow())


def test_layout_maintenance_is_restartable_and_idempotent(spark, awkward, store_root):
    with stopped_after_writing("tickets_by_flight", times=3):
        maintain_layouts(spark, awkward, store_root=store_root, key=KEY)
    for _ in range(2):
        report_df = maintain_layouts(spark, awkward, store_root=store_root, key=KEY)
        assert_matches_reference_sql(report_df, "maintain_layouts", awkward)
    store = Store(spark, store_root)
    for layout in (FLIGHTS_BY_ARRIVAL, FLIGHTS_BY_DEPARTURE, TICKETS_BY_FLIGHT):
        assert collect_sorted_rows(store.scan(layout.name)) == collect_sorted_rows(
            store.table(layout.of)
        )
        assert_files_sorted(store.scan(layout.name), layout.column)


@pytest.fixture
def one_new_ticket(tmp_path):
    """Write an extract with 500 existing tickets and one load line for a fictional passenger."""
    return write_extract(
        tmp_path / "extract",
        airports=rows("iata_code lon", ("AAA", 0), ("BBB", 1)),
        planes=rows("registration_number", ("N1",)),
        flights=rows("flight_number", *((n,) for n in range(20))),
        tickets=rows("ticket_number flight", *((n, n % 20) for n in (*range(500), 7))),
        load_lines=make_load_lines(
            ("tickets", ["3", "10", "Ada", "Vane", "19800101", None])
        ),
    )


def test_layout_maintenance_shuffles_only_new_tickets(
    spark, one_new_ticket, store_root, shuffled_into_buckets
):
    report_df = maintain_layouts(spark, one_new_ticket, store_root=store_root, key=KEY)
    assert shuffled_into_buckets == [0, 1, 1]
    assert_matches_reference_sql(report_df, "maintain_layouts", one_new_ticket)
    store = Store(spark, store_root)
    layout_df = TICKETS_BY_FLIGHT.read(store)
    assert layout_df.where("bucket = pmod(hash(flight), 8)").count() == 501
    assert collect_sorted_rows(layout_df.drop("bucket")) == collect_sorted_rows(
        store.table("tickets")
    )
    assert_files_sorted(layout_df, "flight")


def test_build_does_not_shuffle_existing_tickets_after_encryption(
    spark, one_new_ticket, store_root, shuffled_into_buckets
):
    report_df = build_and_report(spark, one_new_ticket, store_root=store_root, key=KEY)
    assert shuffled_into_buckets == [1]
    assert_matches_reference_sql(report_df, "build_and_report", one_new_ticket)
    store = Store(spark, store_root)
    assert collect_sorted_rows(TICKETS_BY_FLIGHT.table(store)) == collect_sorted_rows(
        store.table("tickets")
    )
    assert flight_manifest(spark, store, flight=3).count() == 26


@pytest.mark.parametrize("job", [build_and_report, maintain_layouts])
def test_existing_ticket_ciphertext_is_written_once(
    spark, one_new_ticket, store_root, job
):
    job(spark, one_new_ticket, store_root=store_root, key=KEY)
    footers = map(pq.read_metadata, Path(store_root).rglob("*.parquet"))
    # Only the newly loaded ticket is written to both the base table and the layout files.
    assert (
        sum(
            footer.num_rows
            for footer in footers
            if "encrypted_dob" in footer.schema.names
        )
        == 500 + 2
    )
    store = Store(spark, store_root)
    layout_df = TICKETS_BY_FLIGHT.read(store)
    bucketed_df = TICKETS_BY_FLIGHT.table(store)
    assert layout_df.where("bucket = pmod(hash(flight), 8)").count() == 501
    assert_files_sorted(layout_df, "flight")
    assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(
        store.table("tickets")
    )
    ticket_counts_df = bucketed_df.groupBy("flight").count()
    assert "Exchange" not in get_final_plan(ticket_counts_df)
    assert collect_sorted_rows(ticket_counts_df) == [
        (flight, 25 + (flight == 3)) for flight in range(20)
    ]

    rebucketed_df = layout_tickets_by_flight(
        spark, store, store_root=store_root, key=KEY, buckets=3
    )
    assert (
        rebucketed_df.where("bucket = pmod(hash(flight), 3)").count()
        == rebucketed_df.count()
        == 501
    )


def test_build_distinguishes_empty_buckets_from_interrupted_write(
    spark, one_new_ticket, store_root, monkeypatch
):
    job_kwargs = {"store_root": store_root, "key": KEY}
    layout_tickets_by_flight(spark, one_new_ticket, **job_kwargs)
    replace_table(spark, one_new_ticket, table="tickets", **job_kwargs)
    ticket_counts_df = (
        TICKETS_BY_FLIGHT.table(Store(spark, store_root)).groupBy("flight").count()
    )
    assert collect_sorted_rows(ticket_counts_df) == [
        (flight, 25) for flight in range(20)
    ]
    # Simulate the temporary directory left behind by an interrupted write.
    Path(store_root, "tables/tickets/whole-stopped/_temporary").mkdir(parents=True)
    monkeypatch.setattr("aerotally.sources.store._made_in_this_run", {})
    with pytest.raises(IncompletePurgeError) as exc_info:
        build_and_report(spark, one_new_ticket, **job_kwargs)
    assert [Path(folder).name for folder in exc_info.value.folders] == ["whole-stopped"]
