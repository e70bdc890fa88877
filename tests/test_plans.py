"""Tests for the query plan properties that let jobs scale to large datasets."""

import re
from datetime import datetime, timedelta

import pytest

from aerotally import Extract, Store
from aerotally.jobs import discover_jobs
from aerotally.operators.flights import with_distance_km
from aerotally.operators.skew import HEAVY_GROUP_SETTING
from aerotally.plans.loading.tables import replace_table
from aerotally.plans.sql_api.register import (
    register_scalar_functions,
    register_table_functions,
)
from tests.compare import (
    assert_matches_reference_sql,
    get_final_plan,
    count_node_output_rows,
    collect_sorted_rows,
)
from tests.extracts import rows, write_extract

JOBS = discover_jobs()


@pytest.fixture(autouse=True)
def planned_as_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)


def find_scan_line(plan, table):
    return next(line for line in plan.splitlines() if f"/{table}.parquet" in line)


@pytest.mark.parametrize(
    ("job", "options", "table", "pushed"),
    [
        ("flight_manifest", {"flight": 7}, "tickets", "EqualTo(flight,7)"),
        ("flight_length", {"flight": 7}, "flights", "EqualTo(flight_number,7)"),
        ("crew_assignments", {"employee": 1}, "flight_crew", "EqualTo(crew_id,1)"),
        (
            "customer_reservations",
            {"customer": 1},
            "reservations",
            "EqualTo(customer,1)",
        ),
        ("km_flown", {"plane": "n1 "}, "flights", "EqualTo(plane,N1)"),
        (
            "repair_costs",
            {},
            "service_requests",
            "GreaterThanOrEqual(resolution_dt,2023-06-01)",
        ),
        ("plane_economics", {}, "tickets", "GreaterThanOrEqual(flight,"),
        ("customer_activity", {}, "tickets", "IsNotNull(reservation)"),
        ("check_email", {}, "load_lines", "EqualTo(target_table,customer_accounts)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward, job, options, table, pushed):
    assert pushed in find_scan_line(
        get_final_plan(JOBS[job](spark, awkward, **options)), table
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("flight_revenue", ["ticket_number", "flight", "price"]),
        ("customer_activity", ["ticket_number", "price", "reservation"]),
    ],
)
def test_ticket_scan_prunes_unused_columns(spark, awkward, job, columns):
    scan_line = find_scan_line(get_final_plan(JOBS[job](spark, awkward)), "tickets")
    assert (
        re.findall(r"(\w+):", scan_line.partition("ReadSchema: struct<")[2]) == columns
    )


def test_stored_table_is_read_without_deduplication(spark, awkward, store_root):
    replace_table(spark, awkward, table="tickets", store_root=store_root)
    assert "Exchange" not in get_final_plan(
        JOBS["flight_manifest"](spark, Store(spark, store_root))
    )


def test_routes_are_broadcast_only_with_few_airports(spark, awkward, monkeypatch):
    dataset = Extract(spark, awkward)
    broadcast_df = with_distance_km(dataset.table("flights"), dataset.table("airports"))
    monkeypatch.setattr("aerotally.operators.skew._MAX_BROADCAST_KEYS", 10)
    shuffled_df = with_distance_km(dataset.table("flights"), dataset.table("airports"))
    assert "Broadcast" in get_final_plan(broadcast_df)
    assert "Broadcast" not in get_final_plan(shuffled_df)
    assert collect_sorted_rows(broadcast_df) == collect_sorted_rows(shuffled_df)


def test_table_function_shuffles_only_requested_customer_tickets(spark, awkward):
    register_table_functions(spark, awkward)
    dataset = Extract(spark, awkward)
    reservations_df = (
        dataset.scan("reservations")
        .where("customer = 2")
        .toDF("reservation", "customer")
    )
    result_df = spark.sql("SELECT * FROM customer_reservations(2)")
    shuffled_row_count = count_node_output_rows(
        result_df, "^Exchange", mentioning="reservation"
    )
    assert (
        shuffled_row_count
        <= dataset.scan("tickets").join(reservations_df, "reservation").count()
        < 100
    )


def test_sql_function_pushes_down_literal_plane_filter(spark, awkward):
    register_scalar_functions(spark, awkward)
    assert "EqualTo(plane,N1)" in get_final_plan(spark.sql("SELECT km_flown('n1 ')"))


def test_per_flight_time_window_join_scales_linearly(spark, tmp_path):
    def measure_join_rows_per_flight(num_flights):
        arrivals = [
            (n, datetime(2023, 1, 1) + timedelta(hours=n)) for n in range(num_flights)
        ]
        extract = write_extract(
            tmp_path / str(num_flights),
            airports=rows("iata_code lon", ("AAA", 0), ("BBB", 1)),
            planes=rows("registration_number", ("N1",)),
            flights=rows("flight_number arrival_dt_tm", *arrivals),
        )
        register_scalar_functions(spark, extract)
        leg_count_expr = (
            "round(km_flown(plane, '1800-01-01', arrival_dt_tm) / 111.319491)"
        )
        cumulative_legs_df = (
            Extract(spark, extract)
            .scan("flights")
            .selectExpr("flight_number + 1", leg_count_expr)
        )
        join_row_count = count_node_output_rows(cumulative_legs_df, "Join")
        assert all(
            expected == actual
            for expected, actual in collect_sorted_rows(cumulative_legs_df)
        )
        return join_row_count / num_flights

    assert (
        measure_join_rows_per_flight(1000)
        <= 1.05 * measure_join_rows_per_flight(500)
        < 10
    )


def test_fleet_wide_scalar_function_lookups_are_not_broadcast(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    fleet = [(n, f"N{n}") for n in range(200)]
    repairs = [(n, plane, "2024-05-01") for n, plane in fleet]
    extract = write_extract(
        tmp_path,
        airports=rows("iata_code lon", ("AAA", 0), ("BBB", 1)),
        planes=rows("capacity registration_number", *fleet),
        flights=rows("flight_number plane", *fleet),
        service_requests=rows("service_request_number plane resolution_dt", *repairs),
        part_orders=rows("order_id service_request", *((n, n) for n, _ in fleet)),
    )
    report_df = JOBS["sql_scalar_functions"](spark, extract)
    assert not re.search(r"BroadcastHashJoin .*\bcell#", get_final_plan(report_df))
    assert assert_matches_reference_sql(
        report_df, "sql_scalar_functions", extract
    ) == 5 * len(fleet)


def test_table_function_call_keys_are_not_broadcast(spark, awkward, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    report_df = JOBS["sql_table_functions"](spark, awkward)
    # Only the joins between function calls and their results are null-safe, so isnull marks them.
    assert not re.search(
        r"BroadcastHashJoin .*isnull\(.*BuildLeft", get_final_plan(report_df)
    )


def test_deduplication_parallelism_scales_with_table_size(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(
        "aerotally.sources.dataset._STORED_BYTES_PER_TASK", 2000, raising=False
    )
    configure(HEAVY_GROUP_SETTING, 100)
    for num_tickets in (3000, 9000):
        ticket_rows = [(n, 1) for n in (*range(num_tickets), *range(10), *[7] * 1000)]
        extract = write_extract(
            tmp_path / str(num_tickets),
            planes=rows("registration_number", ("N1",)),
            flights=rows("flight_number", (1,)),
            customer_accounts=rows("customer_id", (1,), (2,)),
            reservations=rows("reservation_id customer", (1, 1)),
            tickets=rows("ticket_number reservation", *ticket_rows),
        )
        tickets_df = Extract(spark, extract).table("tickets")
        partition_sizes = collect_sorted_rows(
            tickets_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(size for _, size in partition_sizes) < 600
        assert count_node_output_rows(tickets_df, "^Exchange") < num_tickets + 100
        report_df = JOBS["sql_table_functions"](spark, extract)
        assert_matches_reference_sql(report_df, "sql_table_functions", extract)
