"""Tests for the report jobs on a small flight dataset, with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from aerotally import Frames
from aerotally.plans.customers.bookings import customer_reservations
from aerotally.plans.customers.value import customer_activity
from aerotally.plans.fleet.status import fleet_status
from aerotally.plans.fleet.usage import km_flown
from aerotally.plans.flights.routes import flight_length
from aerotally.plans.maintenance.costs import repair_costs
from aerotally.plans.sales.passengers import flight_manifest
from aerotally.plans.sales.revenue import flight_revenue
from aerotally.plans.sql_api.register import (
    register_all,
    register_scalar_functions,
    register_views,
)
from aerotally.plans.staff.crew import crew_assignments
from aerotally.sources.schema import SchemaMismatch
from tests.compare import collect_sorted_rows
from tests.extracts import rows, write_extract

# Length of one degree of longitude and of latitude, measured from the equator.
KM_PER_DEGREE_LON = 111.319491
KM_PER_DEGREE_LAT = 110.574389


@pytest.fixture(scope="module")
def carrier(tmp_path_factory):
    """Now is 2024-06-01 12:00."""
    return write_extract(
        tmp_path_factory.mktemp("carrier"),
        airports=rows("iata_code lat lon", ("AAA", 0, 0), ("BBB", 0, 1), ("CCC", 1, 0)),
        planes=rows("registration_number", ("N1",), ("N2",), ("N3",)),
        customer_accounts=rows(
            "customer_id email", (1, "a@bc.test"), (2, "A@BC.test "), (3, "x@yz.test")
        ),
        reservations=rows("reservation_id customer", (1, 1), (2, 2), (3, 2)),
        flights=rows(
            "flight_number plane origin destination departure_dt_tm arrival_dt_tm",
            (1, "N1", "AAA", "BBB", "2024-05-01 08:00", "2024-05-01 09:00"),
            (2, "N1", "AAA", "CCC", "2024-06-01 11:00", "2024-06-01 12:00"),
            (3, "N1", "BBB", "AAA", "2023-06-01 10:00", "2023-06-01 11:59"),
            (4, "N1", "CCC", "AAA", "2024-06-02 08:00", "2024-06-02 09:00"),
            (5, "N1", "AAA", "BBB", "2024-06-02 08:00", "2024-06-02 10:00"),
            (6, "N2", "AAA", "BBB", "2024-06-01 11:30", "2024-06-01 12:30"),
            (7, "N2", "AAA", "AAA", "2024-05-02 08:00", "2024-05-02 09:00"),
            (8, "GHOST", "AAA", "BBB", "2024-05-03 08:00", "2024-05-03 09:00"),
        ),
        tickets=rows(
            "ticket_number flight price reservation",
            (1, 1, "100", 1),
            (1, 1, "100", 1),
            (2, 1, "50", None),
            (3, 4, "70", 2),
        ),
        service_requests=rows(
            "service_request_number priority resolution_dt",
            (1, 2, "2024-05-01"),
            (2, 1, None),
            (3, 3, None),
            (4, 1, "2023-06-01"),
            (5, 1, "2024-07-01"),
        ),
        part_orders=rows(
            "order_id service_request total_price",
            (1, 1, "2"),
            (2, 2, "10"),
            (3, 4, "20"),
            (4, 5, "40"),
        ),
        flight_crew=rows(
            "crew_id flight pilot", (2, 1, True), (2, 4, False), (3, 1, False)
        ),
    )


@pytest.mark.parametrize(
    ("flight", "km"),
    [(1, KM_PER_DEGREE_LON), (2, KM_PER_DEGREE_LAT), (7, 0), (99, None)],
)
def test_flight_length_for_single_flight(spark, carrier, flight, km):
    assert collect_sorted_rows(flight_length(spark, carrier, flight=flight)) == [
        (flight, approx(km))
    ]


@pytest.mark.parametrize(
    ("options", "km"),
    [
        pytest.param(
            {}, KM_PER_DEGREE_LON + KM_PER_DEGREE_LAT, id="a landing exactly now counts"
        ),
        pytest.param(
            {"end": date(2025, 1, 1)},
            KM_PER_DEGREE_LON + KM_PER_DEGREE_LAT,
            id="a future end is cut",
        ),
        pytest.param(
            {"end": "2024-05-15"},
            KM_PER_DEGREE_LON,
            id="start is a year before now, not end",
        ),
        pytest.param(
            {"start": "2023-06-01 11:59"},
            2 * KM_PER_DEGREE_LON + KM_PER_DEGREE_LAT,
            id="start counts",
        ),
        pytest.param({"start": "2024-06-01", "end": "2024-01-01"}, 0, id="reversed"),
        pytest.param(
            {"now": datetime(2024, 2, 29)}, KM_PER_DEGREE_LON, id="another now"
        ),
    ],
)
def test_km_flown_windows(spark, carrier, options, km):
    assert collect_sorted_rows(km_flown(spark, carrier, plane="n1  ", **options)) == [
        ("N1", approx(km))
    ]


@pytest.mark.parametrize(
    ("options", "cost"),
    [
        pytest.param({}, 2, id="the first day's midnight is before noon"),
        pytest.param({"start": date(2023, 6, 1)}, 22, id="start counts"),
        pytest.param({"end": date(2025, 1, 1)}, 42, id="a future end is kept"),
        pytest.param({"start": "2024-06-01", "end": "2024-01-01"}, 0, id="reversed"),
    ],
)
def test_repair_cost_windows(spark, carrier, options, cost):
    assert collect_sorted_rows(
        repair_costs(spark, carrier, plane="n1 ", **options)
    ) == [("N1", cost)]


@pytest.mark.parametrize("job", [km_flown, repair_costs])
def test_unknown_plane_returns_zero(spark, carrier, job):
    assert collect_sorted_rows(job(spark, carrier, plane="ghost")) == [("GHOST", 0)]
    assert job(spark, carrier, plane="ghost").dtypes == job(spark, carrier).dtypes


@pytest.mark.parametrize(
    ("job", "key", "column", "expected"),
    [
        (customer_reservations, {"customer": 2}, "ticket_number", [3]),
        (customer_reservations, {"customer": 1}, "ticket_number", [1]),
        (customer_reservations, {"customer": 3}, "ticket_number", []),
        (flight_manifest, {"flight": 1}, "ticket_number", [1, 2]),
        (crew_assignments, {"employee": 2}, "flight_number", [1, 4]),
    ],
)
def test_reports_filter_by_key(spark, carrier, job, key, column, expected):
    assert collect_sorted_rows(job(spark, carrier, **key).select(column)) == [
        (value,) for value in expected
    ]


def test_fleet_status_includes_ties_airborne_flights_and_idle_planes(spark, carrier):
    columns = [
        "registration_number",
        "origin",
        "km_flown",
        "number_open_srs",
        "max_priority",
    ]
    total_km = approx(2 * KM_PER_DEGREE_LON + KM_PER_DEGREE_LAT)
    assert collect_sorted_rows(fleet_status(spark, carrier).select(columns)) == [
        ("N1", "AAA", total_km, 2, 3),
        ("N1", "CCC", total_km, 2, 3),
        ("N2", "AAA", 0, 0, None),
        ("N3", None, 0, 0, None),
    ]


def test_revenue_includes_unreserved_tickets_and_excludes_arrivals_at_as_of_time(
    spark, carrier
):
    revenue_df = flight_revenue(spark, carrier).select(
        "flight_number", "tickets_sold", "revenue"
    )
    assert collect_sorted_rows(revenue_df) == [
        (1, 2, 150),
        (3, 0, 0),
        (7, 0, 0),
        (8, 0, 0),
    ]


def test_activity_groups_by_normalized_email_and_includes_future_flights(
    spark, carrier
):
    activity_df = customer_activity(spark, carrier)
    assert collect_sorted_rows(activity_df) == [
        ("a@bc.test", 2, 170),
        ("x@yz.test", 0, 0),
    ]


def test_jobs_accept_dataframes_and_paths(spark, carrier):
    tickets = spark.read.parquet(f"{carrier}/tickets.parquet")
    in_memory = Frames(
        spark, {"tickets": tickets.selectExpr("0 AS flight_number", "*")}
    )
    assert collect_sorted_rows(
        flight_manifest(spark, in_memory)
    ) == collect_sorted_rows(flight_manifest(spark, carrier))
    with pytest.raises(SchemaMismatch, match="price"):
        Frames(spark, {"tickets": tickets.drop("price")})


class TestFromSql:
    @pytest.fixture(scope="class", autouse=True)
    @classmethod
    def registered(cls, spark, carrier):
        register_all(spark, carrier)

    @pytest.mark.parametrize(
        ("query", "expected"),
        [
            (
                "SELECT flight_length(1), flight_length(99)",
                [(approx(KM_PER_DEGREE_LON), None)],
            ),
            (
                "SELECT km_flown('n1 '), km_flown('N9')",
                [(approx(KM_PER_DEGREE_LON + KM_PER_DEGREE_LAT), 0)],
            ),
            (
                "SELECT km_flown('N1', '1800-01-01', NULL)",
                [(approx(2 * KM_PER_DEGREE_LON + KM_PER_DEGREE_LAT),)],
            ),
            (
                "SELECT repair_costs('N1'), repair_costs('N1', NULL, DATE '2025-01-01')",
                [(2, 42)],
            ),
            ("SELECT repair_costs('N1', window_end => '2025-01-01')", [(42,)]),
            (
                "SELECT sum(flight_length(flight_number)) FROM carrier_flights WHERE plane = 'N2'",
                [(approx(KM_PER_DEGREE_LON),)],
            ),
            (
                "SELECT * FROM flight_manifest(1)",
                [(1, "Ada", "Vane"), (2, "Ada", "Vane")],
            ),
            (
                "SELECT flight_number, pilot FROM crew_assignments(2)",
                [(1, True), (4, False)],
            ),
            ("SELECT ticket_number, duration FROM customer_reservations(2)", [(3, 60)]),
            ("SELECT sum(revenue) FROM flight_revenue", [(150,)]),
            ("SELECT max(unit_price) FROM carrier_part_orders", [(Decimal(40),)]),
        ],
    )
    def test_query(self, spark, query, expected):
        assert collect_sorted_rows(spark.sql(query)) == expected

    def test_table_function_schema_matches_job_without_key_column(self, spark, carrier):
        for job in (customer_reservations, flight_manifest, crew_assignments):
            sql_df = spark.sql(f"SELECT * FROM {job.__name__}(1)")
            assert sql_df.dtypes == job(spark, carrier).dtypes[1:]


def test_reregistering_updates_as_of_time(spark, carrier):
    query = (
        "SELECT count(*), any_value(km_flown('N2', '2024-01-01')) FROM flight_revenue"
    )
    for now, expected in (
        ("2024-05-02", (2, 0)),
        (None, (8, approx(KM_PER_DEGREE_LON))),
    ):
        register_views(spark, carrier, now=now)
        register_scalar_functions(spark, carrier, now=now)
        assert collect_sorted_rows(spark.sql(query)) == [expected]


def test_unknown_plane_returns_zero_in_sql_and_python(spark, tmp_path):
    extract = write_extract(
        tmp_path,
        airports=rows("iata_code lon", ("AAA", 0), ("BBB", 1)),
        flights=rows("flight_number", (1,)),
        service_requests=rows(
            "service_request_number resolution_dt", (1, "2024-05-01")
        ),
        part_orders=rows("order_id service_request", (1, 1)),
    )
    register_scalar_functions(spark, extract)
    sql_df = spark.sql("SELECT km_flown('N1'), repair_costs('N1'), flight_length(1)")
    assert collect_sorted_rows(sql_df) == [(0, 0, approx(KM_PER_DEGREE_LON))]
    for job in (km_flown, repair_costs):
        assert collect_sorted_rows(job(spark, extract, plane="N1")) == [("N1", 0)]
