"""Tests of the maintenance, staff and customer jobs against hand-computed results on a few rows.

All values, including the invalid ones, are synthetic. The snapshot time is 2024-06-01 12:00.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from aerotally.jobs import discover_jobs
from tests.compare import collect_sorted_rows
from tests.extracts import make_load_lines, rows, write_extract

JOBS = discover_jobs()
KM_PER_DEGREE = 111.319491
ADA, BO, CY, DEE = (f"{name}@mail.test" for name in ("ada", "bo", "cy", "dee"))
MAY_30 = date(2024, 5, 30)
MAY_31 = date(2024, 5, 31)
TODAY = date(2024, 6, 1)

# Job name -> (columns to compare, expected rows).
EXPECTED = {
    "employee_tenure": ("employee_id tenure", [(7, 1), (8, 0), (9, -2)]),
    "unenrolled_workers": ("employee_id maintenance_level", [(9, 1)]),
    "underqualified_work": (
        "service_request_number employee_id required_level worker_level task_count",
        [(1, 8, 3, 2, 2), (1, 9, 3, 1, 1)],
    ),
    "pilot_license_gaps": (
        "employee_id flight_number manufacturer model licensed_models",
        [(7, 4, "Acme", "Two", 1), (8, 1, "Acme", "One", 0)],
    ),
    "flights_without_pilot": ("flight_number crew_count", [(2, 1), (3, 0), (5, 0)]),
    "order_unit_price": (
        "order_id unit_price",
        list(
            enumerate(
                [Decimal("0.6666"), Decimal("-0.6666"), None, 8, 16, 32, 64, 128], 1
            )
        ),
    ),
    "unresolved_requests": ("service_request_number", [(3,), (4,)]),
    "request_spend": (
        "service_request_number order_count spend",
        [(1, 2, 4), (2, 2, 12), (3, 3, 112)],
    ),
    "fleet_repair_costs": ("repair_costs", [(16,)]),
    "service_request_costs": (
        "service_request_number days_to_resolve parts_cost task_count labour_minutes worker_count",
        [
            (1, 2, 4, 3, 65, 2),
            (2, -1, 12, 0, 0, 0),
            (3, None, 112, 0, 0, 0),
            (4, None, 0, 0, 0, 0),
        ],
    ),
    "service_backlog_daily": (
        "priority backlog_date opened closed backlog",
        [
            (1, MAY_30, 1, 0, 1),
            (1, MAY_31, 1, 1, 1),
            (1, TODAY, 0, 1, 0),
            (2, MAY_30, 0, 0, 0),
            (2, MAY_31, 1, 0, 1),
            (2, TODAY, 0, 0, 1),
        ],
    ),
    "parts_ordered_together": (
        "nsn_a nsn_b together baskets_a baskets_b lift",
        [(11, 12, 3, 3, 3, approx(4 / 3))],
    ),
    "upcoming_legs": (
        "plane departs",
        [("N2", datetime(2024, 6, 1, 11)), ("N2", datetime(2024, 7, 1, 8))],
    ),
    "earliest_departure": ("plane departs", [("N2", datetime(2024, 6, 1, 11))]),
    "flights_landed": ("flight_number", [(1,), (3,)]),
    "trailing_years": (
        "flight_number year_start",
        [
            (1, datetime(2023, 2, 28, 9)),
            (2, datetime(2022, 5, 1, 9)),
            (3, datetime(2023, 3, 1, 9)),
        ],
    ),
    "airport_positions": ("iata_code lat lon", [("AAA", 0, 0), ("BBB", 0, 1)]),
    "route_positions": (
        "origin destination origin_lon destination_lon",
        [("AAA", "BBB", 0, 1), ("AAA", "CCC", 0, None), ("BBB", "AAA", 1, 0)],
    ),
    "flight_bookings": (
        "flight_number tickets_sold revenue",
        [(1, 2, 30), (2, 0, 0), (3, 1, 30), (4, 0, 0), (5, 1, -5)],
    ),
    "route_revenue_rollup": (
        "grain origin destination arrival_month flight_count revenue passenger_km load_factor",
        [
            (0, "*", "*", "*", 3, 60, approx(2 * KM_PER_DEGREE), 3 / 8),
            (1, "AAA", "*", "*", 3, 60, approx(2 * KM_PER_DEGREE), 3 / 8),
            (2, "AAA", "BBB", "*", 2, 30, approx(2 * KM_PER_DEGREE), 2 / 8),
            (2, "AAA", "CCC", "*", 1, 30, 0, None),
            (3, "AAA", "BBB", "2023-05", 1, 0, 0, 0),
            (3, "AAA", "BBB", "2024-02", 1, 30, approx(2 * KM_PER_DEGREE), 2 / 4),
            (3, "AAA", "CCC", "2024-03", 1, 30, 0, None),
        ],
    ),
    "normalise_emails": (
        "customer_id email",
        list(enumerate([ADA, ADA, BO, CY, DEE], 1)),
    ),
    "customer_clusters": (
        "customer_id cluster_id cluster_size",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    ),
    "customer_value_ranks": (
        "email money_spent spend_rank running_spend",
        [(ADA, 30, 1, 60), (BO, 30, 1, 60), (CY, -5, 4, 55), (DEE, 0, 3, 60)],
    ),
    "assign_identity": (
        "line_id new_id",
        [(1, 1), (2, 2), (3, 1), (4, 2), (5, 3), (6, 4), (7, 41), (8, 42)],
    ),
    "resent_batches": (
        "target_table batch_id copy_of line_count",
        [("licenses", 2, 1, 1)],
    ),
    "typed_lines": (
        "line_id flight price birth_dt reservation",
        [(7, 1, Decimal("7.5"), date(1980, 2, 29), None), (8, 1, None, None, None)],
    ),
    "parsed_times": ("line_id value", [(7, datetime(1980, 2, 29)), (8, None)]),
}


@pytest.fixture(scope="module")
def carrier(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("carrier"),
        airports=rows(
            "iata_code lat lon", ("AAA", 0, 0), ("BBB", 0, 1), ("CCC", 91, 0)
        ),
        planes=rows(
            "registration_number model capacity", ("N1", "One", 4), ("N2", "Two", 9)
        ),
        flights=rows(
            "flight_number plane origin destination departure_dt_tm arrival_dt_tm",
            (1, "N1", "AAA", "BBB", "2024-02-29 08:00", "2024-02-29 09:00"),
            (2, "N1", "AAA", "BBB", "2023-05-01 08:00", "2023-05-01 09:00"),
            (3, "N9", "AAA", "CCC", "2024-03-01 08:00", "2024-03-01 09:00"),
            (4, "N2", "BBB", "AAA", "2024-06-01 11:00", "2024-06-01 13:00"),
            (5, "N2", "AAA", "BBB", "2024-07-01 08:00", "2024-07-01 09:00"),
        ),
        customer_accounts=rows(
            "customer_id email phone_country_code phone_subscriber_number",
            (1, ADA, None, None),
            (2, f"{ADA.upper()} ", 1, 5550100),
            (3, BO, 1, 5550100),
            (4, CY, None, 5550100),
            (5, DEE, None, 5550100),
        ),
        reservations=rows("reservation_id customer", (1, 1), (2, 2), (3, 3), (4, 4)),
        tickets=rows(
            "ticket_number flight price reservation",
            *[(10, 1, "10", 1)] * 2,
            (20, 1, "20", 2),
            (30, 3, "30", 3),
            (40, 5, "-5", 4),
        ),
        employee_changes=rows(
            "change_id employee_id start_dt job_code",
            (1, 7, "2024-05-31", "F"),
            (2, 8, "2024-06-30", "M"),
            (3, 9, "2024-08-01", "m "),
        ),
        maintenance_workers=rows("employee_id maintenance_level", (8, 2)),
        flight_crew=rows(
            "crew_id flight pilot",
            (7, 1, True),
            (7, 4, True),
            (8, 1, True),
            *[(7, 2, False)] * 2,
        ),
        service_requests=rows(
            "service_request_number priority maintenance_level creation_dt resolution_dt",
            (1, 1, 3, MAY_30, TODAY),
            (2, 1, 1, MAY_31, MAY_30),
            (3, 2, 1, MAY_31, None),
            (4, 2, 1, "2024-06-02", None),
        ),
        part_orders=rows(
            "order_id service_request part_nsn qty total_price",
            *[(1, 1, 11, 3, "2")] * 2,
            (2, 1, 12, -3, "2"),
            (3, 2, 11, 0, "4"),
            (4, 2, 12, 1, "8"),
            (5, 3, 11, 1, "16"),
            (6, 3, 12, 1, "32"),
            (7, 3, 12, 1, "64"),
            (8, 99, 13, 1, "128"),
        ),
        load_lines=make_load_lines(
            *[("licenses", ["7", "ACME ", "one"])] * 2,
            (
                "maintenance_tasks",
                *[["8", "1", "Tighten", "30"]] * 2,
                ["9", "1", "Inspect", "5"],
                ["9", "2", "Inspect", "soon"],
            ),
            (
                "tickets",
                [" 1", "+7.5", "Ada", "Vane", "1980-2-29"],
                ["1", "7,5", "Ada", "Vane", "19810229"],
            ),
        ),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, carrier, name):
    columns, expected = EXPECTED[name]
    assert (
        collect_sorted_rows(JOBS[name](spark, carrier).select(*columns.split()))
        == expected
    )
