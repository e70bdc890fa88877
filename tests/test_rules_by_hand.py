"""Tests for validation, load and analytics jobs against results hand-computed from the rules.

All test data, including the invalid values, is synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from aerotally.jobs import discover_jobs
from tests.compare import collect_sorted_rows
from tests.extracts import rows, write_extract

JOBS = discover_jobs()
KM_PER_DEGREE = 111.319491
NULL_ADDRESS = [None] * 4
PERSON = ["Ada", "Vane"]
FLIGHT_LEG_FIELDS = ["20240310 02:30:00", "NULL", None, "bbb", "2024-3-9"]

# batch_id is line_id // 10, so lines share a batch only if their IDs differ in just the last digit.
LOAD_LINES = {
    "airports": {
        10: ["ddd ", "Field", *NULL_ADDRESS, "Nowhere", "-90", "200"],
        20: ["aaa", "Field", *NULL_ADDRESS, "Nowhere", "0", "0"],
        30: ["EEEE", "Field", *NULL_ADDRESS, "Nowhere", "90.5"],
    },
    "customer_accounts": {
        40: [*PERSON, "A b@@c.De ", "+49"],
        50: [*PERSON, "ada@mail.test"],
        51: [*PERSON, "a@b.de"],
        60: ["𠃆" * 26, "Vane", None],
    },
    "spares": {
        70: ["1", "Bolt", "ea "],
        80: ["2", "Oil", " L"],
        90: ["01", "Nut", "KG"],
    },
    "part_vendors": {100: ["Acme", "Town", None, None, "Nowhere"]},
    "part_orders": {110: ["1", "1", "1", "0", "-2.5"], 120: ["2", "1", "1", "1", "1"]},
    "employees": {
        130: ["AAA", *PERSON, "20200101", "m "],
        140: ["ZZZ", *PERSON, "20230229", ""],
    },
    "flights": {
        150: ["n1 ", "AAA", *FLIGHT_LEG_FIELDS],
        160: ["N1", "DDD", *FLIGHT_LEG_FIELDS],
    },
    "service_requests": {
        170: ["N1", "4", "0", "Latch"],
        180: ["N1", "256", "5", "Latch", None],
    },
    "maintenance_workers": {190: ["7", "6", None]},
    "flight_crew": {
        200: [" 07", "2"],
        210: ["7", "2", "1"],
        220: ["7", "1"],
        230: ["7", "7"],
    },
}

EXPECTED = {
    "check_not_null": [
        (30, "lon", "airports", 3),
        (60, "email", "customer_accounts", 6),
        (180, "creation_dt", "service_requests", 18),
    ],
    "check_primary_key": [
        (20, "airports", "AAA", True, 20),
        (90, "spares", "1", False, 70),
        (210, "flight_crew", "7/2", False, 200),
        (220, "flight_crew", "7/1", True, 220),
    ],
    "check_foreign_keys": [
        (140, "home_airport", "employees", "airports", "ZZZ"),
        (230, "flight", "flight_crew", "flights", "7"),
    ],
    "check_email": [(51, 5, "a@b.de")],
    "check_unit_of_measure": [(80, 8, " L")],
    "check_job_code": [(140, 14, "")],
    "check_ranges": [
        (170, "maintenance_level", "service_requests", 0),
        (170, "priority", "service_requests", 4),
        (190, "maintenance_level", "maintenance_workers", 6),
    ],
    "check_type_bounds": [
        (30, 1, "airports", "iata_code", "length"),
        (30, 8, "airports", "lat", "type"),
        (60, 1, "customer_accounts", "f_name", "length"),
        (140, 4, "employees", "start_dt", "type"),
        (180, 2, "service_requests", "priority", "type"),
        (190, 3, "maintenance_workers", None, "surplus"),
    ],
    "load_airports": [("DDD", 10, "Field", *NULL_ADDRESS, "Nowhere", -90, 200, 4326)],
    "load_customers": [(6, 40, *PERSON, "a b@@c.de", 49, None)],
    "load_flights": [
        (5, 150, "N1", "AAA", datetime(2024, 3, 10, 2, 30), "NULL", None)
        + ("BBB", datetime(2024, 3, 9), None, None)
    ],
    "load_part_orders": [(1, 110, 1, 1, 1, 0, Decimal("-2.5"), "EA", "Acme")],
    "load_flight_crew": [(7, 2, False, 200)],
    "load_employees": [(8, 130, "AAA", *PERSON, date(2020, 1, 1), "M", True)],
    "load_dataset": sorted(
        [
            ("airports", 1, 1, 0, True, None, None),
            ("customer_accounts", 4, 1, 0, True, 6, 6),
            ("customer_accounts", 5, 2, 1, False, None, None),
            ("spares", 7, 1, 0, True, None, None),
            ("part_vendors", 10, 1, 0, True, 1, 1),
            ("part_orders", 11, 1, 0, True, 1, 1),
            ("employees", 13, 1, 0, True, 8, 8),
            ("flights", 15, 1, 0, True, 5, 5),
            ("flights", 16, 1, 0, True, 6, 6),
            ("flight_crew", 20, 1, 0, True, None, None),
            *(
                (table, line_id // 10, 1, 1, False, None, None)
                for table, lines in LOAD_LINES.items()
                for line_id in lines.keys()
                & {
                    20,
                    30,
                    60,
                    80,
                    90,
                    120,
                    140,
                    170,
                    180,
                    190,
                    210,
                    220,
                    230,
                }
            ),
        ]
    ),
    "defaulted_values": [
        (170, "service_requests", "creation_dt", "2024-06-01"),
        *((line_id, "flight_crew", "pilot", "false") for line_id in (200, 220, 230)),
    ],
    "account_activity": [(5, 2, 50)],
    "customer_tickets": [
        (5, "ada@mail.test", 1, 1, 10),
        (5, "ada@mail.test", 1, 3, 40),
    ],
    "reserved_seats": [
        (*seat, "N1", "One")
        for seat in ((5, 1, 1, 2), (5, 1, 3, 1), (8, 2, 2, 3), (9, 3, 4, 1))
    ],
    "duplicate_bookings": [(4, 1, 80, 3), (5, 1, 160, 3)],
    "passenger_age_bands": [(date(2024, 1, 1), 40, 5, 310)],
    "stream_flight_revenue": [(1, 3, 280), (2, 1, 10), (3, 1, 20), (4, 0, 0)],
    "stream_customer_activity": [("ada@mail.test", 2, 50)],
    "request_waiting_days": [
        (1, datetime(2024, 1, 31), 395),
        (2, datetime(2024, 6, 1, 12), 123),
    ],
    "route_distance": [
        ("AAA", "BBB", approx(KM_PER_DEGREE)),
        ("BBB", "CCC", approx(2 * KM_PER_DEGREE)),
        ("CCC", "XXX", None),
    ],
    "km_flown_rolling": [
        (1, "N1", 3, approx(4 * KM_PER_DEGREE)),
        (2, "N1", 1, approx(2 * KM_PER_DEGREE)),
        (3, "N1", 2, approx(3 * KM_PER_DEGREE)),
        (4, "N2", 1, 0),
    ],
    "plane_economics": [("N1", 3, approx(4 * KM_PER_DEGREE), 310, 0, 310, 0)],
    "crew_job_at_departure": [(7, 1, 3, "AAA", None, False)],
    "crew_rolling_minutes": [(7, date(2024, 1, 30), 1, 27 * 60, 27 * 60)],
    "airborne_peak": [
        (date(2024, 1, 30), 1, datetime(2024, 1, 30, 22)),
        (date(2024, 1, 31), 2, datetime(2024, 1, 31, 8)),
        (date(2024, 2, 1), 1, datetime(2024, 2, 1)),
    ],
    "shortest_route_km": [
        ("AAA", "BBB", approx(KM_PER_DEGREE), 1),
        ("AAA", "CCC", approx(3 * KM_PER_DEGREE), 2),
        ("BBB", "CCC", approx(2 * KM_PER_DEGREE), 1),
    ],
    "customer_cohorts": [
        (date(2024, 1, 1), 0, 2, 2, 30),
        (date(2024, 1, 1), 1, 1, 2, 40),
        (date(2024, 2, 1), 0, 1, 1, 80),
    ],
    "employee_history": [
        (7, datetime(2020, 1, 1), datetime(2022, 1, 1), "AAA", "F"),
        (7, datetime(2022, 1, 1), None, "AAA", None),
    ],
    "flights_with_open_requests": [
        (1, "N1", 2, 3, date(2023, 1, 1)),
        (2, "N1", 1, 1, date(2024, 1, 30)),
        (3, "N1", 1, 1, date(2024, 1, 30)),
    ],
    "plane_schedule_conflicts": [
        (1, 2, "N1", datetime(2024, 1, 31, 8), datetime(2024, 1, 31, 9)),
        (1, 3, "N1", datetime(2024, 1, 31, 9), datetime(2024, 1, 31, 10)),
    ],
    "plane_turnarounds": [
        (1, "N1", None, None, None),
        (2, "N1", 1, -17 * 60, False),
        (3, "N1", 2, 0, True),
        (4, "N2", None, None, None),
    ],
    "overbooked_tickets": [(5, 1, 3, 2, 3)],
    "open_service_requests": [("N1", 1, 1)],
    "audit_stored_references": [
        ("flights", "destination", "XXX", 1),
        ("flights", "plane", "N2", 1),
        ("reservations", "customer", "8", 1),
        ("reservations", "customer", "9", 1),
    ],
}


@pytest.fixture(scope="module")
def carrier(tmp_path_factory):
    lines = [
        (line_id, line_id // 10, table, values)
        for table in LOAD_LINES
        for line_id, values in LOAD_LINES[table].items()
    ]
    return write_extract(
        tmp_path_factory.mktemp("carrier"),
        load_lines=rows("line_id batch_id target_table field_values", *lines),
        airports=rows("iata_code lon", ("AAA", 0), ("BBB", 1), ("CCC", 3)),
        planes=rows("registration_number capacity", ("N1", 2)),
        customer_accounts=rows("customer_id", (5,)),
        reservations=rows("reservation_id customer", (1, 5), (2, 8), (3, 9)),
        flights=rows(
            "flight_number plane origin destination departure_dt_tm arrival_dt_tm",
            (1, "N1", "AAA", "BBB", "2024-01-30 22:00", "2024-02-01 01:00"),
            (2, "N1", "BBB", "CCC", "2024-01-31 08:00", "2024-01-31 09:00"),
            (3, "N1", "AAA", "BBB", "2024-01-31 09:00", "2024-01-31 10:00"),
            (4, "N2", "CCC", "XXX", "2024-01-31 09:00", "2024-01-31 09:00"),
        ),
        tickets=rows(
            "ticket_number flight price reservation",
            *[(1, 2, "10", 1)] * 2,
            (2, 3, "20", 2),
            (3, 1, "40", 1),
            (4, 1, "80", 3),
            (5, 1, "160", None),
        ),
        flight_crew=rows("crew_id flight", (7, 1)),
        service_requests=rows(
            "service_request_number priority creation_dt resolution_dt",
            (1, 3, "2023-01-01", "2024-01-31"),
            (2, 1, "2024-01-30", None),
        ),
        employee_changes=rows(
            "change_id employee_id changed_at job_code",
            (4, 7, "2020-01-01", "f "),
            (1, 7, "2021-01-01", "F"),
            (2, 7, "2022-01-01", "M"),
            (3, 7, "2022-01-01", None),
        ),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, carrier, name):
    assert collect_sorted_rows(JOBS[name](spark, carrier)) == EXPECTED[name]
