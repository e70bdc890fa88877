"""Tests of knock-on delays and rebooking against row-by-row reference simulations."""

from collections import defaultdict
from datetime import datetime

import pytest

from aerotally.functions.temporal import SNAPSHOT_TIME
from aerotally.operators.skew import HEAVY_GROUP_SETTING
from aerotally.plans.fleet.disruption import knock_on_delays, rebook_passengers
from tests.compare import connect_duckdb, count_node_output_rows, collect_sorted_rows
from tests.extracts import rows, write_extract


@pytest.fixture(params=["medium", "awkward", "awkward with heavy groups"])
def folder(request, configure):
    if "heavy" in request.param:
        configure(HEAVY_GROUP_SETTING, 5)
    return request.getfixturevalue(request.param.split()[0])


def test_knock_on_delays_match_simulation(spark, folder):
    timetable = connect_duckdb(folder).sql(
        """SELECT flight_number, departure_dt_tm, arrival_dt_tm, plane,
                  (SELECT list(crew_id) FROM flight_crew WHERE flight = flight_number)
           FROM flights ORDER BY departure_dt_tm, flight_number"""
    )
    available_at = defaultdict(lambda: datetime.min)
    expected = []
    for flight_number, departure, arrival, plane, crew in timetable.fetchall():
        resources = [plane, *(crew or [])] if arrival > departure else []
        ready_times = [
            available_at[resource]
            for resource in resources
            if departure > SNAPSHOT_TIME
        ]
        delay = max([departure, *ready_times]) - departure
        for resource in resources:
            available_at[resource] = max(available_at[resource], arrival + delay)
        expected.append(
            (flight_number, departure + delay, arrival + delay, bool(delay))
        )
    assert any(delayed for *_, delayed in expected)
    assert collect_sorted_rows(knock_on_delays(spark, folder)) == sorted(expected)


def test_rebooking_matches_simulation(spark, folder):
    conn = connect_duckdb(folder)
    flights = conn.sql(
        f"""SELECT flight_number, (origin, destination) AS route, departure_dt_tm AS departs,
                   if(plane IN (SELECT plane FROM service_requests
                                WHERE priority = 3 AND resolution_dt IS NULL), 0, capacity)
            FROM flights JOIN planes ON registration_number = plane
            WHERE departs > '{SNAPSHOT_TIME}' ORDER BY departs, flight_number"""
    ).fetchall()
    free_seats = {number: seats for number, *_, seats in flights}
    schedule = {number: (departure, route) for number, route, departure, _ in flights}
    expected, displaced = [], []
    tickets = conn.sql(
        "SELECT DISTINCT ticket_number, flight FROM tickets ORDER BY 1"
    ).fetchall()
    for ticket, flight in tickets:
        if free_seats.get(flight, 0) > 0:
            free_seats[flight] -= 1
            expected.append((ticket, flight, flight, "kept"))
        elif flight in free_seats:
            displaced.append((schedule[flight][0], ticket, flight))
    for departure, ticket, flight in sorted(displaced):
        candidate_flights = (
            n
            for n, route, time, _ in flights
            if route == schedule[flight][1] and time >= departure
        )
        new_flight = next(
            (number for number in candidate_flights if free_seats[number] > 0), None
        )
        free_seats[new_flight] = free_seats.get(new_flight, 0) - 1
        expected.append(
            (
                ticket,
                flight,
                new_flight,
                "unseated" if new_flight is None else "rebooked",
            )
        )
    assert displaced
    assert collect_sorted_rows(rebook_passengers(spark, folder)) == sorted(expected)


def test_rebooking_does_not_explode_or_shuffle_empty_seats(spark, tmp_path):
    flights = [
        (1, "N1", "2024-07-01"),
        (2, "N1", "2024-07-02"),
        (3, "N2", "2024-07-03"),
    ]
    extract = write_extract(
        tmp_path,
        planes=rows("registration_number capacity", ("N1", 1), ("N2", 30_000)),
        flights=rows(
            "flight_number plane departure_dt_tm", *flights, (4, "N1", "2024-07-04")
        ),
        tickets=rows("ticket_number flight", (1, 1), (2, 1), (3, 1), (4, 4), (5, 4)),
    )
    result_df = rebook_passengers(spark, extract)
    assert (
        count_node_output_rows(result_df, "^(Generate|Exchange|BroadcastExchange)")
        < 100
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, "kept"),
        (2, 1, 2, "rebooked"),
        (3, 1, 3, "rebooked"),
        (4, 4, 4, "kept"),
        (5, 4, None, "unseated"),
    ]
