"""Boundary-value tests with rows exactly at, and just beyond, the jobs' thresholds."""

from datetime import date, datetime

from pytest import approx

from aerotally.plans.fleet.status import fleet_status
from aerotally.plans.fleet.usage import km_flown_rolling, km_since_repair
from aerotally.plans.maintenance.costs import top_vendors_by_model
from aerotally.plans.maintenance.spares import part_price_outliers
from aerotally.plans.network.connections import flight_connections
from aerotally.plans.network.paths import earliest_arrivals
from aerotally.plans.quality.keys import check_foreign_keys
from aerotally.plans.sales.passengers import passenger_journeys
from aerotally.streaming.intake import stream_ticket_intake
from tests.compare import collect_sorted_rows
from tests.extracts import make_load_lines, rows, write_extract


def test_last_repair_excludes_current_request(spark, tmp_path):
    requests = rows(
        "service_request_number plane creation_dt resolution_dt",
        (1, "N1", "2024-01-01", "2024-01-02"),
        (2, "N1", "2024-06-01", "2024-05-10"),
        (3, "N2", "2024-06-01", "2024-05-10"),
        (4, "N2", "2024-05-01", "2024-05-10"),
    )
    extract = write_extract(
        tmp_path, service_requests=requests, flights=[{"flight_number": 1}]
    )
    assert collect_sorted_rows(km_since_repair(spark, extract).drop("plane", "km")) == [
        (1, None, 0),
        (2, date(2024, 1, 2), 1),
        (3, date(2024, 5, 10), 0),
        (4, None, 0),
    ]


def test_connections_use_inclusive_bounds_and_exclude_return_flights(spark, tmp_path):
    onward_flights = rows(
        "flight_number origin destination departure_dt_tm",
        (2, "BBB", "CCC", "2024-05-01 09:44:59.999999"),
        (3, "BBB", "AAA", "2024-05-01 09:45"),
        (4, "BBB", "AAA", "2024-05-01 09:45"),
        (5, "BBB", "DDD", "2024-05-01 09:45"),
        (6, "BBB", "DDD", "2024-05-01 11:00"),
        (7, "BBB", "EEE", "2024-05-01 13:00"),
        (8, "BBB", "FFF", "2024-05-01 13:00:00.000001"),
    )
    extract = write_extract(tmp_path, flights=[{"flight_number": 1}, *onward_flights])
    assert collect_sorted_rows(flight_connections(spark, extract))[0] == (1, 3, 2, 5)


def test_earliest_arrivals_enforce_minimum_layover_but_no_maximum(spark, tmp_path):
    flights = rows(
        "flight_number origin destination departure_dt_tm arrival_dt_tm",
        (1, "AAA", "BBB", "2024-06-01 12:00", "2024-06-01 13:00"),
        (2, "BBB", "CCC", "2024-06-01 13:44", "2024-06-01 15:00"),
        (3, "BBB", "CCC", "2999-01-01 08:00", "2999-01-01 09:00"),
        (4, "CCC", "DDD", "2999-01-01 09:44", "2999-01-01 10:00"),
        (5, "CCC", "DDD", "2999-01-01 09:45", "2999-01-01 11:00"),
    )
    airports = rows("iata_code", ("AAA",), ("BBB",), ("CCC",), ("DDD",))
    extract = write_extract(tmp_path, airports=airports, flights=flights)
    assert collect_sorted_rows(
        earliest_arrivals(spark, extract).where("origin = 'AAA'").drop("origin")
    ) == [
        ("BBB", datetime(2024, 6, 1, 13), datetime(2024, 6, 1, 13)),
        ("CCC", datetime(2999, 1, 1, 9), None),
        ("DDD", datetime(2999, 1, 1, 11), None),
    ]


def test_journey_splits_only_when_layover_exceeds_24_hours(spark, tmp_path):
    flights = rows(
        "flight_number origin destination departure_dt_tm arrival_dt_tm",
        (1, "AAA", "BBB", "2024-03-09 08:00", "2024-03-09 09:00"),
        (2, "BBB", "CCC", "2024-03-10 09:00", "2024-03-10 10:00"),
        (3, "CCC", "DDD", "2024-03-11 10:00:00.000001", "2024-03-11 11:00"),
    )
    tickets = rows("ticket_number flight", (9, 1), (8, 2), (7, 3))
    journeys_df = passenger_journeys(
        spark, write_extract(tmp_path, flights=flights, tickets=tickets)
    )
    actual = collect_sorted_rows(
        journeys_df.select("first_ticket", "legs", "destination")
    )
    assert actual == [(7, 1, "DDD"), (9, 2, "CCC")]


def test_all_time_distance_starts_in_1800(spark, tmp_path):
    extract = write_extract(
        tmp_path,
        airports=rows("iata_code lon", ("AAA", 0), ("BBB", 1)),
        planes=rows("registration_number", ("N1",)),
        flights=rows(
            "flight_number arrival_dt_tm", (1, "1799-12-31 23:59:59"), (2, "1800-01-01")
        ),
    )
    assert fleet_status(spark, extract).head().km_flown == approx(111.319491)


def test_leap_day_rolling_window_starts_before_previous_evening_window(spark, tmp_path):
    arrivals = [
        (1, "2023-02-28 10:00"),
        (2, "2024-02-28 23:00"),
        (3, "2024-02-29 10:00"),
    ]
    extract = write_extract(
        tmp_path, flights=rows("flight_number arrival_dt_tm", *arrivals)
    )
    counts_df = km_flown_rolling(spark, extract).select(
        "flight_number", "flights_in_year"
    )
    assert collect_sorted_rows(counts_df) == [(1, 1), (2, 1), (3, 3)]


def test_price_at_exactly_triple_or_one_third_of_median_is_not_outlier(spark, tmp_path):
    prices = ["0.9999", "1", "3", "4", "9", "9.0001"]
    extract = write_extract(
        tmp_path, part_orders=rows("order_id total_price", *enumerate(prices))
    )
    outliers_df = part_price_outliers(spark, extract).select("order_id", "median_price")
    assert collect_sorted_rows(outliers_df) == [(0, 3), (5, 3)]


def test_top_vendors_include_ties_at_cutoff_rank(spark, tmp_path):
    spends = [(vendor, vendor, spend) for vendor, spend in enumerate("9987665")]
    extract = write_extract(
        tmp_path,
        planes=rows("registration_number", ("N1",)),
        service_requests=rows(
            "service_request_number resolution_dt", (1, "2024-01-01")
        ),
        part_orders=[
            {**order, "service_request": 1}
            for order in rows("order_id vendor_id total_price", *spends)
        ],
    )
    ranks_df = top_vendors_by_model(spark, extract).select("vendor_id", "spend_rank")
    assert collect_sorted_rows(ranks_df) == list(enumerate([1, 1, 3, 4, 5, 5]))


def test_foreign_key_check_accepts_only_existing_and_pending_identity_keys(
    spark, tmp_path
):
    load_lines = make_load_lines(
        ("customer_accounts", [], []), ("reservations", *([key] for key in "45678"))
    )
    accounts = rows("customer_id", (5,))
    extract = write_extract(tmp_path, customer_accounts=accounts, load_lines=load_lines)
    assert collect_sorted_rows(
        check_foreign_keys(spark, extract).select("missing_key")
    ) == [("4",), ("8",)]


def test_ticket_is_quarantined_with_first_validation_error(spark, tmp_path):
    # Synthetic lines, each with one fewer validation error than the previous one.
    long_name = "n" * 51
    lines_by_status = {
        "surplus": ["2", "x", None, long_name, "19800101", "2", None],
        "missing": ["2", "x", None, long_name, "19800101", "2"],
        "type": ["2", "x", "Ada", long_name, "19800101", "2"],
        "length": ["2", "1", "Ada", long_name, "19800101", "2"],
        "no_flight": ["2", "1", "Ada", "Vane", "19800101", "2"],
        "no_reservation": ["1", "1", "Ada", "Vane", "19800101", "2"],
        "stored": ["1", "1", "Ada", "Vane", "19800101"],
    }
    load_lines = make_load_lines(("tickets", *lines_by_status.values()))
    extract = write_extract(
        tmp_path, flights=rows("flight_number", (1,)), load_lines=load_lines
    )
    assert [
        row[1] for row in collect_sorted_rows(stream_ticket_intake(spark, extract))
    ] == list(lines_by_status)
