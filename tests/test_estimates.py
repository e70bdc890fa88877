"""Tests of sketch-based approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from aerotally.plans.customers.value import approx_active_customers
from aerotally.plans.sales.passengers import approx_route_passengers
from aerotally.plans.sales.revenue import approx_fare_quantiles
from tests.compare import connect_duckdb, collect_sorted_rows

TICKETS_JOIN_FLIGHTS = (
    "(SELECT DISTINCT * FROM tickets) JOIN flights ON flight_number = flight"
)


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact, column):
    pairs = [
        (actual[column], expected[column])
        for actual, expected in zip(estimated, exact, strict=True)
    ]
    assert all(
        actual >= 1 and abs(actual - expected) <= max(0.15 * expected, 3)
        for actual, expected in pairs
    )
    assert sum(
        abs(actual - expected) <= max(0.05 * expected, 2) for actual, expected in pairs
    ) >= 0.95 * len(pairs)


def test_approx_route_passengers_within_tolerance(spark, folder):
    query = f"""
        SELECT origin, destination, count(*),
               count(DISTINCT (lower(rtrim(f_name, ' ')), lower(rtrim(l_name, ' ')), birth_dt))
        FROM {TICKETS_JOIN_FLIGHTS} GROUP BY ALL ORDER BY ALL"""
    exact = connect_duckdb(folder).sql(query).fetchall()
    estimated = collect_sorted_rows(approx_route_passengers(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert_close_counts(estimated, exact, column=3)


def test_approx_monthly_and_trailing_year_customers_within_tolerance(spark, folder):
    query = f"""
        WITH sales AS (
            SELECT origin, date_trunc('month', departure_dt_tm)::DATE AS sold_for, customer
            FROM {TICKETS_JOIN_FLIGHTS} JOIN reservations ON reservation_id = reservation)
        SELECT origin, m.sold_for, count(*) FILTER (s.sold_for = m.sold_for),
               count(DISTINCT customer) FILTER (s.sold_for = m.sold_for), count(DISTINCT customer)
        FROM (SELECT DISTINCT origin, sold_for FROM sales) m JOIN sales s USING (origin)
        WHERE date_diff('month', s.sold_for, m.sold_for) BETWEEN 0 AND 11
        GROUP BY ALL ORDER BY ALL"""
    exact = connect_duckdb(folder).sql(query).fetchall()
    estimated = collect_sorted_rows(approx_active_customers(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert_close_counts(estimated, exact, column=3)
    assert_close_counts(estimated, exact, column=4)


def test_approx_fare_quantiles_are_observed_fares_within_rank_error(spark, folder):
    query = f"""SELECT origin, destination, list(price ORDER BY price)
                FROM {TICKETS_JOIN_FLIGHTS} GROUP BY ALL ORDER BY ALL"""
    exact = connect_duckdb(folder).sql(query).fetchall()
    estimated = collect_sorted_rows(approx_fare_quantiles(spark, folder))
    for actual, (*route, fares) in zip(estimated, exact, strict=True):
        assert actual[:5] == (*route, len(fares), fares[0], fares[-1])
        rank_tolerance = 0.005 * len(fares) + 1
        for quantile, fare in zip((0.5, 0.9, 0.99), actual[5:], strict=True):
            min_rank = bisect_left(fares, fare) + 1
            max_rank = bisect_right(fares, fare)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(fares)
                <= max_rank + rank_tolerance
            )
