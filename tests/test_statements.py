"""Tests that compare each deterministic job with its reference SQL."""

import re

import pytest

from aerotally.jobs import discover_jobs
from aerotally.operators.skew import HEAVY_GROUP_SETTING
from aerotally.statements import get_job_statement
from tests.compare import assert_matches_reference_sql, get_final_plan

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_job_statement(job))
# Jobs that use a separate code path for skewed groups.
ORDERED_JOBS = [
    "airborne_peak",
    "crew_double_bookings",
    "crew_job_at_departure",
    "duplicate_bookings",
    "earliest_arrivals",
    "employee_history",
    "flight_connections",
    "km_flown_rolling",
    "overbooked_tickets",
    "part_price_outliers",
    "passenger_journeys",
    "plane_schedule_conflicts",
    "plane_turnarounds",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, small, name):
    assert_matches_reference_sql(JOBS[name](spark, small), name, small)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_edge_cases(spark, awkward, name):
    result = JOBS[name](spark, awkward)
    assert assert_matches_reference_sql(result, name, awkward) > 0
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython", get_final_plan(result)
    )


@pytest.mark.parametrize("name", sorted(JOBS))
def test_handles_empty_tables(spark, empty, name):
    result = JOBS[name](spark, empty)
    if name in JOBS_WITH_SQL:
        assert_matches_reference_sql(result, name, empty)
    else:
        assert result.isEmpty()


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_matches_reference_sql_when_skewed_groups_are_split(
    spark, awkward, configure, name
):
    configure(HEAVY_GROUP_SETTING, 3 if name == "earliest_arrivals" else 30)
    assert_matches_reference_sql(JOBS[name](spark, awkward), name, awkward)
