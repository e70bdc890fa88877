"""Tests that models beat naive baselines on held-out data, without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotally import Extract, Frames
from aerotally.plans.models.demand import airport_demand_forecast
from aerotally.plans.models.faults import plane_fault_forecast, request_priority_model
from aerotally.plans.models.marketing import (
    customer_segments,
    destination_recommendations,
)
from aerotally.plans.models.pricing import fare_model, flight_duration_model
from aerotally.sources.dataset import OverlayDataset
from aerotally.statements import load_statement
from tests.compare import assert_same_table, connect_duckdb, collect_sorted_rows
from tests.extracts import rows, write_extract

TIMED_FLIGHTS = f"""
    (SELECT *, arrival_dt_tm < '2024-06-01 12:00' AS completed
     FROM ({load_statement("measured_flights")})
     JOIN ({load_statement("flight_duration")}) USING (flight_number)
     WHERE origin IN (SELECT iata_code FROM airports)
       AND destination IN (SELECT iata_code FROM airports))"""
DISTINCT_TICKETS = "(SELECT DISTINCT * FROM tickets)"

parametrize_extracts = pytest.mark.parametrize(
    "extract", ["medium", "large", "awkward"]
)


@pytest.fixture
def folder(request, extract):
    return request.getfixturevalue(extract)


@pytest.fixture
def ask(folder):
    return lambda query: connect_duckdb(folder).sql(query).fetchall()


def compute_error_ratio(result, baseline, power=1):
    """Return model error over ``baseline`` error, given rows ending in (actual, predicted)."""
    actual, predicted = np.array([row[-2:] for row in result], dtype=float).T
    assert np.isfinite(predicted).all()
    return (abs(actual - predicted) ** power).sum() / (
        abs(actual - baseline) ** power
    ).sum()


@parametrize_extracts
def test_duration_model_beats_mean_baseline(spark, extract, folder, ask):
    result = collect_sorted_rows(flight_duration_model(spark, folder))
    holdout_sql = f"SELECT flight_number, duration FROM {TIMED_FLIGHTS} WHERE NOT completed ORDER BY 1"
    assert [row[:2] for row in result] == ask(holdout_sql)
    [(mean_duration,)] = ask(
        f"SELECT avg(duration) FROM {TIMED_FLIGHTS} WHERE completed AND duration BETWEEN 1 AND 1440"
    )
    error_ratio = compute_error_ratio(
        [row for row in result if 1 <= row[1] <= 1440], mean_duration
    )
    assert extract == "awkward" or error_ratio < 0.15


@parametrize_extracts
def test_fare_model_beats_mean_baseline(spark, extract, folder, ask):
    result = collect_sorted_rows(fare_model(spark, folder))
    paid_tickets_sql = f"FROM {DISTINCT_TICKETS} JOIN {TIMED_FLIGHTS} ON flight_number = flight WHERE price > 0"
    holdout_rows = ask(
        f"SELECT ticket_number, price {paid_tickets_sql} AND NOT completed ORDER BY 1"
    )
    assert [row[:2] for row in result] == holdout_rows
    error_ratio = compute_error_ratio(
        result, ask(f"SELECT avg(price) {paid_tickets_sql} AND completed")[0][0]
    )
    assert extract == "awkward" or error_ratio < 0.35


@parametrize_extracts
def test_priority_model_beats_majority_class_baseline(spark, extract, folder, ask):
    result = collect_sorted_rows(request_priority_model(spark, folder))
    requests_sql = "SELECT service_request_number, priority FROM service_requests WHERE creation_dt"
    assert [row[:2] for row in result] == ask(
        f"{requests_sql} >= '2024-01-01' ORDER BY 1"
    )
    train_label_counts = Counter(
        priority for _, priority in ask(f"{requests_sql} < '2024-01-01'")
    )
    assert {row[2] for row in result} <= train_label_counts.keys()
    [(majority_class, _)] = train_label_counts.most_common(1)
    accuracy_gain = np.mean(
        [
            int(predicted == actual) - (majority_class == actual)
            for _, actual, predicted in result
        ]
    )
    assert extract == "awkward" or accuracy_gain > 0.3


@parametrize_extracts
def test_fault_forecast_beats_mean_baseline(spark, extract, folder, ask):
    result = collect_sorted_rows(plane_fault_forecast(spark, folder))
    assert [row[:4] for row in result] == ask("""SELECT registration_number,
                  (SELECT count(*) FROM flights
                   WHERE flights.plane = registration_number AND arrival_dt_tm < '2024-01-01'),
                  count(*) FILTER (creation_dt < '2024-01-01'),
                  count(*) FILTER (creation_dt BETWEEN '2024-01-01' AND '2024-05-31')
           FROM planes LEFT JOIN service_requests ON plane = registration_number
           GROUP BY 1 ORDER BY 1""")
    assert min(row[-1] for row in result) >= 0
    error_ratio = compute_error_ratio(
        result, np.mean([row[3] for row in result]), power=2
    )
    assert extract == "awkward" or error_ratio < 0.5


@parametrize_extracts
def test_demand_forecast_beats_seasonal_naive_baseline(spark, extract, folder, ask):
    result = collect_sorted_rows(airport_demand_forecast(spark, folder))
    ticket_sales_sql = f"""SELECT origin, date_trunc('month', departure_dt_tm)::DATE
               FROM {DISTINCT_TICKETS} JOIN flights ON flight_number = flight"""
    demand = Counter(ask(ticket_sales_sql))
    assert [row[:3] for row in result] == [
        (code, date(2024, month, 1), demand[code, date(2024, month, 1)])
        for (code,) in ask("SELECT iata_code FROM airports ORDER BY 1")
        for month in (3, 4, 5)
    ]
    assert min(row[-1] for row in result) >= 0
    error_ratio = compute_error_ratio(
        result, [demand[row[0], row[1].replace(year=2023)] for row in result]
    )
    assert extract == "awkward" or error_ratio < 0.85


@parametrize_extracts
def test_customer_segments_form_compact_clusters(spark, extract, folder, ask):
    result = collect_sorted_rows(customer_segments(spark, folder))
    assert [row[:4] for row in result] == ask(
        f"""SELECT customer, count(*), count(DISTINCT reservation), sum(price)
            FROM {DISTINCT_TICKETS} JOIN reservations ON reservation_id = reservation
            GROUP BY 1 ORDER BY 1"""
    )
    features = np.log1p(np.array([row[1:4] for row in result], dtype=float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.95
    assert ((features - centroids[segments]) ** 2).sum() < 0.25 * (features**2).sum()


@parametrize_extracts
def test_recommendations_beat_popularity_baseline(spark, extract, folder, ask):
    train_visits = defaultdict(set)
    holdout_visits = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, destination, is_train in ask(
        """SELECT DISTINCT customer, destination, departure_dt_tm < '2024-01-01'
           FROM tickets, flights, reservations, airports
           WHERE flight_number = flight AND reservation_id = reservation
             AND iata_code = destination"""
    ):
        (train_visits if is_train else holdout_visits)[customer].add(destination)
    for customer, rank, destination in collect_sorted_rows(
        destination_recommendations(spark, folder)
    ):
        recommendations[customer].append(destination)
        assert rank == len(recommendations[customer])
    assert recommendations.keys() <= train_visits.keys()

    visitor_counts = Counter(
        airport for airports in train_visits.values() for airport in airports
    )
    by_popularity = sorted(
        visitor_counts, key=lambda airport: (-visitor_counts[airport], airport)
    )
    hits = baseline_hits = 0
    for customer, visited in train_visits.items():
        candidates = [airport for airport in by_popularity if airport not in visited]
        recommended = set(recommendations[customer])
        assert (
            len(recommendations[customer])
            == len(recommended.intersection(candidates))
            == len(candidates[:5])
        )
        hits += not holdout_visits[customer].isdisjoint(recommended)
        baseline_hits += not holdout_visits[customer].isdisjoint(candidates[:5])
    assert extract == "awkward" or hits > 1.2 * baseline_hits


@pytest.mark.parametrize(
    ("job", "table", "held_out", "column", "altered", "outcome"),
    [
        (
            flight_duration_model,
            "flights",
            "arrival_dt_tm >= '2024-06-01 12:00:00'",
            "arrival_dt_tm",
            "arrival_dt_tm + INTERVAL 3 HOURS",
            "duration",
        ),
        (
            fare_model,
            "tickets",
            "flight IN (SELECT flight_number FROM flights_to_come)",
            "price",
            "CAST(price * 9 AS DECIMAL(19, 4))",
            "price",
        ),
        (
            request_priority_model,
            "service_requests",
            "creation_dt >= '2024-01-01'",
            "priority",
            "7S",
            "priority",
        ),
        (
            plane_fault_forecast,
            "service_requests",
            "creation_dt >= '2024-01-01'",
            "plane",
            "'ELSEWHERE'",
            "actual_requests",
        ),
        (
            airport_demand_forecast,
            "flights",
            "departure_dt_tm >= '2024-03-01'",
            "origin",
            "destination",
            "actual_tickets",
        ),
        (
            destination_recommendations,
            "flights",
            "departure_dt_tm >= '2024-01-01'",
            "destination",
            "origin",
            "",
        ),
    ],
)
def test_held_out_rows_do_not_affect_predictions(
    spark, medium, job, table, held_out, column, altered, outcome
):
    dataset = Extract(spark, medium)
    future_flights_df = dataset.scan("flights").where(
        "arrival_dt_tm >= '2024-06-01 12:00:00'"
    )
    future_flights_df.createOrReplaceTempView("flights_to_come")
    perturbed_df = dataset.scan(table).withColumn(
        column, F.expr(f"if({held_out}, {altered}, {column})")
    )
    perturbed_dataset = OverlayDataset(Frames(spark, {table: perturbed_df}), dataset)
    predictions = job(spark, dataset).drop(outcome).toArrow()
    assert_same_table(job(spark, perturbed_dataset).drop(outcome), predictions)


def test_priority_model_ignores_case_and_whitespace_and_handles_unseen_text(
    spark, tmp_path
):
    texts = ["duct split", "DUCT \t\n  Split", "paint faded", "", "𠃆 unheard of"]
    requests = rows(
        "service_request_number priority description creation_dt",
        (1, 3, "Duct split", "2023-01-01"),
        (2, -5, "Paint faded", "2023-01-01"),
        (3, -5, "Label faded", "2023-01-01"),
        *(
            (number, 1, text, "2024-01-01")
            for number, text in enumerate(texts, start=4)
        ),
    )
    result_df = request_priority_model(
        spark, write_extract(tmp_path, service_requests=requests)
    )
    *predictions, unseen_prediction = [row[2] for row in collect_sorted_rows(result_df)]
    assert (predictions, unseen_prediction in (3, -5)) == ([3, 3, -5, -5], True)


@pytest.mark.parametrize("examples", [0, 1])
def test_predictions_are_null_only_without_training_data(spark, tmp_path, examples):
    flight_times = [
        (2, "2024-07-01", "2024-07-01 02:00"),
        (1, "2024-05-01", "2024-05-01 01:00"),
    ]
    extract = write_extract(
        tmp_path,
        airports=rows("iata_code lon", ("AAA", 0), ("BBB", 1)),
        flights=rows(
            "flight_number departure_dt_tm arrival_dt_tm", *flight_times[: 1 + examples]
        ),
        tickets=rows("ticket_number flight price", (1, 1, "80"), (2, 2, "5")),
        service_requests=rows(
            "service_request_number creation_dt priority",
            *[(2, "2024-02-01", 1), (1, "2023-02-01", 2)][: 1 + examples],
        ),
    )
    expected_by_job = {
        flight_duration_model: 60,
        fare_model: 80,
        request_priority_model: 2,
    }
    for job, expected in expected_by_job.items():
        [(*_, predicted)] = collect_sorted_rows(job(spark, extract))
        assert math.isclose(predicted, expected) if examples else predicted is None


def test_demand_and_fault_forecasts_use_full_history(spark, tmp_path):
    recent_flights = [(month, "BBB", f"2023-{month:02d}-01") for month in range(1, 13)]
    extract = write_extract(
        tmp_path,
        airports=rows("iata_code", ("AAA",), ("BBB",), ("CCC",)),
        planes=rows("registration_number", ("N1",), ("N2",)),
        flights=rows(
            "flight_number origin departure_dt_tm",
            (0, "AAA", "2019-04-01"),
            *recent_flights,
        ),
        tickets=rows(
            "ticket_number flight", *((number, number % 13) for number in range(130))
        ),
        service_requests=rows(
            "service_request_number plane creation_dt",
            *((n, "N2", "2019-04-01") for n in range(120)),
        ),
    )
    demand = {
        row[0]: row[-1]
        for row in collect_sorted_rows(airport_demand_forecast(spark, extract))
    }
    assert demand["BBB"] > demand["AAA"] > demand["CCC"] == 0
    faults = {
        row[0]: row[-1]
        for row in collect_sorted_rows(plane_fault_forecast(spark, extract))
    }
    assert faults["N2"] > 1 > faults["N1"]
