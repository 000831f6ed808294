"""Tests that the load forecast beats a naive last-period baseline without leaking data from the holdout period."""

import math
from datetime import date, timedelta

from evenkeel.jobs.profiling import customer_load_forecast
from evenkeel.models.load_forecast import forecast_load
from tests.support import to_multiset, query, collect_rows, write_input

COUNTS = """
WITH aged AS (SELECT customer_id, max(load_date) OVER () - load_date AS age FROM retail_sales)
SELECT customer_id, count(*) FILTER (age >= 14) AS history, count(*) FILTER (age < 14), count(*) FILTER (age // 14 = 1)
FROM aged WHERE customer_id IS NOT NULL GROUP BY 1 HAVING history > 0
"""


def write_loads(input_dir, loads):
    """Write one retail sale per (customer ID, day offset) pair, plus an empty customer profiles table."""
    sales = [
        (1, customer_id, None, None, None, date(2025, 1, 1) + timedelta(day), None)
        for customer_id, day in loads
    ]
    write_input(input_dir, "retail_sales", sales)
    write_input(input_dir, "customer_profiles", [])
    return str(input_dir)


def test_counts_are_exact_and_predictions_are_finite_and_non_negative(spark, any_dir):
    forecast = collect_rows(customer_load_forecast(spark, any_dir))
    assert to_multiset(row[:3] for row in forecast) == to_multiset(
        row[:3] for row in collect_rows(query(COUNTS, any_dir))
    )
    assert all(math.isfinite(row[3]) and row[3] >= 0 for row in forecast)


def test_holdout_error_is_below_naive_baseline(spark, medium_dir):
    baseline_error = sum(
        abs(actual - previous)
        for _, _, actual, previous in collect_rows(query(COUNTS, medium_dir))
    )
    forecast = collect_rows(customer_load_forecast(spark, medium_dir))
    model_error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
    assert model_error < 0.95 * baseline_error


def test_predicts_constant_load_exactly_regardless_of_holdout_data(spark, tmp_path):
    history = [
        (customer_id, day)
        for customer_id in range(1, 6)
        for day in range(56)
        for _ in range(customer_id)
    ]
    for name, holdout in (
        ("usual", [(1, 60), (2, 69)]),
        ("changed", [(99, 60), (None, 69)]),
    ):
        forecast_df = customer_load_forecast(
            spark, write_loads(tmp_path / name, history + holdout)
        )
        assert to_multiset(
            forecast_df.select("customer_id", "predicted_rows")
        ) == to_multiset(
            (customer_id, 14.0 * customer_id) for customer_id in range(1, 6)
        )


def test_extrapolates_history_shorter_than_one_period(spark, tmp_path):
    forecast_df = customer_load_forecast(
        spark, write_loads(tmp_path, [(1, day) for day in range(21)])
    )
    assert collect_rows(forecast_df) == [(1, 7, 14, 14.0)]


def test_oldest_periods_contribute_to_forecast(frame):
    # Most customers alternate between active and idle days, so an unweighted mean over all days is the best forecast.
    loads = [
        (customer_id, day)
        for customer_id in range(20)
        for day in range(21)
        for _ in range(20 * ((customer_id + day) % 2))
    ]
    history_df = frame(loads + [(99, 0), (99, 1)] * 20, "who int, day int")
    forecast_df = forecast_load(
        history_df, frame([], "who int, segment string"), 0, 20, 1
    )
    assert forecast_df.filter("who = 99").first()["predicted_rows"] > 0


def test_segment_growth_is_weighted_by_segment_size(frame):
    counts = {
        customer_id: (100, 120) if customer_id < 4 else (100, 100)
        for customer_id in range(12)
    }
    loads = [
        (customer_id, day)
        for customer_id in counts
        for day in (0, 1)
        for _ in range(counts[customer_id][day])
    ]
    history_df = frame(loads, "who int, day int")
    segments_df = frame(
        [(customer_id, "growing") for customer_id in range(4)],
        "who int, segment string",
    )
    forecasts = (
        forecast_load(history_df, segments_df, 0, 1, 1, prior_keys=prior)
        for prior in (0, 4, 10**6)
    )
    assert [df.filter("who = 0").first()["predicted_rows"] for df in forecasts] == [
        144,
        132,
        120,
    ]
