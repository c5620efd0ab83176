"""Tests for the forecast operator, using series with known ground truth, and for the jobs built on it."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from tests.support import assert_rows_equal, expected_rows, sample_folder
from wardlight import Tables
from wardlight.models.volume_forecasts import (
    facility_volume_forecast,
    volume_forecast,
    volume_forecast_backtest,
)
from wardlight.operators.forecast import forecast

SERIES_SCHEMA = "site string, ds date, y double"


def month(index: int) -> date:
    return date(2023 + index // 12, index % 12 + 1, 1)


def true_series_value(
    index: int, level: float, growth: float = 1.1, amplitude: float = 0.25
) -> float:
    return (
        level * growth ** (index / 12) * (1 + amplitude * math.cos(index * math.pi / 6))
    )


def is_valid_interval(lower: float, estimate: float, upper: float) -> bool:
    return 0 <= lower <= estimate <= upper < math.inf


@pytest.mark.parametrize("months", [36, 30])
def test_forecast_is_exact_for_noiseless_series(frame, months):
    params_by_site = {"up": (500, 1.2, 0.3), None: (80, 0.9, -0.1)}
    history = [
        (site, month(index), true_series_value(index, *params))
        for site, params in params_by_site.items()
        for index in range(months)
    ]
    forecast_df = forecast(
        frame(history, SERIES_SCHEMA),
        "ds",
        "y",
        month(months + 5),
        ["site"],
        pooling=0,
        min_dispersion=0,
    )
    expected = [
        (site, month(index), *[true_series_value(index, *params)] * 3)
        for site, params in params_by_site.items()
        for index in range(months, months + 6)
    ]
    assert_rows_equal(forecast_df.drop("y_history"), expected)


def test_prediction_interval_coverage_is_about_95_percent_at_every_level(frame):
    rng = np.random.default_rng(5)
    levels = {
        f"{level} {replicate}": level
        for level in (3, 40, 5000)
        for replicate in range(150)
    }
    counts = {
        site: rng.poisson([true_series_value(index, level) for index in range(42)])
        for site, level in levels.items()
    }
    history = [
        (site, month(index), float(y))
        for site, series in counts.items()
        for index, y in enumerate(series)
    ]
    forecast_rows = forecast(
        frame(history, SERIES_SCHEMA), "ds", "y", month(41), ["site"], end=month(35)
    ).collect()
    for level in set(levels.values()):
        rows = [row for row in forecast_rows if levels[row.site] == level]
        in_interval = [
            row.y_lower <= counts[row.site][35 + row.ds.month] <= row.y_upper
            for row in rows
        ]
        assert 0.92 <= np.mean(in_interval) <= 0.99


@pytest.mark.parametrize("seen", [[35], [0, 35], [30, 31, 35], list(range(22, 36))])
def test_sparse_and_short_series_produce_valid_intervals(frame, seen):
    history = [("thin", month(index), 1.0) for index in seen] + [
        ("zero", month(35), 0.0),
        ("blank", month(35), None),
    ]
    forecast_rows = forecast(
        frame([*history, ("undated", None, 1.0)], SERIES_SCHEMA),
        "ds",
        "y",
        month(41),
        ["site"],
    ).collect()
    assert len(forecast_rows) == 18
    assert all(
        is_valid_interval(row.y_lower, row.y_forecast, row.y_upper)
        for row in forecast_rows
    )


@pytest.mark.parametrize(
    ("placeholder", "months_ahead"), [(date.min, 6), (date.max, 0)]
)
def test_placeholder_date_does_not_overflow_trend(frame, placeholder, months_ahead):
    history = [
        ("a", month(index), true_series_value(index, 100)) for index in range(36)
    ] + [("a", placeholder, 1.0)]
    forecast_rows = forecast(
        frame(history, SERIES_SCHEMA), "ds", "y", month(41)
    ).collect()
    assert len(forecast_rows) == months_ahead
    assert all(
        is_valid_interval(row.y_lower, row.y_forecast, row.y_upper)
        for row in forecast_rows
    )


@pytest.mark.parametrize(
    "counts",
    [
        [600] * 12 + [1200] * 24,
        [600] * 24 + [1200] * 12,
        [1] + [0] * 11 + [1000] * 12 + [1100] * 12,
        [0] * 12 + [500] * 12 + [3000] * 12,
        [9000] * 24 + [500] * 12,
        [700] * 26 + [2800] + [700] * 9,
    ],
)
def test_uneven_growth_is_extrapolated_from_last_two_years(frame, counts):
    history = [
        ("uneven", month(index), float(y)) for index, y in enumerate(counts) if y
    ]
    history += [("steady", month(index), 50_000.0) for index in range(36)]
    baseline = [y * sum(counts[24:]) / sum(counts[12:24]) for y in counts[24:30]]
    for site_filter in ("site = 'uneven'", "true"):
        forecast_df = forecast(
            frame(history, SERIES_SCHEMA).filter(site_filter),
            "ds",
            "y",
            month(41),
            ["site"],
            start=month(0),
        )
        rows = sorted(forecast_df.filter("site = 'uneven'").collect())
        assert [row.y_forecast for row in rows] == pytest.approx(baseline, rel=0.2)
        assert all(
            is_valid_interval(row.y_lower, row.y_forecast, row.y_upper) for row in rows
        )
        assert rows[0].y_history == sum(counts)


def test_no_forecast_for_past_horizon_or_empty_input(spark, awkward, empty):
    assert (
        volume_forecast(spark, awkward, horizon="2020-01-01")
        .filter("forecast IS NOT NULL")
        .isEmpty()
    )
    for job in (volume_forecast, facility_volume_forecast, volume_forecast_backtest):
        assert job(spark, empty).isEmpty()


def test_volume_forecast_extrapolates_trend_and_seasonality(spark):
    rows_by_month = {
        row.ds: row for row in volume_forecast(spark, sample_folder("sf0.1")).collect()
    }
    actuals = [rows_by_month[month(index)].encounters for index in range(36)]
    assert sorted(
        ds for ds, row in rows_by_month.items() if row.encounters is None
    ) == [month(index) for index in range(36, 42)]
    for index in range(36, 42):
        row = rows_by_month[month(index)]
        assert is_valid_interval(row.lower, row.forecast, row.upper)
        assert row.forecast == pytest.approx(
            actuals[index - 12] * sum(actuals[24:]) / sum(actuals[12:24]), rel=0.05
        )


def test_volume_forecast_falls_back_to_older_history(spark, folder_of):
    folder = folder_of(
        fact_encounters=[{"encounter_id": "E", "admit_date": date(2022, 3, 9)}]
    )
    forecast_df = volume_forecast(spark, folder, horizon="2022-05-01").select(
        "ds", "encounters", "forecast"
    )
    assert_rows_equal(
        forecast_df,
        [
            (date(2022, 3, 1), 1.0, None),
            (date(2022, 4, 1), None, 1.0),
            (date(2022, 5, 1), None, 1.0),
        ],
    )


def test_forecasts_six_months_for_every_facility_with_history(
    spark, awkward, either_route
):
    forecast_df = facility_volume_forecast(spark, awkward)
    expected_query = """
        SELECT facility_id, make_date(2026, unnest(range(1, 7)), 1), count(*) FROM fact_encounters
        JOIN dim_facility USING (facility_id) WHERE year(admit_date) BETWEEN 2023 AND 2025 GROUP BY 1
    """
    assert_rows_equal(
        forecast_df.select("facility_id", "ds", "history_encounters"),
        expected_rows(awkward, expected_query),
    )
    assert all(
        is_valid_interval(row.y_lower, row.y_forecast, row.y_upper)
        for row in forecast_df.collect()
    )


def test_bed_days_can_be_forecast_by_region(spark):
    options = {
        "by": ["region"],
        "time": "discharge_date",
        "value": "length_of_stay_days",
        "horizon": "2026-02-01",
    }
    forecast_rows = facility_volume_forecast(
        spark, sample_folder("sf0.01"), **options
    ).collect()
    assert {row.ds for row in forecast_rows} == {month(36), month(37)}
    assert all(0.8 < 36 * row.y_forecast / row.y_history < 2.2 for row in forecast_rows)


def test_backtest_beats_seasonal_naive_baseline_without_data_leakage(spark):
    tables = Tables.in_folder(spark, sample_folder("sf0.1"))
    backtest_df = volume_forecast_backtest(spark, tables)
    rows = backtest_df.collect()
    errors = {
        column: sum(abs(row[column] - row.actual) for row in rows)
        for column in ("forecast", "last_year")
    }
    assert errors["forecast"] < errors["last_year"] / 2
    assert np.mean([row.lower <= row.actual <= row.upper for row in rows]) >= 0.85

    training_tables = tables.replacing(
        fact_encounters=tables.fact.filter(
            "admit_date BETWEEN '2023-01-01' AND '2025-06-30'"
        )
    )
    assert_rows_equal(
        volume_forecast_backtest(spark, training_tables).drop("actual"),
        backtest_df.drop("actual"),
    )


def test_backtest_counts_empty_months_as_zero(spark, awkward):
    expected_query = """
        SELECT region, ds, count(*) FILTER (month = ds), count(*) FILTER (month + INTERVAL 1 YEAR = ds)
        FROM (SELECT *, date_trunc('month', admit_date) AS month FROM fact_encounters)
        JOIN dim_facility USING (facility_id), (SELECT make_date(2025, unnest(range(7, 13)), 1) AS ds) GROUP BY ALL
    """
    backtest_df = volume_forecast_backtest(spark, awkward).select(
        "region", "ds", "actual", "last_year"
    )
    assert_rows_equal(backtest_df, expected_rows(awkward, expected_query))
