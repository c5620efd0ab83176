"""Distributed forecasting of monthly time series.

Each series is modelled as level x growth x seasonality:

* growth is the year-over-year ratio of the last twelve months, which cancels out seasonality;
* a seasonal factor is the ratio of a calendar month's total to that predicted by level and growth alone;
* the forecast starts from the last year's level, so that it tracks level shifts.

Growth and seasonality are shrunk towards the estimates pooled across all series, so low-volume series follow the
pooled pattern while high-volume series keep their own. The noise is quasi-Poisson: its variance is proportional
to the mean.

With twelve months of history or fewer, seasonality cannot be separated from growth. No seasonality is fitted, and
growth is the ratio of the second half of the history to the first.

Each series has one row per month, so window partitions are small and evenly distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from statistics import NormalDist, fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.quoting import literal, literals
from wardlight.operators.filters import FilterSelection, as_date
from wardlight.session import checkpoint

# Older months do not reflect current seasonality, and are usually placeholder dates.
MAX_HISTORY_MONTHS = 120
# Leading months whose cumulative total is below this fraction of the monthly mean are treated as outliers.
OUTLIER_FRACTION = 0.05
# Lower bound on growth for a series that has dropped to zero, as zero cannot be raised to a negative power.
EPSILON = 1e-9


@dataclass(frozen=True)
class _Calendar:
    """The months of the training period, indexed by ``t``, which ends at 0 for the month ``last``."""

    first: date
    last: date

    @property
    def length(self) -> int:
        return 1 - self.index(self.first)

    @property
    def period(self) -> int:
        """The seasonal period. Seasonality is identifiable only if some calendar month is observed twice."""
        return 12 if self.length > 12 else 1

    @property
    def lag(self) -> int:
        """The number of months over which growth is measured."""
        return 12 if self.length > 12 else max(self.length // 2, 1)

    @property
    def earlier(self) -> range:
        """The baseline window for growth: the second-to-last ``lag`` months, clipped to the available history."""
        return range(max(1 - self.length, 1 - 2 * self.lag), 1 - self.lag)

    @property
    def later(self) -> range:
        """The baseline window shifted forward by ``lag`` months."""
        return range(self.earlier.start + self.lag, 1)

    def index(self, month: date) -> int:
        return 12 * (month.year - self.last.year) + month.month - self.last.month


def forecast(
    history_df: DataFrame,
    time_col: str,
    value_col: str,
    horizon: str | date,
    group_cols: Sequence[str] = (),
    *,
    start: str | date | None = None,
    end: str | date | None = None,
    coverage: float = 0.95,
    pooling: float = 300.0,
    min_dispersion: float = 1.0,
    volume_threshold: float = 100.0,
    max_deviation: float = 0.18,
) -> DataFrame:
    """Forecast the monthly sums of the non-negative column ``value_col``, grouped by ``group_cols``.

    The history runs from ``start`` through ``end``, by default the first and last month of the data, and missing
    months count as 0. Near-empty leading months, and those more than ten years back, count towards the total but
    are excluded from training. The result has a row for each future month through ``horizon``, with
    ``<value_col>_history`` (the series total), ``<value_col>_forecast``, and a prediction interval from
    ``<value_col>_lower`` to ``<value_col>_upper`` with the nominal ``coverage``.

    ``pooling`` is the weight, in units of ``value_col``, of the pooled estimates relative to a series' own data.
    ``min_dispersion`` is the minimum variance-to-mean ratio. A series with at least ``volume_threshold`` in each
    of its last 24 months has enough data to rely on its recent history, so its forecast is clamped to within the
    fraction ``max_deviation`` of the same month last year times its own growth. The defaults suit count data.
    """
    series_expr = f"struct({', '.join(group_cols) or '0'}) AS series"
    date_filter = FilterSelection(start=start, end=end, date_field=f"date({time_col})")
    monthly_df = checkpoint(
        history_df.filter(f"{time_col} IS NOT NULL AND {date_filter.date_condition}")
        .groupBy(F.expr(series_expr), F.expr(f"trunc({time_col}, 'month') AS month"))
        .agg(F.expr(f"coalesce(double(sum({value_col})), 0) AS y"))
    )
    monthly_totals = dict(monthly_df.groupBy("month").sum("y").collect())
    last_month = as_date(end or max(monthly_totals, default=horizon)).replace(day=1)
    calendar = _Calendar(
        _find_training_start(monthly_totals, last_month, volume_threshold), last_month
    )

    grid_df = _build_month_grid(
        monthly_df, calendar, steps=max(calendar.index(as_date(horizon)), 0)
    )
    fitted_df = _fit(
        grid_df,
        calendar,
        *_estimate_pooled_trend_and_seasonality(monthly_totals, calendar),
        float(pooling),
    )
    clamped_df = (
        _clamp_to_yoy_trend(fitted_df, float(volume_threshold), max_deviation)
        if calendar.length >= 24
        else fitted_df
    )
    return _with_prediction_interval(
        clamped_df, calendar, coverage, float(pooling), float(min_dispersion)
    ).selectExpr(
        *(f"series.{column}" for column in group_cols),
        f"add_months(DATE '{last_month}', t) AS {time_col}",
        f"whole AS {value_col}_history",
        f"mean AS {value_col}_forecast",
        f"least(mean, pow(greatest(sqrt(mean) - reach, 0), 2)) AS {value_col}_lower",
        f"greatest(mean, pow(sqrt(mean) + reach, 2)) AS {value_col}_upper",
    )


def _find_training_start(
    monthly_totals: Mapping[date, float], last_month: date, volume_threshold: float
) -> date:
    """Return the first month of the training period."""
    months = [
        month
        for month in sorted(monthly_totals)
        if _Calendar(month, last_month).length <= MAX_HISTORY_MONTHS
    ]
    cutoff = OUTLIER_FRACTION * fmean(
        [monthly_totals[month] for month in months] or [0]
    )
    running_totals = accumulate(monthly_totals[month] for month in months)
    return next(
        (
            month
            for month, total in zip(months, running_totals)
            if total >= min(cutoff, volume_threshold)
        ),
        last_month,
    )


def _estimate_pooled_trend_and_seasonality(
    monthly_totals: Mapping[date, float], calendar: _Calendar
) -> tuple[float, list[float]]:
    """Return the growth per lag and the seasonal factors, pooled across all series."""
    y = {calendar.index(month): total for month, total in monthly_totals.items()}
    earlier_total, later_total = (
        sum(y.get(t, 0.0) for t in months)
        for months in (calendar.earlier, calendar.later)
    )
    growth = max(later_total / earlier_total, EPSILON) if earlier_total > 0 else 1.0

    def estimate_seasonal_factor(phase: int) -> float:
        months = [
            t for t in range(1 - calendar.length, 1) if t % calendar.period == phase
        ]
        return sum(y.get(t, 0.0) for t in months) / sum(
            growth ** (t / calendar.lag) for t in months
        )

    return growth, [estimate_seasonal_factor(phase) for phase in range(calendar.period)]


def _build_month_grid(
    monthly_df: DataFrame, calendar: _Calendar, steps: int
) -> DataFrame:
    """Return one row per series and month index ``t``; ``y`` is null for future months."""
    month_index = f"int(months_between(month, DATE '{calendar.last}'))"
    observations = F.expr(
        f"map_from_entries(collect_list(struct({month_index}, y))) AS seen"
    )
    series_df = monthly_df.groupBy("series").agg(
        observations, F.expr("sum(y) AS whole")
    )
    return series_df.selectExpr(
        "*", f"explode(sequence({1 - calendar.length}, {steps})) AS t"
    ).selectExpr(
        "series",
        "whole",
        "t",
        f"pmod(t, {calendar.period}) AS phase",
        "IF(t <= 0, coalesce(seen[t], 0), NULL) AS y",
    )


def _history_sum_sql(value_expr: str, partition_by: str = "series") -> str:
    """Build a SQL window sum of ``value_expr`` over the historical months in each ``partition_by`` group."""
    return f"coalesce(sum(IF(t <= 0, {value_expr}, 0)) OVER (PARTITION BY {partition_by}), 0)"


def _fit(
    grid_df: DataFrame,
    calendar: _Calendar,
    pooled_growth: float,
    seasonal_factors: Sequence[float],
    pooling: float,
) -> DataFrame:
    """Add ``mean``, the model's prediction for each historical and future month."""
    weight = literal(pooling)
    totals_df = grid_df.selectExpr(
        "*",
        f"{_history_sum_sql('y')} AS total",
        f"{_history_sum_sql(f'IF(t > {-calendar.lag}, y, 0)')} AS recent",
        f"{_history_sum_sql('y', 'series, phase')} AS phase_total",
        f"{_history_sum_sql(f'IF(t >= {calendar.earlier.start} AND t < {calendar.earlier.stop}, y, 0)')} AS earlier",
        f"{_history_sum_sql(f'IF(t >= {calendar.later.start}, y, 0)')} AS later",
    )
    series_growth = f"coalesce(try_divide(later + {weight} * {literal(pooled_growth)}, earlier + {weight}), 1)"
    trend = f"pow(greatest({series_growth}, {literal(EPSILON)}), t / {calendar.lag})"
    unscaled_df = totals_df.selectExpr(
        "*", f"{trend} * array({literals(seasonal_factors)})[phase] AS shape"
    )
    scaled_df = unscaled_df.selectExpr(
        "*",
        f"coalesce(shape * try_divide(total, {_history_sum_sql('shape')}), 0) AS expected",
    )
    series_seasonality = f"try_divide(phase_total + {weight}, {_history_sum_sql('expected', 'series, phase')} + {weight})"
    seasonal_df = scaled_df.selectExpr(
        "*", f"expected * {series_seasonality} AS seasonal"
    )
    level_shift = f"try_divide(recent + {weight}, {_history_sum_sql(f'IF(t > {-calendar.lag}, seasonal, 0)')} + {weight})"
    return seasonal_df.selectExpr(
        "*", f"greatest(seasonal * IF(t > 0, {level_shift}, 1), 0) AS mean"
    )


def _clamp_to_yoy_trend(
    fitted_df: DataFrame, volume_threshold: float, max_deviation: float
) -> DataFrame:
    """Clamp a high-volume series' forecast around its last year times its own growth, regardless of older years."""
    is_high_volume = f"min(IF(t > -24, y, NULL)) OVER (PARTITION BY series) >= {literal(volume_threshold)}"
    naive_forecast = f"{_history_sum_sql('IF(t > -12, y, 0)', 'series, phase')} * pow(try_divide(later, earlier), ceil(t / 12))"
    lower_bound, upper_bound = (
        f"{literal(1.0 + sign * max_deviation)} * naive" for sign in (-1, 1)
    )
    baseline_df = fitted_df.selectExpr(
        "*", f"IF(t > 0 AND {is_high_volume}, {naive_forecast}, NULL) AS naive"
    )
    return baseline_df.withColumn(
        "mean", F.expr(f"least(greatest(mean, {lower_bound}), {upper_bound})")
    )


def _with_prediction_interval(
    fitted_df: DataFrame,
    calendar: _Calendar,
    coverage: float,
    pooling: float,
    min_dispersion: float,
) -> DataFrame:
    """Return the future months with ``reach``, the prediction interval's half-width on the square-root scale.

    The square-root transform stabilizes the variance of Poisson-like noise and keeps low-volume series non-negative.
    The variance combines observation noise with the estimation errors of level, seasonality and growth.
    """
    degrees_of_freedom = max(calendar.length - calendar.period - 1, 1)
    dispersion = f"greatest({_history_sum_sql('try_divide(pow(y - mean, 2), mean)')} / {degrees_of_freedom}, {literal(min_dispersion)})"
    lags_ahead = f"(t + {(calendar.lag - 1) / 2}D) / {calendar.lag}"
    level_error = "try_divide(mean, recent)"
    seasonal_error = f"try_divide(mean, phase_total + {literal(pooling)})"
    growth_error = (
        f"try_divide(2 * mean * pow({lags_ahead}, 2), earlier + {literal(pooling)})"
    )
    inflation = f"1 + coalesce({level_error}, 0) + coalesce({seasonal_error} + {growth_error}, 0)"
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    return fitted_df.selectExpr(
        "*", f"{literal(z / 2)} * sqrt({dispersion} * ({inflation})) AS reach"
    ).filter("t > 0")
