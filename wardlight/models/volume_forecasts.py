"""Monthly encounter volume forecasts and a backtest on held-out months."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.filters import FilterSelection, as_date
from wardlight.operators.forecast import forecast
from wardlight.operators.joins import lookup_join_null_safe
from wardlight.plans.measures import PartialTotals, count, total
from wardlight.plans.metric_view import Report
from wardlight.reports.definitions import OUTCOMES
from wardlight.session import checkpoint
from wardlight.sources.tables import Source, Tables, open_tables

# Date range with complete data. Earlier months contain only sparse backfilled encounters.
HISTORY_START = "2023-01-01"
HISTORY_END = "2025-12-31"
HORIZON = "2026-06-01"


def volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    horizon: str | date = HORIZON,
    learn_from: str | date = HISTORY_START,
) -> DataFrame:
    """Return chart data: actual monthly volume, then a forecast with a 95% prediction interval through ``horizon``.

    Months before ``learn_from`` are returned but excluded from training, unless they are the only months available.
    """
    return OUTCOMES.report(
        open_tables(spark, source), build_forecast_report(horizon, learn_from)
    )


def build_forecast_report(
    horizon: str | date = HORIZON, learn_from: str | date = HISTORY_START
) -> Report:
    def append_forecast(monthly_totals: PartialTotals, tables: Tables) -> DataFrame:
        actuals = checkpoint(
            monthly_totals.by("month").filter("month IS NOT NULL").toDF("ds", "y")
        )
        training_start = (
            actuals.filter(f"ds >= DATE '{as_date(learn_from)}'")
            .selectExpr("min(ds)")
            .first()[0]
        )
        predictions = forecast(actuals, "ds", "y", horizon, start=training_start)
        return actuals.selectExpr("ds", "double(y) AS encounters").unionByName(
            predictions.selectExpr(
                "ds", "y_forecast AS forecast", "y_lower AS lower", "y_upper AS upper"
            ),
            allowMissingColumns=True,
        )

    return Report(["month"], ["encounters"], append_forecast)


def facility_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("facility_id",),
    time: str = "admit_date",
    value: str | None = None,
    start: str | date = HISTORY_START,
    end: str | date = HISTORY_END,
    horizon: str | date = HORIZON,
) -> DataFrame:
    """Forecast monthly volume at known facilities with a 95% prediction interval, per facility or other ``by`` group.

    Each series counts encounters by month of the date column ``time``, or sums the ``value`` column if given,
    such as ``length_of_stay_days`` for bed days.
    """
    date_filter = FilterSelection(start=start, end=end, date_field=time).date_condition
    history = _monthly_volume(
        open_tables(spark, source),
        by,
        time,
        value,
        known=["facility"],
        where=date_filter,
    )
    series_total = "y_history" if value else "bigint(y_history) AS history_encounters"
    predictions = forecast(
        history, "ds", "y", horizon, by, start=as_date(start).replace(day=1), end=end
    )
    return predictions.selectExpr(
        *by, "ds", series_total, "y_forecast", "y_lower", "y_upper"
    )


def volume_forecast_backtest(
    spark: SparkSession,
    source: Source,
    *,
    start: str | date = HISTORY_START,
    cutoff: str | date = "2025-06-30",
    horizon: str | date = "2025-12-01",
) -> DataFrame:
    """Train on the months through ``cutoff`` and return each region's forecast alongside the actuals.

    ``last_year`` is the count twelve months earlier, the seasonal naive baseline that the model should outperform.
    """
    volume = checkpoint(_monthly_volume(open_tables(spark, source), ["region"]))
    predictions = forecast(
        volume, "ds", "y", horizon, ["region"], start=start, end=cutoff
    )
    actuals = (
        volume.selectExpr(
            "region",
            "stack(2, ds, y, 0L, add_months(ds, 12), 0L, y) AS (ds, actual, last_year)",
        )
        .groupBy("region", "ds")
        .sum("actual", "last_year")
        .toDF("region", "ds", "actual", "last_year")
    )
    return lookup_join_null_safe(
        predictions, actuals, ["region", "ds"], "left"
    ).selectExpr(
        "region",
        "ds",
        "coalesce(actual, 0) AS actual",
        "coalesce(last_year, 0) AS last_year",
        "y_forecast AS forecast",
        "y_lower AS lower",
        "y_upper AS upper",
    )


def _monthly_volume(
    tables: Tables,
    by: Sequence[str] = (),
    time: str = "admit_date",
    value: str | None = None,
    *,
    known: Sequence[str] = (),
    where: str = "true",
) -> DataFrame:
    view = replace(OUTCOMES, known=known).with_dimensions(ds=f"trunc({time}, 'month')")
    return view.query(
        tables,
        [*by, "ds"],
        {"y": total(value) if value else count()},
        [f"{time} IS NOT NULL", where],
    )
