"""Datasets for the multi-page analysis report."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wardlight.models.volume_forecasts import HORIZON, build_forecast_report
from wardlight.reports.costs import build_age_band_report
from wardlight.reports.definitions import MIN_ENCOUNTERS, OUTCOMES
from wardlight.reports.outcomes import BY_STATE, HEATMAP, TREND, VERSUS_REGION
from wardlight.reports.rankings import provider_performance
from wardlight.reports.volume import TYPE_PIVOT
from wardlight.session import run_concurrently
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, open_tables


def analysis_report_refresh(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    min_encounters: int = MIN_ENCOUNTERS,
    horizon: str | date = HORIZON,
) -> DataFrame:
    """Overwrite the report's eight tables and return the row count of each.

    Encounters are scanned twice: once for providers, whose cardinality grows with the data, and once for the rest.
    """
    tables = open_tables(spark, source)
    store = Store.open(spark, schema)
    small_reports = {
        "outcome_trend": TREND,
        "cost_by_age_band": build_age_band_report(),
        "facility_vs_region": VERSUS_REGION,
        "category_region_heatmap": HEATMAP,
        "outcomes_by_state": BY_STATE,
        "category_type_pivot": TYPE_PIVOT,
        "volume_forecast": build_forecast_report(horizon),
    }

    def refresh_table(name: str, build_dataset: Callable[[], DataFrame]) -> DataFrame:
        stored_df = store.replace(
            name, build_dataset(), f"Analysis report: {name.replace('_', ' ')}."
        )
        return stored_df.selectExpr(f"'{name}' AS dataset", "count(*) AS row_count")

    builders = {
        "provider_performance": partial(
            provider_performance, spark, tables, min_encounters=min_encounters
        )
    }
    for name, totals in zip(
        small_reports, OUTCOMES.totals_together(tables, list(small_reports.values()))
    ):
        builders[name] = partial(small_reports[name].rows, totals, tables)
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(refresh_table, *item) for item in builders.items())
        ),
    )
