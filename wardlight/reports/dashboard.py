"""The outcomes overview dashboard: its dataset, widgets, filters and refresh."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.filters import FilterSelection, cross_filter
from wardlight.operators.groups import top_per_group
from wardlight.plans.measures import PartialTotals, maximum, total_dollars
from wardlight.plans.metric_view import Measures, MetricView
from wardlight.reports.definitions import (
    DASHBOARD,
    ENCOUNTERS_BASE,
    MIN_ENCOUNTERS,
    SCORECARD_MEASURES,
)
from wardlight.session import run_concurrently
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, Tables, open_tables


@dataclass(frozen=True)
class Widget:
    """A KPI counter or chart showing one measure, grouped by at most one label and optionally by month."""

    title: str
    measure: str
    label: str | None = None
    monthly: bool = False

    @property
    def fields(self) -> list[str]:
        return ([self.label] if self.label else []) + (
            ["month"] if self.monthly else []
        )

    def rows(self, totals: PartialTotals) -> DataFrame:
        return totals.by(*self.fields).selectExpr(*self.fields, self.measure)

    def points(self, name: str, df: DataFrame) -> DataFrame:
        """Project the widget's rows onto the schema shared by all widgets."""
        return df.selectExpr(
            f"'{name}' AS widget",
            f"string({self.label or 'NULL'}) AS label",
            f"date({'month' if self.monthly else 'NULL'}) AS month",
            f"double({self.measure}) AS value",
        )


WIDGETS = {
    "total_encounters": Widget("Encounters", "encounters"),
    "readmission_rate": Widget("Readmission rate", "readmit_pct"),
    "complication_rate": Widget("Complication rate", "complication_pct"),
    "readmit_by_facility": Widget(
        "Readmission rate by facility", "readmit_pct", "facility_name"
    ),
    "encounters_by_category": Widget(
        "Encounters by clinical category", "encounters", "clinical_category"
    ),
    "complication_by_category": Widget(
        "Complication rate by category", "complication_pct", "clinical_category"
    ),
    "los_by_specialty": Widget("Mean stay by specialty", "avg_los", "specialty"),
    "monthly_volume_by_region": Widget(
        "Monthly encounters by region", "encounters", "region", monthly=True
    ),
}

FILTER_FIELDS = ("region", "clinical_category", "encounter_type", "payer_type")
SCORECARD_FIELDS = ("provider_name", "specialty", "facility_name")

ENCOUNTERS_WITH_ROLES = replace(ENCOUNTERS_BASE, columns=("*",))

NO_FILTERS = FilterSelection()
SAVED_SELECTIONS = {
    "all": NO_FILTERS,
    "public_acute": FilterSelection(
        {
            "encounter_type": ["Inpatient", "Emergency"],
            "payer_type": ["Medicare", "Medicaid"],
        }
    ),
    "regional_chest": FilterSelection(
        {
            "region": ["Amber Coast", "Dunmere Hills", "Glass Lakes"],
            "clinical_category": ["Airways", "Heart and vessels"],
        }
    ),
    "self_pay_winter": FilterSelection(
        {"payer_type": ["Self-Pay"]}, start="2024-11-01", end="2025-02-28"
    ),
}

SPEND_MEASURES = {
    "encounters": "encounters",
    "sum_charges": total_dollars("total_charges"),
    "avg_paid": "avg_paid",
    "max_los": maximum("length_of_stay_days"),
    "mortality_pct": "mortality_rate",
}


def encounters_base(
    spark: SparkSession, source: Source, *, selection: FilterSelection = NO_FILTERS
) -> DataFrame:
    """Return the widgets' denormalized dataset: encounters joined to provider, facility and diagnosis."""
    return selection.apply(ENCOUNTERS_BASE.rows(open_tables(spark, source)))


def widget_aggregate(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("specialty", "admit_year"),
    measures: Measures = SPEND_MEASURES,
    min_encounters: int | None = MIN_ENCOUNTERS,
    selection: FilterSelection = NO_FILTERS,
) -> DataFrame:
    """Aggregate a widget's measures by the given fields, keeping groups with at least ``min_encounters``."""
    measures_with_volume = {**DASHBOARD.choose(measures), "_volume": "encounters"}
    aggregated_df = _get_filtered_totals(
        open_tables(spark, source), by, measures_with_volume, selection
    ).by(*by)
    return aggregated_df.filter(f"_volume >= {min_encounters or 0:d}").drop("_volume")


def provider_scorecard(
    spark: SparkSession, source: Source, *, selection: FilterSelection = NO_FILTERS
) -> DataFrame:
    """Return volume, outcome rates and mean length of stay by provider name, specialty and facility name."""
    totals = _get_filtered_totals(
        open_tables(spark, source), SCORECARD_FIELDS, SCORECARD_MEASURES, selection
    )
    return totals.by(*SCORECARD_FIELDS)


def dashboard_filtered_kpis(
    spark: SparkSession,
    source: Source,
    *,
    selections: Mapping[str, FilterSelection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Compute the three KPIs for each named filter selection in a single pass."""
    periods = {
        f"_period_{index}": selection.date_condition
        for index, selection in enumerate(selections.values())
    }
    fields = dict.fromkeys(
        name for selection in selections.values() for name in selection.chosen_fields
    )
    kpi_measures = {
        name: SCORECARD_MEASURES[name]
        for name in ("encounters", "readmit_pct", "complication_pct")
    }
    in_any_period = " OR ".join(f"({condition})" for condition in periods.values())
    totals = DASHBOARD.with_dimensions(**periods).totals(
        open_tables(spark, source), [*fields, *periods], kpi_measures, [in_any_period]
    )
    cases = {
        name: selections[name].choice_condition() & F.col(period)
        for name, period in zip(selections, periods)
    }
    return totals.by_case("selection", cases)


def dashboard_filter_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct values of each filter field in the dashboard dataset, including null."""
    totals = DASHBOARD.totals(open_tables(spark, source), FILTER_FIELDS, ["encounters"])
    return _get_filter_options(totals.condense(FILTER_FIELDS))


def dashboard_cross_filter(
    spark: SparkSession, source: Source, *, picked: DataFrame | None = None
) -> DataFrame:
    """Return volume and mean length of stay by specialty, cross-filtered by another widget's selection.

    The columns of ``picked`` are dashboard fields. It defaults to each region's highest-volume clinical category.
    """
    filter_keys = ["region", "clinical_category"] if picked is None else picked.columns
    fields = list(dict.fromkeys([*filter_keys, "specialty"]))
    totals = DASHBOARD.totals(
        open_tables(spark, source), fields, ["encounters", "avg_los"]
    ).stored(fields)
    if picked is None:
        picked = top_per_group(
            totals.by(*filter_keys), ["region"], "encounters"
        ).selectExpr(*filter_keys)
    return totals.with_rows(cross_filter(totals.rows, picked)).by("specialty")


def overview_dashboard_refresh(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    selection: FilterSelection = NO_FILTERS,
) -> DataFrame:
    """Write the widget, provider scorecard and filter value tables, and return the widgets' data points.

    All outputs derive from three grouping sets aggregated in a single pass over the encounters, which keeps
    the widgets consistent. The tables are named ``overview_<widget>``.
    """
    store = Store.open(spark, schema)
    grouping_sets = [FILTER_FIELDS, ("region", "month"), SCORECARD_FIELDS]
    fields = [*FILTER_FIELDS, "month", *SCORECARD_FIELDS]
    # The combined key is nearly unique per encounter, so pre-aggregating before the joins would only add a shuffle.
    joined_view = replace(DASHBOARD, source=ENCOUNTERS_WITH_ROLES, known=())
    totals = _get_filtered_totals(
        open_tables(spark, source), fields, SCORECARD_MEASURES, selection, joined_view
    )
    grouped_totals = dict(zip(grouping_sets, totals.split(grouping_sets)))

    def find_covering_totals(required_fields: Sequence[str]) -> PartialTotals:
        return next(
            grouped_totals[grouping]
            for grouping in grouping_sets
            if set(required_fields) <= set(grouping)
        )

    outputs = {
        name: (widget.rows(find_covering_totals(widget.fields)), widget.title)
        for name, widget in WIDGETS.items()
    }
    outputs["provider_scorecard"] = (
        grouped_totals[SCORECARD_FIELDS].by(*SCORECARD_FIELDS),
        "Provider scorecard",
    )
    outputs["filter_values"] = (
        _get_filter_options(grouped_totals[FILTER_FIELDS]),
        "Values offered by each filter",
    )
    write_tasks = (
        partial(store.replace, f"overview_{name}", df, title)
        for name, (df, title) in outputs.items()
    )
    written_dfs = dict(zip(outputs, run_concurrently(spark, write_tasks)))
    return reduce(
        DataFrame.union,
        (widget.points(name, written_dfs[name]) for name, widget in WIDGETS.items()),
    )


def _get_filtered_totals(
    tables: Tables,
    fields: Sequence[str],
    measures: Measures,
    selection: FilterSelection,
    view: MetricView = DASHBOARD,
) -> PartialTotals:
    required_fields = list(dict.fromkeys([*fields, *selection.chosen_fields]))
    totals = view.totals(tables, required_fields, measures, [selection.date_condition])
    return totals.with_rows(totals.rows.filter(selection.choice_condition()))


def _get_filter_options(totals: PartialTotals) -> DataFrame:
    return totals.rows.unpivot([], list(FILTER_FIELDS), "field", "value").distinct()
