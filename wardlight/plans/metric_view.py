"""Metric views: a source with named dimensions, measures and filters, grouped at query time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame

from wardlight.functions.quoting import literal
from wardlight.operators.joins import is_small, lookup_join
from wardlight.plans.datasets import Dataset, create
from wardlight.plans.measures import (
    Measure,
    PartialTotals,
    final_measures_sql,
    partial_aggregates_sql,
)
from wardlight.plans.roles import LABELS, ROLE_BY_ATTRIBUTE, ROLES, dimensions
from wardlight.sources.tables import Tables

Measures = Sequence[str] | Mapping[str, str | Measure]


@dataclass(frozen=True)
class Report:
    """Grouping fields and measures, with an optional ``finish`` callback that replaces the final aggregation."""

    fields: Sequence[str]
    measures: Measures
    finish: Callable[[PartialTotals, Tables], DataFrame] | None = None

    def rows(self, totals: PartialTotals, tables: Tables) -> DataFrame:
        return self.finish(totals, tables) if self.finish else totals.by(*self.fields)


@dataclass(frozen=True)
class MetricView:
    """A governed definition of a set of measures.

    Rows of ``source`` are included only if they match a dimension row for every role in ``known``. A query may
    group by the named ``dimensions`` (SQL expressions over the source), by any source column, or by any role
    attribute, in which case that role must also match. ``filters`` are named conditions on encounters.
    """

    name: str
    comment: str
    source: Dataset
    dimensions: Mapping[str, str]
    measures: Mapping[str, Measure]
    known: Sequence[str] = ()
    filters: Mapping[str, str] = field(default_factory=dict)

    def with_dimensions(self, **expressions: str) -> MetricView:
        """Return a copy of the view with additional calculated dimensions."""
        return replace(self, dimensions={**self.dimensions, **expressions})

    def query(
        self,
        tables: Tables,
        group_by: Sequence[str],
        measures: Measures,
        where: Sequence[str | Column] = (),
    ) -> DataFrame:
        """Compute ``measures`` for each group, or as a single row if ``group_by`` is empty.

        ``measures`` lists measure names, or maps output columns to measure names or custom measures.
        ``where`` holds filter names or conditions on fact table columns.
        """
        return self.totals(tables, group_by, measures, where).by(*group_by)

    def totals(
        self,
        tables: Tables,
        fields: Sequence[str],
        measures: Measures,
        where: Sequence[str | Column] = (),
    ) -> PartialTotals:
        """Like :meth:`query`, but return partial aggregates that can be filtered or regrouped by ``fields``."""
        conditions = [
            self.filters.get(item, item) if isinstance(item, str) else item
            for item in where
        ]
        df = self.source.rows(tables, conditions)
        lookup_fields = [
            name
            for name in fields
            if name in ROLE_BY_ATTRIBUTE and name not in df.columns
        ]
        dimensions_by_key = dimensions(
            tables, [*self.known, *(ROLE_BY_ATTRIBUTE[name] for name in lookup_fields)]
        )

        source_fields = [name for name in fields if name not in lookup_fields] + [
            key for key in dimensions_by_key if key in df.columns
        ]
        expressions = [
            f"{self.dimensions.get(name, name)} AS {name}"
            for name in dict.fromkeys(source_fields)
        ]
        return _join_dimensions(
            PartialTotals.of(df, expressions, self.choose(measures)),
            dimensions_by_key,
            fields,
            tables,
        )

    def report(self, tables: Tables, report: Report) -> DataFrame:
        return report.rows(self.totals(tables, report.fields, report.measures), tables)

    def totals_together(
        self, tables: Tables, reports: Sequence[Report]
    ) -> list[PartialTotals]:
        """Aggregate several reports in one scan using grouping sets. Role attributes must come from direct roles.

        Dimensions are left-joined, since each report requires a match only in the dimensions it uses.
        """
        report_roles = [
            {
                ROLE_BY_ATTRIBUTE[name]
                for name in report.fields
                if name in ROLE_BY_ATTRIBUTE
            }
            for report in reports
        ]
        match_flags = [
            [f"_knows_{role}" for role in sorted(role_names)]
            for role_names in report_roles
        ]
        df = replace(self.source, roles=[*self.source.roles, *self.known]).rows(tables)
        for name in sorted(set().union(*report_roles)):
            role = ROLES[name]
            dimension_df = role.rows(tables).drop(*set(df.columns) - {role.column})
            flagged_df = dimension_df.selectExpr("*", f"true AS _knows_{name}")
            df = lookup_join(
                df,
                flagged_df,
                role.column,
                "left",
                salt_from=partial(tables.fact_salt, role.column),
            )

        groupings = [
            (*report.fields, *flags) for report, flags in zip(reports, match_flags)
        ]
        fields = dict.fromkeys(name for grouping in groupings for name in grouping)
        expressions = [
            f"{self.dimensions.get(name, name)} AS {name}" for name in fields
        ]
        report_totals = PartialTotals.of_several(
            df,
            expressions,
            groupings,
            [self.choose(report.measures) for report in reports],
        )
        return [
            totals.with_rows(totals.rows.filter(" AND ".join(flags) or "true"))
            for totals, flags in zip(report_totals, match_flags)
        ]

    def create_view(self, tables: Tables) -> str:
        """Create a SQL view of the measures at every grain of the named dimensions, and return its name.

        The ``grain`` column lists a row's dimensions in declared order, comma-separated, or is ``total``.
        Users filter on ``grain`` instead of using ``GROUP BY``, which avoids averaging ratios.

        The grand total is a separate union branch whose joins can omit the dimension columns. Each grain runs one branch.
        """
        attributes = [name for name in self.dimensions if name in ROLE_BY_ATTRIBUTE]
        roles = [
            *self.source.roles,
            *self.known,
            *(ROLE_BY_ATTRIBUTE[name] for name in attributes),
        ]
        columns = (
            self.source.columns
            if "*" in self.source.columns
            else [*self.source.columns, *attributes]
        )
        build_relation = partial(
            replace(self.source, roles=roles, columns=columns).relation,
            tables,
            self.name,
        )
        dimension_names = ", ".join(self.dimensions)
        dimension_exprs = ", ".join(
            f"{expression} AS {name}" for name, expression in self.dimensions.items()
        )
        grain_exprs = ", ".join(
            f"IF(grouping({name}) = 0, '{name}', NULL)" for name in self.dimensions
        )
        partials_sql = partial_aggregates_sql(self.measures)
        measures_sql = final_measures_sql(self.measures)
        query = f"""
            SELECT * FROM (
                SELECT coalesce(nullif(concat_ws(',', {grain_exprs}), ''), 'total') AS grain, {dimension_names}, {measures_sql}
                FROM (SELECT {dimension_exprs}, {partials_sql} FROM {build_relation()} GROUP BY ALL)
                GROUP BY CUBE ({dimension_names})
            )
            WHERE grain != 'total'
            UNION ALL
            SELECT 'total'{", NULL" * len(self.dimensions)}, {measures_sql}
            FROM (SELECT {partials_sql} FROM {build_relation(smallest_first=True)})
        """
        return create(
            tables, "VIEW", self.name, f"COMMENT {literal(self.comment)} AS {query}"
        )

    def choose(self, measures: Measures) -> dict[str, Measure]:
        """Resolve measure names to their definitions, keyed by output column."""
        requested = (
            measures
            if isinstance(measures, Mapping)
            else {name: name for name in measures}
        )
        if unknown := [
            item
            for item in requested.values()
            if isinstance(item, str) and item not in self.measures
        ]:
            raise ValueError(
                f"{self.name} has no measures {unknown}; choose from {list(self.measures)}"
            )
        return {
            name: self.measures[item] if isinstance(item, str) else item
            for name, item in requested.items()
        }


def _join_dimensions(
    totals: PartialTotals,
    dimensions_by_key: Mapping[str, DataFrame],
    fields: Sequence[str],
    tables: Tables,
) -> PartialTotals:
    """Join dimensions to the totals, pre-aggregating where that makes the join cheaper.

    Pre-aggregate before a large dimension so the join shuffles aggregates instead of encounters. If the fact
    table is large, also do so before a small dimension that would not coarsen the grain: the only dimension, or
    one that supplies labels.
    """
    large_dim_keys = [
        key
        for key, dimension_df in dimensions_by_key.items()
        if not is_small(dimension_df)
    ]
    labels = LABELS.intersection(fields)
    same_grain_keys = [
        key
        for key, dimension_df in dimensions_by_key.items()
        if len(dimensions_by_key) == 1 or labels & set(dimension_df.columns)
    ]
    deferred_keys = {
        *large_dim_keys,
        *(() if is_small(tables.fact) else same_grain_keys),
    }

    pending = dict(dimensions_by_key)
    for key in dimensions_by_key:
        if key not in deferred_keys and key in totals.rows.columns:
            totals = totals.with_rows(lookup_join(totals.rows, pending.pop(key), key))
    for index, key in enumerate(list(pending)):
        grouping = [
            name for name in totals.rows.columns if name in fields or name in pending
        ]
        if index == 0 or key in large_dim_keys:
            totals = totals.condense(grouping)
        dimension_df = pending.pop(key)
        if key in large_dim_keys and grouping == [key]:
            # Pre-aggregation left one row per join key, so hot keys need no salting.
            joined_df = totals.rows.join(dimension_df, key)
        elif key in tables.fact.columns:
            salt_from = partial(tables.fact_salt, key)
            joined_df = lookup_join(
                totals.rows,
                dimension_df,
                key,
                keys_from=tables.fact,
                salt_from=salt_from,
            )
        else:
            joined_df = lookup_join(totals.rows, dimension_df, key)
        totals = totals.with_rows(joined_df)
    return totals
