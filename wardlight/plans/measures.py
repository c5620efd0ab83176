"""Measures that aggregate correctly at every grain.

Rates and means cannot be re-averaged, so a measure is stored as a numerator and a denominator. These
partial aggregates can be merged in any number of stages, and the division is applied last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import to_cents, rounded_ratio
from wardlight.functions.quoting import literal
from wardlight.session import checkpoint


class PartialAggregate(NamedTuple):
    """A partial aggregate column: its name, per-row expression and aggregate function."""

    column: str
    value: str
    combine: str


@dataclass(frozen=True)
class Measure:
    """The per-row expression ``value`` aggregated over a group, divided by ``unit`` times the sum of ``per``."""

    value: str
    per: str | None = None
    combine: str = "sum"
    unit: int = 1
    digits: int | None = None
    if_empty: int | None = None

    def rounded(self, digits: int) -> Measure:
        """Return a copy that rounds exactly, half away from zero. ``value`` must be an integer."""
        return replace(self, digits=digits)

    def percent(self) -> Measure:
        return replace(self, value=f"100 * ({self.value})")

    def parts(self, name: str) -> list[PartialAggregate]:
        """Return this measure's partial aggregates, with column names derived from ``name``."""
        numerator = PartialAggregate(f"_{name}_value", self.value, self.combine)
        return (
            [numerator, PartialAggregate(f"_{name}_per", self.per, "sum")]
            if self.per
            else [numerator]
        )

    def finished(self, name: str) -> str:
        """Return the SQL aggregate that computes the final measure from its :meth:`parts` columns."""
        numerator = f"{self.combine}(_{name}_value)"
        if self.if_empty is not None:
            numerator = f"coalesce({numerator}, {self.if_empty})"
        denominator = (
            f"{self.unit}L * sum(_{name}_per)" if self.per else f"{self.unit}L"
        )
        if self.digits is not None:
            return rounded_ratio(numerator, denominator, self.digits)
        return (
            f"try_divide(double({numerator}), {denominator})"
            if self.per or self.unit != 1
            else numerator
        )


def count(condition: str = "true") -> Measure:
    """The number of rows that meet ``condition`` (all rows by default)."""
    return Measure(f"IF({condition}, 1L, 0L)", if_empty=0)


def proportion(condition: str, among: str = "true") -> Measure:
    """The fraction of rows matching ``among`` that meet ``condition``. A null condition counts as false."""
    return Measure(
        f"IF(({among}) AND ({condition}), 1L, 0L)", per=f"IF({among}, 1L, 0L)"
    )


def total(value: str) -> Measure:
    return Measure(value)


def least(value: str) -> Measure:
    return Measure(value, combine="min")


def maximum(value: str) -> Measure:
    return Measure(value, combine="max")


def mean(value: str) -> Measure:
    """The mean of the non-null values."""
    return Measure(value, per=f"IF(({value}) IS NULL, 0L, 1L)")


def mean_over_all_rows(value: str) -> Measure:
    """The sum divided by the total row count, including rows where the value is null."""
    return Measure(value, per="1L")


def total_dollars(amount: str) -> Measure:
    return Measure(to_cents(amount), unit=100)


def mean_dollars(amount: str) -> Measure:
    return replace(mean(amount), value=to_cents(amount), unit=100)


def partial_aggregates_sql(measures: Mapping[str, Measure]) -> str:
    """Return a SQL select list that computes partial aggregates from source rows."""
    return ", ".join(
        f"{part.combine}({part.value}) AS {part.column}"
        for part in _get_partial_aggregates(measures)
    )


def final_measures_sql(measures: Mapping[str, Measure]) -> str:
    """Return a SQL select list that computes the final measures from partial aggregates."""
    return ", ".join(
        f"{measure.finished(name)} AS {name}" for name, measure in measures.items()
    )


@dataclass(frozen=True)
class PartialTotals:
    """A DataFrame of partial aggregates for ``measures``, with the fields it can still be grouped by."""

    rows: DataFrame
    measures: Mapping[str, Measure]

    @classmethod
    def of(
        cls, df: DataFrame, fields: Sequence[str], measures: Mapping[str, Measure]
    ) -> PartialTotals:
        """Treat each source row as a single-row aggregate. ``fields`` are column names or aliased expressions."""
        partial_exprs = [
            f"{part.value} AS {part.column}"
            for part in _get_partial_aggregates(measures)
        ]
        return cls(df.selectExpr(*fields, *partial_exprs), measures)

    @classmethod
    def of_several(
        cls,
        df: DataFrame,
        fields: Sequence[str],
        groupings: Sequence[tuple[str, ...]],
        measure_sets: Sequence[Mapping[str, Measure]],
    ) -> list[PartialTotals]:
        """Aggregate each grouping with its own measures in one pass. Shared partial aggregates are computed once."""
        distinct_aggs = dict.fromkeys(
            (part.value, part.combine)
            for measures in measure_sets
            for part in _get_partial_aggregates(measures)
        )
        shared_measures = {
            f"part{index}": Measure(value, combine=combine)
            for index, (value, combine) in enumerate(distinct_aggs)
        }
        column_by_agg = {
            (part.value, part.combine): part.column
            for part in _get_partial_aggregates(shared_measures)
        }
        grouping_sets = list(
            dict.fromkeys(tuple(sorted(grouping)) for grouping in groupings)
        )
        totals_by_grouping = dict(
            zip(grouping_sets, cls.of(df, fields, shared_measures).split(grouping_sets))
        )

        def select_totals(
            grouping: tuple[str, ...], measures: Mapping[str, Measure]
        ) -> PartialTotals:
            partial_exprs = (
                f"{column_by_agg[part.value, part.combine]} AS {part.column}"
                for part in _get_partial_aggregates(measures)
            )
            return cls(
                totals_by_grouping[tuple(sorted(grouping))].rows.selectExpr(
                    *grouping, *partial_exprs
                ),
                measures,
            )

        return list(map(select_totals, groupings, measure_sets))

    def with_rows(self, df: DataFrame) -> PartialTotals:
        """Return a copy with the same measures over a filtered or joined DataFrame."""
        return replace(self, rows=df)

    def condense(self, fields: Sequence[str]) -> PartialTotals:
        """Pre-aggregate to one row per group. The result can still be rolled up to a coarser grain."""
        return self.with_rows(self.rows.groupBy(*fields).agg(*self._combined()))

    def stored(self, fields: Sequence[str]) -> PartialTotals:
        """Pre-aggregate and checkpoint totals that are used more than once."""
        return self.with_rows(checkpoint(self.condense(fields).rows))

    def split(self, groupings: Sequence[Sequence[str]]) -> list[PartialTotals]:
        """Pre-aggregate by several grouping sets in one pass, checkpointing the result for reuse."""
        fields = _distinct_grouping_fields(groupings)
        grouped = self.rows.groupingSets(groupings, *fields)
        checkpointed_df = checkpoint(
            grouped.agg(*self._combined(), F.expr("grouping_id() AS _grouping"))
        )
        return [
            self.with_rows(
                checkpointed_df.filter(f"_grouping = {_grouping_id(fields, grouping)}")
            )
            for grouping in groupings
        ]

    def by(self, *fields: str) -> DataFrame:
        """Compute the final measures for each group. With no fields, return exactly one row."""
        return self.rows.groupBy(*fields).agg(*self._finished())

    def by_grain(
        self,
        label_column: str,
        grains: Mapping[str, Sequence[str]] | Mapping[int, Sequence[str]],
    ) -> DataFrame:
        """Compute the measures at several grains, identified by ``label_column``.

        Fields outside a row's grain are null. A grain with no fields produces a row even for empty input.
        """
        fields = _distinct_grouping_fields(list(grains.values()))
        if not fields:
            return self.by().selectExpr(
                f"explode(array({', '.join(map(literal, grains))})) AS {label_column}",
                "*",
            )
        labels = {
            _grouping_id(fields, grouping): label for label, grouping in grains.items()
        }
        if len(labels) < len(grains):
            raise ValueError("Two grains have the same fields")
        finest_grain_df = self.condense(fields).rows.selectExpr("*", "true AS _real")
        padded_df = finest_grain_df.unionByName(
            self.rows.sparkSession.sql("SELECT false AS _real"),
            allowMissingColumns=True,
        )
        aggregated_df = padded_df.groupingSets(list(grains.values()), *fields).agg(
            *self._finished(),
            F.expr("grouping_id() AS _grouping"),
            F.expr("max(_real) AS _real"),
        )
        when_clauses = " ".join(
            f"WHEN {grouping_id} THEN {literal(label)}"
            for grouping_id, label in labels.items()
        )
        return aggregated_df.filter(
            f"_real OR _grouping = {_grouping_id(fields, ())}"
        ).selectExpr(
            f"CASE _grouping {when_clauses} END AS {label_column}",
            *fields,
            *self.measures,
        )

    def by_case(self, label_column: str, cases: Mapping[str, Column]) -> DataFrame:
        """Compute one row of measures per labelled condition in one pass. Conditions may overlap or match nothing."""
        labels = F.array(
            *(F.when(condition, label) for label, condition in cases.items())
        )
        matched_df = self.rows.withColumn(label_column, F.explode(labels)).filter(
            f"{label_column} IS NOT NULL"
        )
        all_labels_df = self.rows.sparkSession.sql(
            f"SELECT explode(array({', '.join(map(literal, cases))})) AS {label_column}"
        )
        return self.with_rows(
            matched_df.unionByName(all_labels_df, allowMissingColumns=True)
        ).by(label_column)

    def _combined(self) -> list[Column]:
        return [
            F.expr(f"{part.combine}({part.column}) AS {part.column}")
            for part in _get_partial_aggregates(self.measures)
        ]

    def _finished(self) -> list[Column]:
        return [
            F.expr(f"{measure.finished(name)} AS {name}")
            for name, measure in self.measures.items()
        ]


def _get_partial_aggregates(measures: Mapping[str, Measure]) -> list[PartialAggregate]:
    return [part for name, measure in measures.items() for part in measure.parts(name)]


def _distinct_grouping_fields(groupings: Sequence[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(name for grouping in groupings for name in grouping))


def _grouping_id(fields: Sequence[str], grouping: Sequence[str]) -> int:
    """Return Spark's ``grouping_id()`` value for ``grouping``, a subset of ``fields``."""
    return sum(
        1 << bit for bit, name in enumerate(reversed(fields)) if name not in grouping
    )
