"""Dashboard filters: multi-selects, date ranges and cross-filtering between widgets."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import lookup_join_null_safe


def as_date(value: str | date) -> date:
    """Parse a ``YYYY-MM-DD`` string, or return a date unchanged."""
    return date.fromisoformat(value) if isinstance(value, str) else value


@dataclass(frozen=True)
class FilterSelection:
    """The filter values selected by a user.

    A row matches if every field in ``choices`` has one of the selected values and ``date_field`` is between
    ``start`` and ``end``, inclusive. An empty selection or a missing bound excludes no rows, even null ones.
    Include ``None`` in the values to match nulls.
    """

    choices: Mapping[str, Sequence[object]] = field(default_factory=dict)
    start: str | date | None = None
    end: str | date | None = None
    date_field: str = "admit_date"

    @property
    def chosen_fields(self) -> list[str]:
        return [name for name, values in self.choices.items() if values]

    @property
    def date_condition(self) -> str:
        bounds = ((">=", self.start), ("<=", self.end))
        predicates = [
            f"{self.date_field} {op} DATE '{as_date(bound)}'"
            for op, bound in bounds
            if bound
        ]
        return " AND ".join(predicates) or "true"

    def choice_condition(
        self, available_fields: Collection[str] | None = None
    ) -> Column:
        """Combine the multi-select filters into one predicate, restricted to ``available_fields`` if given."""
        names = [
            name
            for name in self.chosen_fields
            if available_fields is None or name in available_fields
        ]
        return reduce(
            and_,
            (_isin_null_safe(name, self.choices[name]) for name in names),
            F.lit(True),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter ``df``. As on a dashboard, filters on columns that the dataset lacks are ignored."""
        filtered = df.filter(self.choice_condition(df.columns))
        return (
            filtered.filter(self.date_condition)
            if self.date_field in df.columns
            else filtered
        )


def _isin_null_safe(column: str, values: Sequence[object]) -> Column:
    if isinstance(values, str):
        raise TypeError(
            f"The choice for {column} must be a list of values, not one text"
        )
    predicate = F.col(column).isin([value for value in values if value is not None])
    return predicate | F.isnull(column) if None in values else predicate


def cross_filter(df: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a ``selection`` row on all its columns, using a null-safe semi join."""
    return lookup_join_null_safe(
        df, selection.distinct(), selection.columns, "left_semi"
    )
