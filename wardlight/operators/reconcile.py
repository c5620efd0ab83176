"""Row-level reconciliation of a table against its expected contents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.session import checkpoint


@dataclass(frozen=True)
class Reconciliation:
    """The result of a reconciliation.

    ``findings`` lists each mismatched row once, as ``extra`` or ``missing``, with the count difference in ``copies``.
    """

    findings: DataFrame
    actual_rows: int
    expected_rows: int
    extra_rows: int
    missing_rows: int

    @property
    def passed(self) -> bool:
        return self.extra_rows == self.missing_rows == 0

    def __str__(self) -> str:
        return (
            f"{'PASS' if self.passed else 'FAIL'}: {self.actual_rows} rows against {self.expected_rows} expected, "
            f"{self.extra_rows} extra, {self.missing_rows} missing"
        )


def reconcile(actual_df: DataFrame, expected_df: DataFrame) -> Reconciliation:
    """Compare two tables as multisets of whole rows, in one shuffle, using null-safe equality."""
    columns = expected_df.columns
    combined_df = actual_df.selectExpr(
        *columns, "1 AS _actual", "0 AS _expected"
    ).union(expected_df.selectExpr(*columns, "0", "1"))
    counts_df = checkpoint(
        combined_df.groupBy(*columns).agg(
            F.expr("sum(_actual) AS _actual"), F.expr("sum(_expected) AS _expected")
        )
    )
    count_exprs = (
        "_actual",
        "_expected",
        "greatest(_actual - _expected, 0)",
        "greatest(_expected - _actual, 0)",
    )
    totals = counts_df.selectExpr(
        *(f"coalesce(sum({expr}), 0)" for expr in count_exprs)
    ).first()
    findings_df = counts_df.filter("_actual != _expected").selectExpr(
        "IF(_actual > _expected, 'extra', 'missing') AS finding",
        *columns,
        "abs(_actual - _expected) AS copies",
    )
    return Reconciliation(findings_df, *totals)
