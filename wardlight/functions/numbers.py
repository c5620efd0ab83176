"""Exact arithmetic for published metrics."""

from __future__ import annotations

from collections.abc import Sequence

from wardlight.functions.quoting import literal


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Divide two integers and round to ``digits`` decimal places, with ties rounded away from zero.

    Uses integer arithmetic: as a double, 100 * 23 / 80 can evaluate to just below 28.75 and
    round incorrectly. The denominator must be non-negative; a zero denominator returns null.
    """
    scale = 10**digits
    dividend = f"CAST({numerator} AS DECIMAL(30, 0))"
    divisor = f"nullif({denominator}, 0)"
    return f"(({2 * scale} * {dividend} + IF({dividend} < 0, -1, 1) * {divisor}) DIV (2 * {divisor})) / {scale}D"


def to_cents(dollars: str) -> str:
    """Convert dollars to whole cents so that sums do not overflow or depend on row order."""
    return f"CAST(CAST(rint(100 * ({dollars})) AS BIGINT) AS DECIMAL(18, 0))"


def band(value: str, edges: Sequence[int | float], labels: Sequence[str]) -> str:
    """Bin ``value`` using ``edges`` as exclusive upper bounds. Nulls and all remaining values get the last label."""
    *bounded_labels, default_label = labels
    cases = (
        f"WHEN {value} < {literal(edge)} THEN {literal(label)}"
        for edge, label in zip(edges, bounded_labels, strict=True)
    )
    return f"CASE {' '.join(cases)} ELSE {literal(default_label)} END"


def tile(row_index: str, row_count: str, num_buckets: int) -> str:
    """Return the 1-based bucket for a 0-based ``row_index`` when ``row_count`` rows are split into ``num_buckets``.

    As with SQL's NTILE, bucket sizes differ by at most one and the larger buckets come first.
    """
    size = f"({row_count} DIV {num_buckets})"
    remainder = f"({row_count} % {num_buckets})"
    in_larger_bucket = f"{row_index} < {remainder} * ({size} + 1)"
    return f"CAST(1 + IF({in_larger_bucket}, {row_index} DIV ({size} + 1), ({row_index} - {remainder}) DIV {size}) AS INT)"
