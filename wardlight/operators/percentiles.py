"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all values of a group in one task. This module shuffles histograms instead of
raw values. Each pass bins the values and finds the bins that contain the target ranks. The next pass refines
only those bins, until each holds a single distinct value. Monetary amounts need two passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.quoting import literal, literals
from wardlight.operators.joins import lookup_join
from wardlight.session import checkpoint

BINS_PER_E_FOLD = 64
BINS_PER_RANGE = 2**20
MAX_BROADCAST_RANKS = 200_000


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    count_as: str = "count",
) -> DataFrame:
    """Return one row per group, with its value count and one percentile column per entry of ``fractions``.

    With a group's ``n`` values in ascending order, the fraction ``p`` lies at position ``p * (n - 1)``,
    interpolated linearly. Nulls are ignored, and all other values must be finite.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("Fractions must lie between 0 and 1")
    values_df = rows.filter(f"{column} IS NOT NULL").selectExpr(
        f"struct({', '.join(group_cols)}) AS grp", f"double({column}) AS value"
    )
    ranks_df = _find_initial_ranges(
        values_df, [float(fraction) for fraction in fractions.values()]
    )
    while unresolved_count := ranks_df.filter("low < high").count():
        ranks_df = _refine_ranges(values_df, ranks_df, unresolved_count)

    def build_percentile_sql(fraction: float) -> str:
        position = f"{literal(float(fraction))} * (size - 1)"
        lower, upper = (
            f"max(IF(rank = {round_fn}({position}), low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    percentiles_df = ranks_df.groupBy("grp", "size").agg(
        *(F.expr(build_percentile_sql(p)).alias(name) for name, p in fractions.items())
    )
    return percentiles_df.selectExpr("grp.*", f"size AS {count_as}", *fractions)


def _histogram(values_df: DataFrame, scope: Sequence[str], bin_expr: str) -> DataFrame:
    """Return the non-empty bins per ``scope``, with their min, max, count and the total count of preceding bins."""
    bins_df = values_df.groupBy(*scope, F.expr(f"{bin_expr} AS bin")).agg(
        F.expr("count(*) AS inside"),
        F.expr("min(value) AS bin_low"),
        F.expr("max(value) AS bin_high"),
    )
    cumulative_count = (
        f"sum(inside) OVER (PARTITION BY {', '.join(scope)} ORDER BY bin)"
    )
    return bins_df.selectExpr("*", f"{cumulative_count} - inside AS before")


def _find_initial_ranges(values_df: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Find the range ``low`` to ``high`` that contains each target ``rank``, and the rank's ``offset`` within it.

    The bins are logarithmic, so no prior pass is needed to find the min and max of the data.
    """
    validated_value = (
        "IF(isnan(value - value), raise_error('Percentiles need finite values'), value)"
    )
    bins_df = _histogram(
        values_df,
        ["grp"],
        f"floor({BINS_PER_E_FOLD} * sign(value) * log1p(abs({validated_value})))",
    )
    rank_pairs = f"transform(array({literals(fractions)}), p -> array(floor(p * (size - 1)), ceil(p * (size - 1))))"
    ranks_in_bin = f"filter(array_distinct(flatten({rank_pairs})), rank -> rank >= before AND rank < before + inside)"
    ranks_df = bins_df.selectExpr(
        "*", "sum(inside) OVER (PARTITION BY grp) AS size"
    ).selectExpr("*", f"explode({ranks_in_bin}) AS rank")
    return checkpoint(
        ranks_df.selectExpr(
            "grp",
            "size",
            "rank",
            "rank - before AS offset",
            "bin_low AS low",
            "bin_high AS high",
        )
    )


def _refine_ranges(
    values_df: DataFrame, ranks_df: DataFrame, unresolved_count: int
) -> DataFrame:
    """Narrow each range that still has multiple distinct values to the bin that contains its target rank."""
    unresolved_df = ranks_df.filter("low < high")
    # A group has at most two ranges per fraction.
    ranges_df = unresolved_df.groupBy("grp").agg(
        F.expr("collect_set(struct(low, high)) AS ranges")
    )
    can_broadcast = unresolved_count <= MAX_BROADCAST_RANKS
    candidates_df = (
        values_df.join(F.broadcast(ranges_df), "grp")
        if can_broadcast
        else lookup_join(values_df, ranges_df, "grp")
    )
    in_range_df = candidates_df.selectExpr("grp", "value", "inline(ranges)").filter(
        "value BETWEEN low AND high"
    )
    bins_df = _histogram(
        in_range_df,
        ["grp", "low"],
        f"floor((value - low) / (high - low) * {BINS_PER_RANGE})",
    )
    refined_df = (
        bins_df.join(
            F.broadcast(unresolved_df) if can_broadcast else unresolved_df,
            ["grp", "low"],
        )
        .filter("offset >= before AND offset < before + inside")
        .selectExpr(
            "grp",
            "size",
            "rank",
            "offset - before AS offset",
            "bin_low AS low",
            "bin_high AS high",
        )
    )
    return checkpoint(refined_df.unionByName(ranks_df.filter("low = high")))
