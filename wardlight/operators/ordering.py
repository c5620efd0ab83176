"""Global row numbers and ranks, without shuffling a large table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import is_small, lookup_join_null_safe
from wardlight.session import checkpoint

# A global window sorts in a single task, so limit its input to this fraction of the broadcast threshold.
SINGLE_WINDOW_FRACTION = 0.1


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, a 0-based row number in ascending order of the ``order_by`` expressions."""
    if is_small(df, SINGLE_WINDOW_FRACTION):
        return df.selectExpr(
            "*", f"row_number() OVER (ORDER BY {', '.join(order_by)}) - 1L AS position"
        )
    return _number_by_range_partition(df, order_by)[0]


def with_rank_stats(
    df: DataFrame,
    score_col: str,
    tie_breakers: Sequence[str] = (),
    *,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Add global rank statistics by ``score_col``, with nulls ranked lowest.

    Adds ``rows_below`` and ``rows_above`` (counts of rows with a strictly lower and higher score), ``rows_total``,
    and ``position`` (0-based, by ascending score and then ``tie_breakers``). Ascending and descending ranks,
    percent ranks and quartiles can all be derived from these.

    ``bounded_by`` is a table with at least as many rows as ``df``, such as the dimension that an aggregate was
    grouped by. If it is small, a global window is used; otherwise the rows are range-partitioned and sorted.
    """
    order_by = [score_col, *tie_breakers]
    if is_small(df if bounded_by is None else bounded_by, SINGLE_WINDOW_FRACTION):
        return df.selectExpr(
            "*",
            f"row_number() OVER (ORDER BY {', '.join(order_by)}) - 1L AS position",
            f"rank() OVER (ORDER BY {score_col}) - 1L AS rows_below",
            f"rank() OVER (ORDER BY {score_col} DESC) - 1L AS rows_above",
            "count(*) OVER () AS rows_total",
        )
    numbered_df, total_rows = _number_by_range_partition(df, order_by)
    rank_stats_df = numbered_df.groupBy(score_col).agg(
        F.expr("min(position) AS rows_below"),
        F.expr(f"{total_rows - 1}L - max(position) AS rows_above"),
        F.expr(f"{total_rows}L AS rows_total"),
    )
    return lookup_join_null_safe(numbered_df, rank_stats_df, [score_col])


def _number_by_range_partition(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Number the rows of each sorted range partition, offset by the row count of the preceding partitions.

    The range bounds are sampled, so the checkpoint is needed to keep the counts consistent with the rows.
    Returns the numbered DataFrame and its row count.
    """
    sorted_df = df.orderBy(*map(F.expr, order_by))
    partitioned_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets, total_rows = {}, 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = total_rows - first_row_id
        total_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    numbered_df = partitioned_df.selectExpr(
        "*", f"_serial + array({offsets_sql})[_range] AS position"
    )
    return numbered_df.drop("_range", "_serial"), total_rows
