"""Per-group row selection, aggregation and null filling.

A plain window would shuffle a whole group to one task. These operators reduce each group on the map side
first and, where needed, join the result back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import is_small, lookup_join, lookup_join_null_safe
from wardlight.operators.ordering import SINGLE_WINDOW_FRACTION, with_position
from wardlight.session import materialize


def latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_by`` value."""
    value_cols = ", ".join(column for column in df.columns if column != key)
    latest_df = df.groupBy(key).agg(
        F.expr(f"max_by(struct({value_cols}), {order_by}) AS _row")
    )
    return latest_df.selectExpr(
        *(column if column == key else f"_row.{column}" for column in df.columns)
    )


def top_per_group(df: DataFrame, group_cols: Sequence[str], score: str) -> DataFrame:
    """Return the rows with the highest ``score`` in each group, including ties. Null scores are excluded.

    Spark also applies the rank filter before the shuffle, so only each task's top-ranked rows are shuffled.
    """
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {score} DESC) AS _place"
    return (
        df.filter(f"{score} IS NOT NULL")
        .selectExpr("*", rank_expr)
        .filter("_place = 1")
        .drop("_place")
    )


def with_group_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_expr: str,
    output_col: str,
    *,
    bounded_by: DataFrame,
) -> DataFrame:
    """Add a group-level aggregate to each row. Null keys form their own group.

    ``bounded_by`` is a table with at least as many rows as ``df``; a window is used only if it is small.
    """
    if is_small(bounded_by, SINGLE_WINDOW_FRACTION):
        return df.selectExpr(
            "*",
            f"{agg_expr} OVER (PARTITION BY {', '.join(group_cols)}) AS {output_col}",
        )
    materialized_df = materialize(df)
    return lookup_join_null_safe(
        materialized_df,
        materialized_df.groupBy(*group_cols).agg(F.expr(f"{agg_expr} AS {output_col}")),
        group_cols,
    )


def fill_nulls_from_group(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    source_df: DataFrame,
    agg_expr: str,
) -> DataFrame:
    """Fill nulls in ``column`` from the same group in ``source_df``, which must include the rows of ``df``.

    ``agg_expr`` is an aggregate over the source rows where ``column`` is not null, such as ``max(region)``.
    If a group has no such rows, its nulls remain.
    """
    fill_values_df = (
        source_df.filter(f"{column} IS NOT NULL")
        .groupBy(*group_cols)
        .agg(F.expr(f"{agg_expr} AS _offer"))
    )
    joined_df = lookup_join(df, fill_values_df, group_cols, "left", keys_from=source_df)
    return joined_df.withColumn(column, F.coalesce(column, "_offer")).selectExpr(
        *df.columns
    )


def ensure_flag_per_group(
    df: DataFrame, group_col: str, flag_col: str, key: str, order_by: Sequence[str]
) -> DataFrame:
    """In each group with no flagged row, set ``flag_col`` on the first row by ``order_by``.

    ``key`` must be unique. The new column ``promoted`` marks the updated rows. Rows with a null group key
    belong to no group.
    """
    grouped = df.filter(f"{group_col} IS NOT NULL").groupBy(group_col)
    group_stats_df = grouped.agg(
        F.expr(f"min_by({key}, struct({', '.join(order_by)})) AS _first"),
        F.expr(f"count_if({flag_col}) AS _flagged"),
    )
    promotions_df = group_stats_df.filter("_flagged = 0").selectExpr(
        f"_first AS {key}", "true AS promoted"
    )
    flagged_df = lookup_join(df, promotions_df, key, "left").withColumn(
        flag_col, F.coalesce("promoted", flag_col)
    )
    return flagged_df.selectExpr(*df.columns, "promoted IS NOT NULL AS promoted")


@dataclass(frozen=True)
class GroupMemberIndex:
    """A positional index of group members, for looking up one member without joining to the whole group."""

    members: DataFrame
    group: str
    member: str

    @classmethod
    def of(cls, df: DataFrame, group_col: str, member_col: str) -> GroupMemberIndex:
        """Index the values of ``member_col``, which must be distinct. Rows with a null group key are excluded."""
        members_df = df.filter(f"{group_col} IS NOT NULL").select(group_col, member_col)
        return cls(
            with_position(members_df, [group_col, member_col]), group_col, member_col
        )

    def spans(self, group_col: str) -> DataFrame:
        """Return each group's key as ``group_col``, its first position ``group_start`` and its ``group_size``."""
        return self.members.groupBy(F.expr(f"{self.group} AS {group_col}")).agg(
            F.expr("min(position) AS group_start"), F.expr("count(*) AS group_size")
        )

    def with_size(self, df: DataFrame, group_col: str) -> DataFrame:
        """Add ``group_start`` and ``group_size`` for the group in ``group_col``, or nulls if it has no members."""
        return lookup_join(df, self.spans(group_col), group_col, "left")

    def pick(self, df: DataFrame, offset: str, output_col: str) -> DataFrame:
        """Add the group member at the 0-based ``offset`` as ``output_col``. Call :meth:`with_size` first."""
        members_df = self.members.selectExpr(
            "position AS _picked", f"{self.member} AS {output_col}"
        )
        keyed_df = df.selectExpr("*", f"group_start + {offset} AS _picked")
        return lookup_join(keyed_df, members_df, "_picked", "left").drop("_picked")
