"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.session import shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_COUNTED_ROWS = 10
# A key is hot if it accounts for at least 1 / SHARES_PER_TASK of an average task's rows.
SHARES_PER_TASK = 16
# A persistent view may be run with more tasks than the session that created it has.
MIN_TASKS = 16

ROW_INDEX = "_row_index"


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size without running a job: the larger of Spark's estimate and the total size of the inputs.

    Spark scales a file's size by the fraction of columns selected, which can badly underestimate an ID column.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    plan_size, *input_sizes = (
        int(str(node.stats().sizeInBytes()))
        for node in (plan, *map(leaves.apply, range(leaves.size())))
    )
    return max(plan_size, sum(input_sizes))


def is_small(df: DataFrame, multiplier: float = 1) -> bool:
    """Whether ``rows`` are within ``times`` the setting ``spark.sql.autoBroadcastJoinThreshold``.

    That is the library's measure of what any one task can hold in memory.
    """
    return estimate_size_bytes(df) <= multiplier * broadcast_threshold(df.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """The setting ``spark.sql.autoBroadcastJoinThreshold`` in bytes. It is negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@dataclass(frozen=True)
class Salt:
    """An extra join key that splits each hot key into slices (salt buckets), and is 0 for all other keys.

    ``slices`` maps the hash of each hot value of ``columns`` to its slice count. A salt with no hot keys is falsy.
    Key frequencies only affect the plan: a join returns the same rows whichever keys are salted.
    """

    columns: tuple[str, ...]
    slices: Mapping[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, *keys: Sequence[str], weight: str | None = None
    ) -> list[Salt]:
        """Detect hot values and return a salt for each of ``keys``, in one pass over a sample of ``df``.

        For pre-aggregated input, ``weight`` names the count column and all rows are read without sampling.
        """
        hash_exprs = ", ".join(f"xxhash64({', '.join(columns)})" for columns in keys)
        sample_df = df if weight else df.sample(SAMPLE_FRACTION, seed=0)
        # Every row shares the constant key, so it sorts first and provides the total count.
        hashed_df = sample_df.selectExpr(
            f"{weight or 1} AS weight",
            f"posexplode(array({hash_exprs}, 0L)) AS (key, hash)",
        )
        counts_df = (
            hashed_df.groupBy("key", "hash")
            .agg(F.expr("sum(weight) AS rows"))
            .filter(f"rows >= {MIN_COUNTED_ROWS}")
        )
        # A key can have at most this many hot values, so taking this many per key misses none.
        total_shares = SHARES_PER_TASK * max(
            shuffle_partitions(df.sparkSession), MIN_TASKS
        )
        top_counts = counts_df.orderBy(F.desc("rows")).take(
            len(keys) * total_shares + 1
        )

        slices = defaultdict(dict)
        for key_index, key_hash, count in top_counts:
            if (skew_ratio := count * total_shares / top_counts[0].rows) >= 1:
                slices[key_index][key_hash] = 4 ** (
                    1 + math.ceil(math.log(skew_ratio, 4))
                )
        return [
            cls(tuple(columns), slices[index]) for index, columns in enumerate(keys)
        ]

    def __bool__(self) -> bool:
        return bool(self.slices)

    def one_slice(self, spread_by: str) -> str:
        """Build the SQL that assigns each row to one slice, for the side with many rows per key."""
        return f"pmod(hash({spread_by}), {self._slice_count()})"

    def every_slice(self) -> str:
        """Build the SQL that replicates each row to every slice, for the side with one row per key."""
        return f"explode(sequence(0, {self._slice_count()} - 1))"

    def _slice_count(self) -> str:
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.slices.items():
            hashes_by_count[count].append(f"{key_hash}L")
        key_hash = f"xxhash64({', '.join(self.columns)})"
        cases = " ".join(
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in hashes_by_count.items()
        )
        return f"CASE {cases} ELSE 1 END"


def has_row_index(df: DataFrame) -> bool:
    """Return whether ``df`` reads directly from files that expose ``_metadata.row_index``, as Parquet does."""
    try:
        metadata = df.select(df.metadataColumn("_metadata")).schema[0]
    except AnalysisException:
        return False
    return "row_index" in metadata.dataType.names


def with_row_index(df: DataFrame) -> DataFrame:
    """Add each row's index within its file, if available, for :func:`lookup_join` to salt hot keys with.

    The index is an ideal salt: it differs even between exact duplicates, costs nothing to read, and is
    deterministic, so it does not block predicate pushdown through the join.
    """
    return (
        df.selectExpr("*", f"_metadata.row_index AS {ROW_INDEX}")
        if has_row_index(df)
        else df
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    spread_by: str | None = None,
    salt_from: Callable[[], Salt] | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has at most one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result always matches a plain
    join; only the join strategy depends on the input sizes:

    * if ``lookup_df`` is small, it is broadcast;
    * if ``df`` is small, its keys are broadcast to filter ``lookup_df``, so only matching rows are shuffled;
    * otherwise both sides are shuffled, and hot keys are salted to distribute their rows across tasks.

    ``keys_from`` is a cheaper DataFrame that contains every key of ``df``, such as its source table.
    ``spread_by`` is an expression that varies among the rows of one key: by default the column added by
    :func:`with_row_index`, or else the partition ID, both of which are stable across task retries.
    ``salt_from`` supplies the salt, if one is needed, to avoid resampling when the hot keys are already known.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    keys_df = (df if keys_from is None else keys_from).selectExpr(*join_keys)
    if is_small(keys_df):
        return df.join(
            lookup_df.join(F.broadcast(keys_df.distinct()), join_keys, "left_semi"),
            join_keys,
            how,
        )

    use_hash_join = is_small(lookup_df, shuffle_partitions(df.sparkSession))
    if salt := salt_from() if salt_from else Salt.find(keys_df, join_keys)[0]:
        spread_by = spread_by or (
            ROW_INDEX if ROW_INDEX in df.columns else "spark_partition_id()"
        )
        df = df.selectExpr("*", f"{salt.one_slice(spread_by)} AS _slice")
        lookup_df = lookup_df.selectExpr("*", f"{salt.every_slice()} AS _slice")
        join_keys.append("_slice")
    # If each lookup partition fits in memory, a shuffle hash join avoids sorting either side.
    return df.join(
        lookup_df.hint("shuffle_hash") if use_hash_join else lookup_df, join_keys, how
    ).drop("_slice")


def lookup_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, but null keys match each other, as they do in a ``GROUP BY``."""
    key_expr = f"struct({', '.join(on)}) AS _key"
    return lookup_join(
        df.selectExpr("*", key_expr),
        lookup_df.selectExpr("*", key_expr).drop(*on),
        "_key",
        how,
    ).drop("_key")
