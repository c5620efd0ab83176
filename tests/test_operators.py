"""Tests for the generic operators against brute-force results, on both the small-data and large-data code paths."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_executed_plan,
    settings,
)
from wardlight.operators import percentiles
from wardlight.operators.components import find_connected_components
from wardlight.operators.filters import FilterSelection, cross_filter
from wardlight.operators.groups import (
    GroupMemberIndex,
    ensure_flag_per_group,
    fill_nulls_from_group,
    latest_per_key,
    top_per_group,
)
from wardlight.operators.joins import Salt, lookup_join
from wardlight.operators.merge import apply_changes, select_latest_changes
from wardlight.operators.ordering import with_position, with_rank_stats
from wardlight.operators.percentiles import exact_percentiles
from wardlight.operators.reconcile import reconcile


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame and its lookup table. A third of the rows are identical, and some keys are null or unmatched."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 1100 END AS key"
    df = spark.range(60_000, numPartitions=40).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS payload"
    )
    return df, spark.range(1000).selectExpr("id AS key", "id * 2 AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, either_route, how):
    df, lookup_df = skewed
    assert_rows_equal(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **shuffle_conf}):
        partition_sizes = (
            lookup_join(*skewed, "key", "left")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 60_000 / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_small_input_prefilters_large_lookup_table_before_shuffle(spark, frame, how):
    df = frame([(1,), (1,), (-5,), (None,)], "id bigint")
    lookup_df = spark.range(3_000_000)
    joined_df = lookup_join(df, lookup_df, "id", how)
    assert "LeftSemi, BuildRight" in get_executed_plan(joined_df)
    assert joined_df.count() == {"inner": 2, "left": 4, "left_anti": 2}[how]


def test_lookup_join_salts_all_hot_keys(spark):
    df = spark.range(450_000, numPartitions=4).selectExpr("id % 150 AS key", "id")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **shuffle_conf}):
        key_salt, id_salt = Salt.find(df, ["key"], ["id"])
        joined_df = lookup_join(df, spark.range(150).toDF("key"), "key", spread_by="id")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (len(key_salt.slices), bool(id_salt)) == (150, False)
    assert len(partition_sizes) == 64 and max(partition_sizes) < 1.3 * 450_000 / 64


def test_with_rank_stats_matches_brute_force(frame, either_route):
    rng = Random(1)
    rows = [
        (name, rng.choice([None, 0.0, 0.0, 0.0, 0.5, rng.random()]))
        for name in range(300)
    ]
    scores = [-1 if score is None else score for _, score in rows]
    sorted_names = sorted(range(300), key=lambda name: (scores[name], name))
    expected = [
        (
            *row,
            sorted_names.index(row[0]),
            sum(s < row_score for s in scores),
            sum(s > row_score for s in scores),
            300,
        )
        for row, row_score in zip(rows, scores)
    ]
    assert_rows_equal(
        with_rank_stats(frame(rows, "name int, score double"), "score", ["name"]),
        expected,
    )


def test_with_position_orders_by_expressions(frame, either_route):
    ids_df = frame(
        [(f"X{number}",) for number in Random(2).sample(range(200), 200)], "id string"
    )
    assert_rows_equal(
        with_position(ids_df, ["length(id)", "id"]),
        [(f"X{number}", number) for number in range(200)],
    )
    assert with_position(ids_df.filter("id = ''"), ["id"]).isEmpty()


def test_latest_per_key_returns_entire_row(frame):
    df = frame(
        [("old", "a", 1), (None, "a", 3), ("mid", "a", 2), ("only", "b", 1)],
        "name string, id string, n int",
    )
    assert_rows_equal(latest_per_key(df, "id", "n"), [(None, "a", 3), ("only", "b", 1)])


def test_top_per_group_keeps_ties_and_limits_rows_before_shuffle(frame):
    df = frame(
        [("a", 2), ("a", 2), ("a", 1), (None, 5), (None, 4), ("c", None)],
        "team string, score int",
    )
    top_df = top_per_group(df, ["team"], "score")
    assert_rows_equal(top_df, [("a", 2), ("a", 2), (None, 5)])
    assert ", Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize(
    ("pick", "filled"), [("min_by(region, n)", "East"), ("max(region)", "West")]
)
def test_fill_nulls_from_group(frame, either_route, pick, filled):
    records = [(1, "a", None), (2, "a", "East"), (3, "a", "West"), (4, "b", None)]
    df = frame(records, "n int, city string, region string")
    result_df = fill_nulls_from_group(df, "region", ["city"], df, pick)
    assert_rows_equal(
        result_df.drop("city"), [(1, filled), (2, "East"), (3, "West"), (4, None)]
    )


def test_ensure_flag_per_group_is_idempotent(frame, either_route):
    rows = [
        (10, "a", None),
        (9, "a", False),
        (1, "b", False),
        (2, "b", True),
        (3, None, False),
    ]
    flagged_df = ensure_flag_per_group(
        frame(rows, "id int, site string, lead boolean"), "site", "lead", "id", ["id"]
    )
    assert_rows_equal(
        flagged_df.filter("promoted OR lead IS NULL"),
        [(9, "a", True, True), (10, "a", None, False)],
    )
    assert (
        ensure_flag_per_group(flagged_df.drop("promoted"), "site", "lead", "id", ["id"])
        .filter("promoted")
        .isEmpty()
    )


def test_group_member_index_picks_by_offset(frame, either_route):
    staff_df = frame(
        [("a", "y"), ("b", "z"), ("a", "x"), (None, "w")], "site string, name string"
    )
    member_index = GroupMemberIndex.of(staff_df, "site", "name")
    offsets_df = frame(
        [("a", 0), ("a", 1), ("b", 0), ("c", 0), (None, 0)], "home string, seat int"
    )
    result_df = member_index.pick(
        member_index.with_size(offsets_df, "home"), "seat", "who"
    ).select("home", "group_size", "who")
    assert_rows_equal(
        result_df,
        [
            ("a", 2, "x"),
            ("a", 2, "y"),
            ("b", 1, "z"),
            ("c", None, None),
            (None, None, None),
        ],
    )


def test_filter_selection_ors_within_and_ands_across_fields(frame):
    start_date = date(2024, 1, 1)
    end_date = date(2024, 1, 31)
    out_of_range_date = date(2024, 2, 1)
    df = frame(
        [
            (1, "a", "x", start_date),
            (2, "b", "x", end_date),
            (3, "b", "y", start_date),
            (4, None, "x", out_of_range_date),
            (5, "a", "x", None),
        ],
        "id int, region string, payer string, admit_date date",
    )

    def get_matching_ids(selection: FilterSelection) -> list[int]:
        return sorted(row.id for row in selection.apply(df).collect())

    assert get_matching_ids(
        FilterSelection({"region": [], "not_in_this_dataset": ["v"]})
    ) == [1, 2, 3, 4, 5]
    assert get_matching_ids(
        FilterSelection({"region": ["a", "b"], "payer": ["x"]})
    ) == [1, 2, 5]
    assert get_matching_ids(FilterSelection({"region": [None]})) == [4]
    assert get_matching_ids(FilterSelection(start="2024-01-01", end=end_date)) == [
        1,
        2,
        3,
    ]
    with pytest.raises(TypeError):
        get_matching_ids(FilterSelection({"region": "a"}))


def test_cross_filter_is_null_safe_and_does_not_duplicate_rows(frame, either_route):
    df = frame([(1, "a"), (2, None), (3, "b")], "id int, region string")
    assert_rows_equal(
        cross_filter(df, frame([("a",), ("a",), (None,)], "region string")),
        [(1, "a"), (2, None)],
    )


def test_reconcile_counts_duplicates(frame):
    actual_df = frame(
        [(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "")], "id int, name string"
    )
    result = reconcile(
        actual_df, frame([(1, "a"), (2, None), (3, None)], "id int, name string")
    )
    assert_rows_equal(
        result.findings,
        [("extra", 1, "a", 2), ("extra", 3, "", 1), ("missing", 3, None, 1)],
    )
    assert str(result) == "FAIL: 5 rows against 3 expected, 3 extra, 1 missing"
    assert reconcile(actual_df, actual_df).passed


def test_merge_ignores_stale_changes(frame, either_route):
    target_rows = [
        ("a", None, "kept"),
        ("a", None, "kept"),
        ("b", None, "kept"),
        ("b", None, "kept"),
        ("c", 9, "inserted"),
    ]
    target_df = frame(target_rows, "id string, version int, merge_action string")
    changes_df = frame(
        [("a", 2), ("a", 1), ("c", 8), ("d", 3), ("d", 3)], "id string, version int"
    )
    merged_df = apply_changes(
        target_df, select_latest_changes(target_df, changes_df, "id", "version"), "id"
    )
    assert select_latest_changes(merged_df, changes_df, "id", "version").isEmpty()
    assert_rows_equal(
        merged_df, [("a", 2, "updated"), *target_rows[2:], ("d", 3, "inserted")]
    )


@pytest.mark.parametrize("broadcast_ranks", [percentiles.MAX_BROADCAST_RANKS, 0])
def test_exact_percentiles_match_numpy(
    frame, either_route, monkeypatch, broadcast_ranks
):
    monkeypatch.setattr(percentiles, "MAX_BROADCAST_RANKS", broadcast_ranks)
    rng = np.random.default_rng(3)
    groups = {
        "money": np.round(rng.lognormal(9, 1, 3000), 2),
        "signed": rng.normal(0, 1e-3, 500),
        "crowded": 1e6 + np.concatenate([rng.random(500) * 1e-6, [900.0]]),
        "repeated": np.array([5.0] * 400 + [-1e300, 1e300]),
        None: np.array([42.5]),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("no values", None)]
    quantiles = {"least": 0, "third": 1 / 3, "median": 0.5, "p99": 0.99, "most": 1}
    result_df = exact_percentiles(
        frame(rows, "name string, amount double"), ["name"], "amount", quantiles
    )
    assert {name: stats for name, *stats in result_df.collect()} == {
        name: pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()))], rel=1e-14
        )
        for name, values in groups.items()
    }


def test_exact_percentiles_reject_infinite_values(frame):
    with pytest.raises(PySparkException, match="finite"):
        exact_percentiles(
            frame([(1, 2.0), (1, float("inf"))], "g int, x double"),
            ["g"],
            "x",
            {"median": 0.5},
        )


def test_connected_components_on_chain_star_and_random_graphs(frame, either_route):
    rng = Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (600, 600),
        (601, 602),
        (602, 601),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_rows_equal(find_connected_components(frame(edges, "a int, b int")), expected)
