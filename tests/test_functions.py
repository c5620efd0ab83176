"""Tests for the scalar expressions. All malformed text is synthetic test data."""

from __future__ import annotations

import csv
import math
from fractions import Fraction
from itertools import product

import pytest

from wardlight.functions.draws import DeterministicRandom
from wardlight.functions.numbers import band, to_cents, rounded_ratio, tile
from wardlight.functions.quoting import quote_identifier, literal
from wardlight.functions.states import STATE_CODES, state_code, state_name
from wardlight.functions.text import (
    collapsed,
    to_csv_line,
    is_blank,
    is_miscased,
    snake_case_names,
    stripped,
    title_cased,
)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (stripped, {" a \t b\n": "a \t b", "\xa0 x　": "x", " \n": "", None: ""}),
        (collapsed, {" a \t\xa0 b\r\n": "a b", "a b": "a b", "　": "", None: ""}),
        (is_blank, {" \t\xa0": True, "": True, None: True, " x ": False}),
        (
            title_cased,
            {
                "o'neil X-RAY 3d": "O'Neil X-Ray 3D",
                "CLÍNICA única": "Clínica Única",
                "": "",
            },
        ),
        (
            is_miscased,
            {
                "O'Neil 3D": False,
                "MRI": True,
                "Walk-in": True,
                "診療所": True,
                "": False,
                None: False,
            },
        ),
        (
            state_code,
            {
                "ohio": "OH",
                "oh": "OH",
                "zz": "ZZ",
                "Ontario": "ONTARIO",
                "new  york": "NEW  YORK",
                "": "",
            },
        ),
        (state_name, {"NY": "New York", "ny": "ny", "": ""}),
    ],
)
def test_text_functions(frame, function, cases):
    df = frame([(text,) for text in cases], "text string")
    assert dict(df.selectExpr("text", function("text")).collect()) == cases


def test_there_are_fifty_states_with_distinct_codes():
    assert len(STATE_CODES) == len(set(STATE_CODES.values())) == 50


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(frame, digits):
    pairs = [
        *product(range(-45, 46), [1, 2, 8, 40, 200]),
        (2300, 80),
        (2**62 + 1, 2**40),
    ]
    ratios_df = frame(pairs, "top bigint, bottom bigint").selectExpr(
        "*", rounded_ratio("top", "bottom", digits)
    )
    for numerator, denominator, result in ratios_df.collect():
        scaled_magnitude = math.floor(
            abs(Fraction(numerator, denominator)) * 10**digits + Fraction(1, 2)
        )
        assert repr(result) == repr(
            (-scaled_magnitude if numerator < 0 else scaled_magnitude) / 10**digits
        )


def test_rounded_ratio_is_null_for_zero_denominator_or_null_numerator(spark):
    assert spark.sql(
        f"SELECT {rounded_ratio('1', '0', 1)}, {rounded_ratio('NULL', '3', 1)}"
    ).first() == (None, None)


def test_to_cents_is_exact(frame):
    amounts_df = frame([(0.29,), (-1.15,), (1319816.58,), (None,)], "dollars double")
    assert [row[0] for row in amounts_df.selectExpr(to_cents("dollars")).collect()] == [
        29,
        -115,
        131981658,
        None,
    ]


def test_band_upper_bounds_are_exclusive_and_null_maps_to_last_band(frame):
    ages_df = frame([(39,), (40,), (64,), (65,), (None,)], "age int")
    labels = ages_df.selectExpr(
        band("age", [40, 65], ["<40", "40-64", "65+"])
    ).collect()
    assert [label for (label,) in labels] == ["<40", "40-64", "40-64", "65+", "65+"]


def test_tile_matches_ntile(frame):
    positions = [
        (total, position) for total in range(1, 14) for position in range(total)
    ]
    df = frame(positions, "total bigint, position bigint")
    comparison_df = df.selectExpr(
        tile("position", "total", 4),
        "ntile(4) OVER (PARTITION BY total ORDER BY position)",
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())


def test_to_csv_line_round_trips_through_csv_reader(frame):
    records = list(
        product(
            [
                " padded ",
                'say "hi"',
                "a,b",
                "back\\",
                '\\"',
                '"',
                "two\nlines",
                "#",
                "",
            ],
            repeat=2,
        )
    )
    lines = (
        frame(records, "a string, b string")
        .selectExpr(to_csv_line(["a", "b"]))
        .collect()
    )
    assert [tuple(next(csv.reader([line]))) for (line,) in lines] == records


def test_sql_quoting_preserves_special_characters(spark):
    text = "it's \\ '; DROP TABLE x -- ${env:HOME} \\u0041 100%_"
    row = spark.sql(
        f"SELECT {literal(text)} AS {quote_identifier('odd `name`')}"
    ).first()
    assert row.asDict() == {"odd `name`": text}


def test_snake_case_names():
    names = snake_case_names(
        ["Facility ID", "Type", " Zip-Code "], {"Type": "facility_type"}
    )
    assert list(names.values()) == ["facility_id", "facility_type", "zip_code"]


def test_random_draws_are_uniform_and_independent(spark):
    rng = DeterministicRandom(1, "id")
    samples_df = spark.range(60_000).selectExpr(
        f"{rng.below('a', 3)} AS a", f"{rng.below('b', 2)} AS b"
    )
    counts = [count for *_, count in samples_df.groupBy("a", "b").count().collect()]
    assert counts == pytest.approx([10_000] * 6, rel=0.04)
