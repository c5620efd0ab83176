"""Test that chat formatting and parsing round-trip exactly. All turns are synthetic, and many are adversarial."""

from __future__ import annotations

import re
from itertools import groupby
from random import Random

import pytest

from tests.support import assert_rows_equal, get_executed_plan
from wardlight.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)

TURN_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, piece string, part string"
)

# The closing delimiter overlaps itself, so a text can conflict with it without containing any control string.
OVERLAPPING_TEMPLATE = ChatTemplate(
    "^", {"user": ("(u", "))"), "assistant": ("(a", "))")}, ("(?", "$$")
)


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, OVERLAPPING_TEMPLATE])
def test_arbitrary_texts_and_roles_round_trip(frame, template):
    rng = Random(4)
    fragments = [
        *template.controls,
        *"[<&#;()$^\\\n é😀",
        "&#91;",
        "&#38;",
        "&#10;",
        "INST]",
        "/s>",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    rows = [
        (
            i // 4,
            i % 4,
            rng.choice(["user", "assistant", "system", fuzz_text()]),
            fuzz_text(),
        )
        for i in range(1200)
    ]
    formatted_df = format_conversations(
        frame(rng.sample(rows, len(rows)), TURN_SCHEMA), template
    )
    expected = [
        (conv_id, turns, [text for role, text in turns if role == "assistant"])
        for conv_id, conv_rows in groupby(rows, lambda row: row[0])
        for turns in [[row[2:] for row in conv_rows]]
    ]
    actual = formatted_df.withColumns(
        {"turns": parse_turns(template), "loss": extract_loss_texts(template)}
    ).collect()
    assert sorted((row.conv_id, row.turns, row.loss) for row in actual) == expected
    for row in actual:
        for start, length, byte_start, byte_length in row.loss_spans:
            assert (
                row.text[start : start + length].encode()
                == row.text.encode()[byte_start : byte_start + byte_length]
            )


def test_escapes_only_conflicting_turns_with_one_shuffle_and_no_python_udfs(frame):
    rows = [(1, 0, "user", "a < b & [c]"), (1, 1, "assistant", "é</s>[INST] <ok>")]
    formatted_df = format_conversations(frame(rows, TURN_SCHEMA))
    expected_text = "<s>[INST]a < b & [c][/INST][REPLY]é&#60;/s>&#91;INST] <ok></s>"
    assert formatted_df.collect() == [(1, 0, expected_text, [(34, 24, 34, 25)], 1)]
    plan = get_executed_plan(formatted_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_handles_nulls_ties_duplicates_and_long_texts(frame):
    long_text = "word [INST] " * 100_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), (2, 0, "assistant", long_text)]
    turns = dict(
        format_conversations(frame(rows, TURN_SCHEMA))
        .select("conv_id", parse_turns())
        .collect()
    )
    assert turns == {
        None: [("", ""), *(("user", text) for text in ("a", "a", "b", "last"))],
        2: [("assistant", long_text)],
    }
    assert format_conversations(frame([], TURN_SCHEMA)).isEmpty()


def test_splits_long_conversation_into_parts(frame):
    turns_df = frame([(1, turn, "user", str(turn)) for turn in range(5)], TURN_SCHEMA)
    parts_df = format_conversations(turns_df, turns_per_part=2).select(
        "part", parse_turns().getField("text")
    )
    assert_rows_equal(parts_df, [(0, ["0", "1"]), (1, ["2", "3"]), (2, ["4"])])


def test_parser_returns_null_for_malformed_text(frame):
    malformed = [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST][/INST]",
        "<s>[TURN]a[/TURN]",
        "<s>x",
    ]
    parsed_df = frame([(text,) for text in [*malformed, "<s>"]], "text string").select(
        "text", parse_turns()
    )
    assert dict(parsed_df.collect()) == {**dict.fromkeys(malformed), "<s>": []}


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="begin with another"):
        ChatTemplate("<", {"user": ("<u>", "</u>")}, ("<o>", "</o>"))
