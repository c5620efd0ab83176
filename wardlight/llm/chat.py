"""Rendering conversations as training text that provably parses back, in built-in expressions only.

The grammar is ``start (open body close)*``, where no body holds a control string. Every turn is rendered, parsed
again and compared with its source. A turn that does not come back identical is escaped more strongly and tried
again, so ordinary text is never touched. Escapes are numeric character references, such as ``&#91;INST]``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.quoting import literal, literals
from wardlight.llm.corpus import sanitize_text

ESCAPE_CHARACTERS = frozenset("&#;0123456789\n")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a format: one that starts a conversation, and a pair around the turns of each role.

    Turns of any other role stand between the pair ``other``, with the role's name on their first line.
    The methods take and return SQL expressions.
    """

    start: str
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str]

    def __post_init__(self):
        opens = [pair[0] for pair in (*self.roles.values(), self.other)]
        if not self.roles or len(set(opens)) < len(opens):
            raise ValueError("Each role needs an opening string of its own.")
        if any(
            one.startswith(another) for one, another in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may be empty or begin with another.")
        if ESCAPE_CHARACTERS & set(self._leads):
            raise ValueError(
                "No control string may begin with a line break or a character that escapes use."
            )

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.start,
                *self.other,
                *(control for pair in self.roles.values() for control in pair),
            }
        )

    @property
    def _leads(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    @property
    def _any_control(self) -> str:
        """A pattern that starts with one character class, so that ordinary text is passed over quickly."""
        rests = (
            f"(?<={re.escape(control[0])}){re.escape(control[1:])}"
            for control in self.controls
        )
        return f"[{re.escape(''.join(self._leads))}](?:{'|'.join(rests)})"

    def escape_controls(self, text: str) -> str:
        """Escape the first character of each control string, and of whatever already looks like an escape."""
        text = f"replace({text}, '&#', '&#38;#')"
        for lead in self._leads:
            text = f"regexp_replace({text}, {literal(f'(?={self._any_control}){re.escape(lead)}')}, '&#{ord(lead)};')"
        return text

    def escape_fully(self, text: str) -> str:
        """Escape every character that could start a control string, an escape or a line. This always parses back."""
        for character in ("&", *self._leads, "\n"):
            text = f"replace({text}, {literal(character)}, '&#{ord(character)};')"
        return text

    def unescape(self, text: str) -> str:
        for character in ("\n", *self._leads, "&"):
            text = f"replace({text}, '&#{ord(character)};', {literal(character)})"
        return text

    def render(self, role: str, text: str, escape: Callable[[str], str]) -> str:
        """One turn as a struct of ``head``, ``body`` and ``tail``, the body being the escaped text."""
        head, tail = (
            {name: pair[side] for name, pair in self.roles.items()} for side in (0, 1)
        )
        named_head = f"{literal(self.other[0])} || {escape(role)} || '\\n'"
        return (
            f"struct({_case_sql(role, head, named_head)} AS head, {escape(text)} AS body,"
            f" {_case_sql(role, tail, literal(self.other[1]))} AS tail)"
        )

    def parse(self, text: str) -> str:
        """The array of ``role, text`` structs that ``text`` stands for, or null if it breaks the grammar.

        The text is lexed once from the left into control strings and the gaps around them. Turn ``k`` is then
        control ``2k + 1``, gap ``2k + 2`` and control ``2k + 2``, and all other gaps must be empty.
        """
        pattern = literal(self._any_control)
        lexed = f"struct(regexp_extract_all({text}, {pattern}, 0) AS controls, split({text}, {pattern}) AS gaps)"
        opener = "lexed.controls[at - 1]"
        closer = "lexed.controls[at]"
        body = "lexed.gaps[at]"
        ends = "array_remove(sequence(0, size(lexed.controls) - 1, 2), 0)"
        is_named = f"{opener} = {literal(self.other[0])}"
        well_formed_turn = (
            f"{closer} <=> {_case_sql(opener, dict([*self.roles.values(), self.other]), 'NULL')}"
            f" AND lexed.gaps[at + 1] = '' AND (NOT {is_named} OR contains({body}, '\\n'))"
        )
        well_formed = (
            f"IF(size(lexed.controls) % 2 = 1, lexed.controls[0] = {literal(self.start)}"
            f" AND lexed.gaps[0] || lexed.gaps[1] = '' AND forall({ends}, at -> {well_formed_turn}), false)"
        )
        own_name = self.unescape(f"substring_index({body}, '\\n', 1)")
        role = _case_sql(
            opener, {pair[0]: name for name, pair in self.roles.items()}, own_name
        )
        content = self.unescape(
            f"IF({is_named}, substr({body}, instr({body}, '\\n') + 1), {body})"
        )
        turns = f"transform({ends}, at -> struct({role} AS role, {content} AS text))"
        return (
            f"transform(array({lexed}), lexed -> IF({well_formed}, {turns}, NULL))[0]"
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    start="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[TURN]", "[/TURN]"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as rows of ``conv_id, part, text, loss_spans, escaped_turns``.

    ``loss_spans`` are the bodies of the turns of ``loss_roles``: ``start`` (from 0) and ``length`` in code points,
    and ``byte_start`` and ``byte_length`` in UTF-8. The finished text is parsed once more, and the job fails
    rather than return one that differs from its source.

    Turns are escaped where they are read, and shuffled once. A conversation is one row, with ``part`` 0. If one may
    be too long for a row, ``turns_per_part`` splits it by turn number into parts, which go to different tasks.

    A null text or role is empty, a null turn comes last, and the null ``conv_id`` is a conversation like any other.
    Rows with the same turn are all kept, in the order of role and text. No rows give no rows.
    """
    source = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    attempts = " ".join(
        f"WHEN {_round_trip_check_sql(template, rendered)} THEN {rendered}"
        for escape in (str, template.escape_controls, template.escape_fully)
        for rendered in [template.render("role", "text", escape)]
    )
    rendered = source.selectExpr(
        "conv_id",
        f"{'0L' if turns_per_part is None else f'floor(turn / {turns_per_part})'} AS part",
        "turn",
        "role",
        "xxhash64(role, text) AS source_hash",
        f"CASE {attempts} ELSE raise_error('A turn cannot be escaped in this template.') END AS piece",
    )

    whole = "piece.head || piece.body || piece.tail"
    in_order = "PARTITION BY conv_id, part ORDER BY turn NULLS LAST, role, piece.body"
    so_far = f"OVER ({in_order} ROWS UNBOUNDED PRECEDING)"
    span = ", ".join(
        f"sum({size}({whole})) {so_far} + {size}({literal(template.start)}) - {size}(piece.body || piece.tail)"
        f" AS {unit}start, bigint({size}(piece.body)) AS {unit}length"
        for size, unit in (("length", ""), ("octet_length", "byte_"))
    )
    placed = rendered.selectExpr(
        "*",
        f"struct({span}) AS span",
        f"{whole} AS whole",
        f"role IN ({literals([*loss_roles, None])}) AS has_loss",
    )
    gathered = placed.groupBy("conv_id", "part").agg(
        F.expr(
            "array_sort(collect_list(struct(span, has_loss, source_hash, whole))) AS turns"
        ),
        F.expr("count_if(xxhash64(role, piece.body) != source_hash) AS escaped_turns"),
    )
    joined = gathered.selectExpr(
        "*", f"{literal(template.start)} || array_join(turns.whole, '') AS text"
    )
    recovered = (
        f"transform({template.parse('text')}, turn -> xxhash64(turn.role, turn.text))"
    )
    return joined.selectExpr(
        "conv_id",
        "part",
        f"IF({recovered} <=> turns.source_hash, text, raise_error('A conversation does not parse back.')) AS text",
        "filter(turns, turn -> turn.has_loss).span AS loss_spans",
        "escaped_turns",
    )


def parse_turns(template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The ``role, text`` structs that the column ``text`` stands for, or null if it is not in the format."""
    return F.expr(template.parse("text"))


def extract_loss_texts(template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """What stands under each of the ``loss_spans`` of the column ``text``, unescaped."""
    under_span = template.unescape(
        "string(substr(bytes, int(span.byte_start) + 1, int(span.byte_length)))"
    )
    return F.expr(
        f"transform(array(binary(text)), bytes -> transform(loss_spans, span -> {under_span}))[0]"
    )


def _round_trip_check_sql(template: ChatTemplate, rendered: str) -> str:
    alone = f"transform(array({rendered}), turn -> {literal(template.start)} || turn.head || turn.body || turn.tail)"
    return f"exists({alone}, alone -> {template.parse('alone')} <=> array(struct(role, text)))"


def _case_sql(value: str, outcomes: Mapping[str, str], otherwise: str) -> str:
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(outcome)}"
        for key, outcome in outcomes.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"
