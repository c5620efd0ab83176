"""Detect license statements with an exact set-similarity join, using only built-in expressions.

Text blocks and templates are both represented as sets of tokens, where a token is a word bigram. A block matches a
template if it contains a given fraction of the template's tokens. Tokens are sorted by ascending corpus frequency,
and length, prefix and positional filters prune candidate pairs before verification. See Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import literal, literals
from wardlight.llm.corpus import select_id_and_text, repartition_if_small
from wardlight.llm.license_templates import PHRASES, TEMPLATES
from wardlight.session import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a blank line or at a line that ends a sentence, so line-wrapped sentences are not split.
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"

# Limits the size of everything that is broadcast or collected.
MAX_TEMPLATE_TOKENS = 100_000


@dataclass(frozen=True)
class LicenseScan:
    """Results of a license scan.

    ``matches`` has one row per matching block-template pair: ``doc_id, block, label, template, containment``.
    ``block`` is a zero-based index into ``split(text, BLOCK_END_PATTERN)``.

    ``documents`` has one row per input row: ``doc_id``, ``n_words``, ``phrases`` (each phrase's zero-based ``word``
    offset and its ``label``), ``labels`` (from phrases and matches, distinct and sorted) and ``score`` (1 if a
    phrase was found, otherwise the highest containment of any match, or 0 if there is none).
    """

    documents: DataFrame
    matches: DataFrame


@dataclass(frozen=True)
class _Template:
    label: str
    text: str
    tokens: frozenset[str]
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    threshold: float = 0.85,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LicenseScan:
    """Find every block containing at least ``threshold`` of a template's tokens, and every occurrence of a phrase.

    ``templates`` maps labels to template texts, and ``phrases`` maps phrases to labels. Only A to Z are lowercased, and
    words are runs of letters, digits and non-ASCII characters. Texts are read once, in full, and never shuffled.

    A null or empty text has no words, no labels and score 0. Rows with null or duplicate ids are scanned and returned
    individually. A block gets the labels of all templates that it matches, tied or not. Empty input returns no rows.
    """
    prepared_templates = _prepare_templates(templates, threshold)
    tokenized = materialize(
        _extract_phrases_and_tokens(
            repartition_if_small(select_id_and_text(docs, id_column, text_column)),
            prepared_templates,
            phrases,
        )
    )
    matches = _similarity_join(
        tokenized.selectExpr("row", "doc_id", "posexplode(blocks) AS (block, tokens)"),
        prepared_templates,
    )

    match_summary = matches.groupBy("row").agg(
        F.expr("collect_set(label) AS labels"), F.expr("max(containment) AS best")
    )
    documents = tokenized.join(match_summary, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "phrases",
        "array_sort(array_union(phrases.label, coalesce(labels, array()))) AS labels",
        "IF(size(phrases) > 0, 1D, coalesce(best, 0D)) AS score",
    )
    return LicenseScan(documents, matches.drop("row"))


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _prepare_templates(
    templates: Mapping[str, Sequence[str]], threshold: float
) -> list[_Template]:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    prepared = []
    for label, texts in templates.items():
        for text in texts:
            tokens = frozenset(map(" ".join, pairwise(_tokenize(text))))
            if not tokens:
                raise ValueError(f"The template {text!r} has fewer than two words.")
            prepared.append(
                _Template(
                    label,
                    text,
                    tokens,
                    math.ceil(Fraction(str(threshold)) * len(tokens)),
                )
            )
    if (
        not 0
        < sum(len(template.tokens) for template in prepared)
        <= MAX_TEMPLATE_TOKENS
    ):
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_TOKENS} tokens in all."
        )
    return prepared


def _build_vocabulary(templates: Iterable[_Template]) -> list[str]:
    return sorted({token for template in templates for token in template.tokens})


def _extract_phrases_and_tokens(
    texts: DataFrame, templates: Sequence[_Template], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract each text's phrase matches and per-block template tokens. Other tokens cannot affect the overlap."""
    lowercase_sql = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    blocks_sql = f"transform(split({lowercase_sql}, {literal(BLOCK_END_PATTERN)}), part -> regexp_extract_all(part, {literal(WORD_PATTERN)}, 0))"
    tokens_sql = "transform(block, (word, at) -> word || ' ' || get(block, at + 1))"
    known_tokens_sql = f"filter({tokens_sql}, token -> token IN ({literals(_build_vocabulary(templates))}))"
    position_exprs = [
        "CAST(array() AS array<struct<word: bigint, label: string>>)",
        *map(_phrase_positions_sql, phrases, phrases.values()),
    ]
    tokenized = texts.selectExpr("doc_id", f"{blocks_sql} AS blocks").selectExpr(
        "*", "flatten(blocks) AS words"
    )
    return tokenized.selectExpr(
        "monotonically_increasing_id() AS row",
        "doc_id",
        "bigint(size(words)) AS n_words",
        f"array_sort(concat({', '.join(position_exprs)})) AS phrases",
        f"transform(blocks, block -> array_distinct({known_tokens_sql})) AS blocks",
    )


def _phrase_positions_sql(phrase: str, label: str) -> str:
    """Build a SQL expression for the start positions of ``phrase`` in the ``words`` column."""
    words = _tokenize(phrase)
    if not words:
        raise ValueError(f"The phrase {phrase!r} has no words.")
    is_match = " AND ".join(
        f"get(words, at + {index}) <=> {literal(word)}"
        for index, word in enumerate(words)
    )
    starts_sql = f"filter(sequence(0, size(words) - 1), at -> {is_match})"
    positions_sql = f"transform({starts_sql}, at -> struct(bigint(at) AS word, {literal(label)} AS label))"
    return f"IF(array_contains(words, {literal(max(words, key=len))}), {positions_sql}, array())"


def _similarity_join(blocks: DataFrame, templates: Sequence[_Template]) -> DataFrame:
    spark = blocks.sparkSession
    token_counts = dict(
        blocks.selectExpr("explode(tokens) AS token").groupBy("token").count().collect()
    )
    tokens_by_frequency = sorted(
        _build_vocabulary(templates), key=lambda token: token_counts.get(token, 0)
    )
    token_ranks = {token: rank for rank, token in enumerate(tokens_by_frequency)}
    ranks_df = _create_inline_table(
        spark, "token, rank", map(literals, token_ranks.items())
    )

    def format_template_row(template_id: int, template: _Template) -> str:
        ranks_sql = literals(sorted(map(token_ranks.get, template.tokens)))
        return f"{literals([template_id, template.label, template.text, template.needed])}, array({ranks_sql})"

    templates_df = _create_inline_table(
        spark,
        "number, label, template, needed, members",
        map(format_template_row, count(), templates),
    )
    # Prefix filter: two sorted sets that share n tokens must share one outside the last n - 1 tokens of each.
    template_prefixes = templates_df.selectExpr(
        "number",
        "needed",
        "size(members) AS template_size",
        "posexplode(slice(members, 1, size(members) - needed + 1)) AS (template_at, rank)",
    )
    min_overlap = min(template.needed for template in templates)
    # Every later grouping key starts with ``row``, so this is the only shuffle.
    eligible_blocks = blocks.filter(f"size(tokens) >= {min_overlap}").repartition("row")
    ranked_blocks = (
        eligible_blocks.selectExpr("row", "doc_id", "block", "explode(tokens) AS token")
        .join(F.broadcast(ranks_df), "token")
        .groupBy("row", "doc_id", "block")
        .agg(F.expr("sort_array(collect_list(rank)) AS ranks"))
    )
    block_prefixes = ranked_blocks.selectExpr(
        "*",
        f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap} + 1)) AS (at, rank)",
    )

    length_filter = "size(ranks) >= needed"
    prefix_filter = "at <= size(ranks) - needed"
    positional_filter = "shared + least(size(ranks) - last_at, template_size - last_template_at) - 1 >= needed"
    candidates = (
        block_prefixes.join(F.broadcast(template_prefixes), "rank")
        .filter(f"{length_filter} AND {prefix_filter}")
        .groupBy("row", "doc_id", "block", "ranks", "number", "needed", "template_size")
        .agg(
            F.expr("count(*) AS shared"),
            F.expr("max(at) AS last_at"),
            F.expr("max(template_at) AS last_template_at"),
        )
        .filter(positional_filter)
    )
    overlap_sql = "size(array_intersect(ranks, members))"
    verified = candidates.join(
        F.broadcast(templates_df.drop("needed")), "number"
    ).filter(f"{overlap_sql} >= needed")
    return verified.selectExpr(
        "row",
        "doc_id",
        "block",
        "label",
        "template",
        f"{overlap_sql} / template_size containment",
    )


def _create_inline_table(
    spark: SparkSession, columns: str, rows: Iterable[str]
) -> DataFrame:
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(f'({row})' for row in rows)} AS constants({columns})"
    )
