"""Edge-case documents and brute-force reference helpers. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Hashable, Iterable
from random import Random

import pytest

from wardlight.llm.corpus import tokenizer_path

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names of output and intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row_key",
    "score",
    "kept",
    "digest",
    "node",
    "row",
    "words",
    "ids",
    "pool",
    "start",
    "a.b `c`",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = Random(seed)
    syllables = "ta ne ri so mu ka lé do vi an er ße".split()
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "It's  ÉCOLE İK 12,5%\x00 😀😀 診療所.\n\n\tNext  line \x1c\x85 "),
    (6, generate_text(6, 300)),
    (6, generate_text(6, 300)),
    (7, generate_text(7, 50)),
    (7, generate_text(8, 50)),
    (None, generate_text(9, 40)),
    (None, generate_text(7, 50)),
    (-8, generate_text(10, 150_000)),
    (2**62, "x" * 30_000),
]


def vocabulary_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return tokenizer_path(name)


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
