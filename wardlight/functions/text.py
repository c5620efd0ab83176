"""Normalization of manually entered text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from wardlight.functions.quoting import literal

# Spark's trim() only removes ASCII spaces; this class also matches tabs, line breaks and Unicode spaces.
_SPACE = r"\p{IsWhite_Space}"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only whitespace."""
    return f"(({text} RLIKE r'[^{_SPACE}]') IS NOT TRUE)"


def stripped(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``. Null becomes an empty string."""
    # The lookbehind tries each whitespace run only once, avoiding quadratic time on long internal runs.
    return rf"regexp_replace(coalesce({text}, ''), r'\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z', '')"


def collapsed(text: str) -> str:
    """Strip ``text`` like :func:`stripped` and collapse internal whitespace to single spaces."""
    return f"trim(regexp_replace(coalesce({text}, ''), r'{_SPACE}+', ' '))"


def title_cased(text: str) -> str:
    """Capitalize each sequence of letters: ``o'neil X-RAY`` becomes ``O'Neil X-Ray``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    return rf"array_join(transform(regexp_extract_all({text}, r'\pL+|\PL+', 0), run -> initcap(run)), '')"


def is_miscased(text: str) -> str:
    """Check whether any sequence of letters is not in title case (one uppercase letter, then lowercase)."""
    return rf"coalesce({text} RLIKE r'(?<!\pL)[\pL&&\P{{Lu}}]|(?<=\pL)[\pL&&\P{{Ll}}]', false)"


def map_text_values(text: str, mapping: Mapping[str, str]) -> str:
    """Look up ``text`` in ``mapping``, falling back to the original value."""
    entries = ", ".join(
        f"{literal(old)}, {literal(new)}" for old, new in mapping.items()
    )
    return f"coalesce(try_element_at(map({entries}), {text}), {text})"


def standardize_code(text: str, codes: Mapping[str, str]) -> str:
    """Map a name to its code in ``codes``, ignoring case. Unmatched values are uppercased."""
    return map_text_values(
        f"upper({text})", {name.upper(): code for name, code in codes.items()}
    )


def to_csv_line(fields: Iterable[str]) -> str:
    """Serialize ``fields`` as a CSV record, preserving whitespace, commas and quotes. Nulls become empty fields."""
    record = ", ".join(f"nullif({field}, '')" for field in fields)
    options = "'escape', '\"', 'ignoreLeadingWhiteSpace', 'false', 'ignoreTrailingWhiteSpace', 'false'"
    return f"to_csv(struct({record}), map({options}))"


def snake_case_names(
    headers: Iterable[str], overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map file headers to snake_case column names for use with ``withColumnsRenamed``."""
    overrides = overrides or {}
    return {
        header: overrides.get(header, re.sub(r"\W+", "_", header).strip("_").lower())
        for header in headers
    }
