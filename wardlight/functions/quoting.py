"""Safe quoting of SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable


def literal(value: str | int | float | None) -> str:
    """Format ``value`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape the brace to prevent Spark's variable substitution on ${...}.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literals(values: Iterable[str | int | float | None]) -> str:
    """Format ``values`` as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def quote_identifier(*parts: str) -> str:
    """Build a backtick-quoted, dot-separated identifier. Parts may contain any characters."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
