"""Render Python values as SQL literals.

A long expression is much faster to build as one SQL string than from many Column objects, each of
which costs several calls to the JVM.
"""

from collections.abc import Iterable, Mapping


def quoted(text: str | None) -> str:
    """Return an escaped SQL string literal, or ``NULL`` for ``None``."""
    if text is None:
        return "NULL"
    # Spark applies variable substitution to ${name}, even inside a literal.
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quoted_list(values: Iterable[str | None]) -> str:
    """Return comma-separated string literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(quoted, values))


def string_map(entries: Mapping[str, str | None]) -> str:
    """Build a ``map<string, string>`` literal. Looking up a missing key returns null."""
    pairs = quoted_list(text for entry in entries.items() for text in entry)
    return f"CAST(map({pairs}) AS map<string, string>)"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build a sorted array of the names whose SQL condition is true.

    Unlike ``filter`` or ``array_compact``, this expression supports whole-stage code generation.
    """
    elements = ", ".join(
        f"if({conditions[name]}, {quoted(name)}, '')" for name in sorted(conditions)
    )
    return f"array_remove(CAST(array({elements}) AS array<string>), '')"
