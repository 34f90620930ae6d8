"""Quoting helpers for generated SQL expressions.

Feature tables have hundreds of columns whose names and constants come from the data. A SQL string
needs one JVM call per column, whereas a tree of Column objects needs dozens.
"""

from collections.abc import Iterable, Sequence

# Spark substitutes ${...} even inside string literals, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    return "'" + value.translate(_ESCAPES) + "'"


def double(value: float) -> str:
    return f"({float(value)!r}D)"


def array(items: Iterable[str], element_type: str) -> str:
    """Build an array of SQL expressions, cast so that it keeps its type when empty."""
    return f"CAST(array({', '.join(items)}) AS ARRAY<{element_type}>)"


def number(column: str) -> str:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return f"nanvl(CAST({identifier(column)} AS DOUBLE), NULL)"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"
