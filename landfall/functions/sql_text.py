"""SQL quoting helpers, so identifiers such as ``/BIC/ZNAME``, ``Postal Code`` or ``a.b`` are used verbatim."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote a SQL string literal. ``$`` is escaped to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return col(quote_name(name))


def is_among(expression: str, values: Iterable[str]) -> Column:
    """Build the equivalent of ``expr(expression).isin(values)`` in one JVM call instead of several per value."""
    literals = ", ".join(map(quote_text, values))
    return expr(f"{expression} IN ({literals})" if literals else "false")
