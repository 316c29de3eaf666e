"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(text: str) -> str:
    """Escape `text` as a SQL string literal, also preventing Spark's ${variable} substitution."""
    escaped = text.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{")
    return f"'{escaped}'"


def double(number: float) -> str:
    """Format `number` as a SQL double literal without losing precision."""
    return f"{float(number)!r}D"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate over the given strings, or `false` if there are none."""
    literals = ", ".join(map(quote, choices))
    return f"{value} IN ({literals})" if literals else "false"


def case_when(value: str, branches: Mapping[str, object]) -> str:
    """Build an expression that selects the branch for `value`, which must be a key of `branches`."""
    results = {str(result) for result in branches.values()}
    if len(results) <= 1:
        return next(iter(results), "NULL")
    when_clauses = " ".join(
        f"WHEN {quote(key)} THEN {result}" for key, result in branches.items()
    )
    return f"CASE {value} {when_clauses} END"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns, allowing `selectExpr`-style arguments in `agg`."""
    return [expr(text) for text in expressions]
