"""Helpers for building SQL expressions and using them with the DataFrame API."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: str | date | int | float) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if isinstance(value, str):
        # Escape $ because Spark applies variable substitution to ${...} even inside string literals.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(int(value))


def array_of(values: Iterable[str | date | int | float]) -> str:
    """Format Python values as a SQL array."""
    return f"array({', '.join(map(literal, values))})"


def array_literal(numbers: Iterable[float | Sequence[float]], element_type: str) -> str:
    """Build a constant numeric array from JSON, which Spark parses much faster than many individual literals."""
    return f"from_json('{json.dumps(list(numbers))}', 'array<{element_type}>')"


def round_double(value: str, scale: int) -> str:
    """Round a double to ``scale`` decimal places, avoiding the per-row BigDecimal in Spark's ``round``."""
    return f"rint(({value}) * 1e{scale}) / 1e{scale}"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, in the order given."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def derive(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Can be chained with ``frame.transform(derive, name=expression)``."""
    return frame.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
