"""Exact monetary arithmetic. Decimal sums are deterministic regardless of partitioning."""

from __future__ import annotations

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def total(amount: str, where: str | None = None) -> str:
    """Return the exact sum of ``amount`` over the rows matching ``where``, or 0 if there are none."""
    sum_expr = (
        f"sum({amount})" if where is None else f"sum(IF({where}, {amount}, NULL))"
    )
    return f"CAST(coalesce({sum_expr}, 0) AS {TOTAL_TYPE})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide at double precision, returning null when ``denominator`` is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"
