"""Preferred payment weekdays per customer.

All seven weekdays are computed in one aggregation, so ranking needs a single shuffle of one row per
customer, and the same code works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cashtide.functions.dates import WEEKDAYS
from cashtide.functions.expressions import array_of, derive, literal, aliased_columns
from cashtide.functions.money import safe_divide
from cashtide.operators.cleaning import PAYER_KEY, get_payments
from cashtide.operators.timelines import VALIDITY_COLUMNS, as_of


def _rank_weekdays(counts: str) -> str:
    """Build SQL for the weekday indices with a non-null count, ordered by count descending, then by name."""
    entries = (
        f"IF({counts}[{weekday}] IS NULL, NULL, "
        f"named_struct('fewest', -{counts}[{weekday}], 'name', {literal(name)}, 'number', {weekday}))"
        for weekday, name in enumerate(WEEKDAYS)
    )
    return f"sort_array(array_compact(array({', '.join(entries)}))).number"


def summarise_payment_weekdays(
    ledger: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per payer with its ``payments``, ``last_payment_date`` and ranked ``weekdays``.

    ``weekdays`` holds weekday indices, most frequent first, with ties broken by name. ``counts`` and
    ``days`` hold the count and sum of non-null ``days_to_pay`` values from Monday to Sunday. A weekday
    whose payments all lack a document date has a count of 0 but is still ranked.
    """

    def sum_by_weekday(value_expr: str) -> str:
        sums = (
            f"sum(IF(paid_on = {weekday}, {value_expr}, NULL))" for weekday in range(7)
        )
        return f"array({', '.join(sums)})"

    return (
        derive(get_payments(ledger), paid_on="weekday(collection_date)")
        .groupBy(*scope, *PAYER_KEY)
        .agg(
            *aliased_columns(
                counts=sum_by_weekday("int(days_to_pay IS NOT NULL)"),
                days=sum_by_weekday("coalesce(days_to_pay, 0)"),
                payments="count(days_to_pay)",
                total_days="coalesce(sum(days_to_pay), 0)",
                last_payment_date="max(collection_date)",
            )
        )
        .transform(derive, weekdays=_rank_weekdays("counts"))
    )


def get_preferred_weekdays(ledger: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per payer with ``weekdays``, the array used to align payment dates."""
    return summarise_payment_weekdays(ledger, scope).selectExpr(
        *scope, *PAYER_KEY, "weekdays"
    )


def get_preferred_weekdays_as_of(
    timeline_df: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute :func:`get_preferred_weekdays` for each ``cutoff`` of a cleaned ledger timeline.

    Payments are pre-aggregated by payer and validity period.
    """
    counts_df = (
        summarise_payment_weekdays(timeline_df, VALIDITY_COLUMNS)
        .select(*VALIDITY_COLUMNS, *PAYER_KEY, "counts")
        .repartition(*PAYER_KEY)
    )
    return (
        as_of(counts_df, cutoffs)
        .groupBy("cutoff", *PAYER_KEY)
        .agg(
            *aliased_columns(
                counts=f"array({', '.join(f'sum(counts[{weekday}])' for weekday in range(7))})"
            )
        )
        .selectExpr("cutoff", *PAYER_KEY, f"{_rank_weekdays('counts')} AS weekdays")
    )


def weekday_profile(ledger: DataFrame) -> DataFrame:
    """Return counts, delays, share and rank for each payer and weekday with at least one payment."""
    weekday_count = "counts[weekday]"
    days_sum = "days[weekday]"
    return (
        summarise_payment_weekdays(ledger)
        .selectExpr("*", "posexplode(weekdays) AS (position, weekday)")
        .select(
            *PAYER_KEY,
            *aliased_columns(
                collection_weekday=f"{array_of(WEEKDAYS)}[weekday]",
                weekday_count=weekday_count,
                days_sum=days_sum,
                days_mean=safe_divide(days_sum, weekday_count),
                total_count="payments",
                total_days_sum="total_days",
                total_days_mean=safe_divide("total_days", "payments"),
                weekday_share=safe_divide(weekday_count, "payments"),
                weekday_rank="position + 1",
            ),
        )
    )


def get_weekdays_from_profile(profile_df: DataFrame) -> DataFrame:
    """Rebuild :func:`get_preferred_weekdays` output from a stored profile (at most seven rows per payer)."""
    weekday_index = f"int(array_position({array_of(WEEKDAYS)}, collection_weekday)) - 1"
    ranked_weekdays = f"sort_array(collect_list(struct(weekday_rank, {weekday_index} AS number))).number"
    return profile_df.groupBy(*PAYER_KEY).agg(
        *aliased_columns(weekdays=ranked_weekdays)
    )
