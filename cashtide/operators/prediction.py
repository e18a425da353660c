"""Predict payment dates for open invoices.

Each customer's history is aggregated into two short arrays: candidate delays (``ladder``) and
preferred weekdays. Once these are joined to the invoices, prediction is a row-level expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from cashtide.functions.dates import forecast_week, weekday_name
from cashtide.functions.expressions import derive, aliased_columns
from cashtide.functions.ladders import (
    LADDER_STATISTICS,
    candidates,
    first_delay_after,
    thin_by_gap,
    round_days,
)
from cashtide.operators.cleaning import (
    ACCOUNT_KEY,
    IS_OPEN,
    PAYER_KEY,
    filter_since,
    get_delay_history,
)
from cashtide.operators.joins import lookup
from cashtide.operators.statistics import describe, describe_grains
from cashtide.operators.timelines import as_of, resolve_cutoff_maps, collect_cutoff_maps
from cashtide.operators.weekdays import (
    get_preferred_weekdays,
    get_preferred_weekdays_as_of,
)
from cashtide.session import materialize, spread
from cashtide.settings import DEFAULT_SETTINGS, Settings

DELAY_GRAINS = (
    ("company",),
    ("company_id",),
    ("customer_name",),
    PAYER_KEY,
    ACCOUNT_KEY,
)

# Columns that identify an invoice in the output.
INVOICE_COLUMNS = (
    "ref_nbr",
    "company",
    "cust_id",
    "customer_name",
    "doc_date",
    "amount",
)


def delay_profiles(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute all payment delay statistics at every grain from company to account."""
    return describe_grains(
        get_delay_history(ledger, settings.history_start), DELAY_GRAINS, "dso_days"
    )


def get_known_delays(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the delay history rows with a non-null ``dso_days``."""
    return get_delay_history(ledger, settings.history_start).where(
        "dso_days IS NOT NULL"
    )


def compute_delay_statistics(
    ledger: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = ACCOUNT_KEY,
    statistics: Sequence[str] = LADDER_STATISTICS,
) -> DataFrame:
    """Compute the requested payment delay statistics for groups with at least one known delay."""
    return describe(get_known_delays(ledger, settings), keys, "dso_days", statistics)


def build_candidate_delays(
    statistics: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = ACCOUNT_KEY,
    beyond_longest: Iterable[int] = (),
) -> DataFrame:
    """Return ``keys`` and the candidate delays (``ladder``) for each statistics row with a known delay."""
    delays_expr = thin_by_gap(candidates(beyond_longest), settings.gap_days)
    return statistics.where("median IS NOT NULL").selectExpr(
        *keys, f"{delays_expr} AS ladder"
    )


@dataclass(frozen=True)
class PaymentHabits:
    """Candidate payment delays per account and preferred weekdays per payer.

    ``scope`` lists additional key columns, so that several ledger versions (e.g. one per replayed
    cutoff) can be fitted and predicted in one pass. Habits learned from a timeline instead have
    one row per customer, with ``ladder`` and ``weekdays`` stored as maps keyed by cutoff.
    """

    ladders: DataFrame
    weekdays: DataFrame
    scope: Sequence[str] = ()

    @classmethod
    def learn(
        cls,
        ledger: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        scope: Sequence[str] = (),
        beyond_longest: Iterable[int] = (),
    ) -> PaymentHabits:
        """Derive payment habits from the paid rows of a cleaned ledger."""
        keys = [*scope, *ACCOUNT_KEY]
        cutoffs = settings.timeline_days
        delay_stats_df = compute_delay_statistics(
            as_of(ledger, cutoffs) if cutoffs else ledger, settings, keys
        )
        candidates_df = build_candidate_delays(
            delay_stats_df, settings, keys, beyond_longest
        )
        if cutoffs:
            return cls(
                collect_cutoff_maps(candidates_df, ACCOUNT_KEY),
                collect_cutoff_maps(
                    get_preferred_weekdays_as_of(ledger, cutoffs), PAYER_KEY
                ),
            )
        return cls(candidates_df, get_preferred_weekdays(ledger, scope), scope)

    def attach(self, invoices: DataFrame) -> DataFrame:
        """Add ``ladder`` and ``weekdays``; they are null for a customer without history."""
        with_delays_df = lookup(invoices, self.ladders, [*self.scope, *ACCOUNT_KEY])
        return spread(
            lookup(with_delays_df, self.weekdays, [*self.scope, *PAYER_KEY]),
            sized_like=invoices,
        )


def get_open_invoices_as_of(
    ledger: DataFrame, cutoff: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open invoices within the age limit as of ``cutoff``, a date expression, adding ``age_days``."""
    open_df = derive(ledger.where(IS_OPEN), age_days=f"datediff({cutoff}, doc_date)")
    return open_df.where(f"age_days <= {settings.max_age_days}")


def open_invoices(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open invoices within the age limit at the run's cutoff, including future-dated ones."""
    return get_open_invoices_as_of(
        _filter_recent(ledger, settings), settings.cutoff_sql, settings
    )


def _filter_recent(ledger: DataFrame, settings: Settings) -> DataFrame:
    return filter_since(
        ledger, "doc", settings.cutoff - timedelta(settings.max_age_days)
    )


def _get_open_invoices_with_habits(
    ledger: DataFrame, habits: PaymentHabits, settings: Settings, stored: bool
) -> DataFrame:
    """Join payment habits to :func:`open_invoices`. Timeline rows are joined once for all cutoffs."""
    if not settings.timeline_days:
        return habits.attach(open_invoices(ledger, settings))
    joined_df = habits.attach(_filter_recent(ledger, settings).where(IS_OPEN))
    invoices_df = as_of(
        materialize(joined_df) if stored else joined_df, settings.timeline_days
    )
    return resolve_cutoff_maps(
        open_invoices(invoices_df, settings), "ladder", "weekdays"
    )


def aggregate_invoices(invoices: DataFrame, *also: str) -> DataFrame:
    """Aggregate invoices with the same prediction inputs and ``also`` columns into ``invoices`` and ``amount``.

    This reduces a customer of any size to roughly one row per day before joining and predicting.
    """
    grouped = invoices.groupBy("company", *PAYER_KEY, "doc_date", *also)
    return grouped.agg(*aliased_columns(invoices="count(*)", amount="sum(amount)"))


def date_after_delay(delay: str, lead_days: str | int) -> str:
    """Build a SQL expression for the document date plus ``delay`` minus ``lead_days``."""
    return f"date_add(doc_date, {round_days(f'{delay} - {lead_days}')})"


def date_by_ladder(
    invoices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: str | None = None,
    candidate: Callable[[str], str] | None = None,
) -> DataFrame:
    """Add ``pred_date`` and its ``rung`` to invoices that have ``ladder`` and ``weekdays`` columns.

    Each delay yields a candidate date, which is aligned to the payer's weekdays; the first aligned
    date after the cutoff is selected. ``cutoff`` may be a per-row expression, and ``candidate``
    overrides the default conversion from a delay to a date.
    """

    def build_aligned_date(delay: str) -> str:
        candidate_date = (
            candidate(delay)
            if candidate
            else date_after_delay(delay, settings.lead_days)
        )
        return settings.calendar.aligned(candidate_date, "weekdays")

    prediction_expr = first_delay_after(
        "ladder", build_aligned_date, cutoff or settings.cutoff_sql
    )
    # Wrap the search in a generator so it is evaluated once, rather than in every downstream filter.
    return invoices.drop("rung", "pred_date").selectExpr(
        "*", f"inline(array({prediction_expr})) AS (rung, pred_date)"
    )


def due_date_prediction(settings: Settings) -> str:
    """Build SQL that steps the aligned due date forward until it is after the cutoff; null if tries run out."""
    if settings.due_date_tries < 1:
        return "CAST(NULL AS date)"
    step_days = settings.due_date_step_days
    aligned_due_date = settings.calendar.aligned("due_date", "weekdays")
    num_steps = f"greatest(0, int(floor(datediff({settings.cutoff_sql}, due) / {step_days})) + 1)"
    predicted_date = f"IF({num_steps} < {settings.due_date_tries}, date_add(due, {step_days} * {num_steps}), NULL)"
    return f"transform(array({aligned_due_date}), due -> {predicted_date})[0]"


def with_week(rows: DataFrame, cutoff: str) -> DataFrame:
    """Add ``days_out`` and the forecast ``week`` of ``pred_date``, both relative to the cutoff."""
    return derive(
        rows,
        days_out=f"datediff(pred_date, {cutoff})",
        week=forecast_week("pred_date", cutoff),
    )


def predict_payments(
    ledger: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    habits: PaymentHabits | None = None,
    stored: bool = False,
) -> DataFrame:
    """Build the receivables detail: each forecastable open invoice with its predicted date and week.

    An invoice with no history, or no candidate date after the cutoff, is flagged ``no_history_pred``. Its date
    is null unless ``settings.due_date_tries`` allows a due date fallback. With ``stored``, timeline rows are
    materialized after the habits are joined, so reading one cutoff at a time does not rerun the joins.
    """
    habits = habits or PaymentHabits.learn(ledger, settings, settings.scope)
    return (
        date_by_ladder(
            _get_open_invoices_with_habits(ledger, habits, settings, stored), settings
        )
        .withColumnRenamed("pred_date", "history_pred_date")
        .transform(derive, due_pred_date=due_date_prediction(settings))
        .transform(
            derive,
            pred_date="coalesce(history_pred_date, due_pred_date)",
            no_history_pred="history_pred_date IS NULL",
        )
        .transform(derive, pred_weekday=weekday_name("pred_date"))
        .transform(with_week, settings.cutoff_sql)
        .drop("ladder", "weekdays")
    )


def predict_aggregated_payments(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS, also: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`predict_payments` on :func:`aggregate_invoices` output, for reports that only need totals."""
    aggregated_df = aggregate_invoices(
        open_invoices(ledger, settings), "status", "due_date", *settings.scope, *also
    )
    return predict_payments(
        aggregated_df, settings, PaymentHabits.learn(ledger, settings, settings.scope)
    )
