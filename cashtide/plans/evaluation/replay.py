"""Backtest the receivables forecast at historical cutoffs with known outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import forecast_week
from cashtide.functions.expressions import array_of, derive, aliased_columns
from cashtide.functions.ladders import candidates, thin_by_gap
from cashtide.functions.money import safe_divide, total
from cashtide.operators.cleaning import (
    ACCOUNT_KEY,
    IS_PAID,
    filter_since,
    filter_known_history,
)
from cashtide.operators.prediction import (
    PaymentHabits,
    date_after_delay,
    aggregate_invoices,
    date_by_ladder,
    compute_delay_statistics,
    get_open_invoices_as_of,
)
from cashtide.operators.weekdays import get_preferred_weekdays
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger

# Backtest cutoffs, in weeks before the current run's cutoff.
BACKTEST_WEEKS = (21, 17, 13, 9)
SWEEP_WEEKS = 13


def reconstruct_ledger(
    ledger: DataFrame, cutoffs: Sequence[date], settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return the paid invoices and the forecastable open invoices as of each ``cutoff``.

    Open invoices are pre-aggregated. Those paid after the cutoff have their payment date in ``actual_date``.
    """

    def explode_by_cutoff(df: DataFrame) -> DataFrame:
        return derive(
            filter_known_history(df), cutoff=f"explode({array_of(cutoffs)})"
        ).where("doc_date <= cutoff")

    paid = explode_by_cutoff(ledger.where(IS_PAID)).where("collection_date <= cutoff")
    unpaid = (
        explode_by_cutoff(
            filter_since(ledger, "doc", min(cutoffs) - timedelta(settings.max_age_days))
        )
        .transform(
            derive,
            actual_date=f"IF({IS_PAID}, collection_date, NULL)",
            status="'present'",
        )
        .where("actual_date IS NULL OR actual_date > cutoff")
    )
    return paid, aggregate_invoices(
        get_open_invoices_as_of(unpaid, "cutoff", settings), "cutoff", "actual_date"
    )


def replay_forecasts(
    ledger: DataFrame, cutoffs: Sequence[date], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the aggregated open invoices for each ``cutoff``, with ``pred_date`` and ``actual_date``.

    The cutoff is an additional grouping and join key, so all cutoffs share the same scans and shuffles.
    """
    paid, unpaid = reconstruct_ledger(ledger, cutoffs, settings)
    habits = PaymentHabits.learn(paid, settings, scope=["cutoff"])
    return date_by_ladder(habits.attach(unpaid), settings, cutoff="cutoff")


def backtest(
    ledger: DataFrame, cutoffs: Sequence[date], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the predicted, actual and correctly predicted amounts per cutoff and week."""
    week_exprs = {
        "pred_week": forecast_week("pred_date", "cutoff"),
        "paid_week": forecast_week("actual_date", "cutoff"),
    }
    return (
        derive(replay_forecasts(ledger, cutoffs, settings), **week_exprs)
        .selectExpr(
            "*", "stack(2, true, pred_week, false, paid_week) AS (is_prediction, week)"
        )
        .where("week IS NOT NULL")
        .groupBy("cutoff", "week")
        .agg(
            *aliased_columns(
                predicted_amount=total("amount", "is_prediction"),
                actual_amount=total("amount", "NOT is_prediction"),
                hit_amount=total("amount", "is_prediction AND pred_week = paid_week"),
            )
        )
    )


def sweep_parameters(
    ledger: DataFrame,
    cutoff: date,
    gaps: Sequence[int] = (7, 14, 21),
    leads: Sequence[int] = (0, 2, 4, 6),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest each gap and lead combination at one cutoff, and rank them by mean absolute error.

    Payment habits are computed and joined once, before the aggregated invoices are exploded over the grid.
    """

    def count_non_null(expr: str) -> str:
        return f"sum(IF({expr} IS NULL, 0, invoices))"

    def weighted_mean(expr: str) -> str:
        return safe_divide(f"sum(invoices * {expr})", count_non_null(expr))

    paid, unpaid = reconstruct_ledger(ledger, [cutoff], settings)
    map_entries = ", ".join(f"{gap}, {thin_by_gap(candidates(), gap)}" for gap in gaps)
    delays_by_gap = compute_delay_statistics(paid, settings).selectExpr(
        *ACCOUNT_KEY, f"map({map_entries}) AS ladders"
    )
    param_structs = ", ".join(
        f"struct({gap}, {lead})" for gap, lead in product(gaps, leads)
    )
    param_grid = f"inline(array({param_structs})) AS (gap_days, lead_days)"
    error_days = "datediff(pred_date, actual_date)"
    is_same_week = f"{forecast_week('pred_date', 'cutoff')} = {forecast_week('actual_date', 'cutoff')}"
    rank = "row_number() OVER (ORDER BY mean_abs_error NULLS LAST, gap_days, lead_days)"
    return (
        PaymentHabits(delays_by_gap, get_preferred_weekdays(paid))
        .attach(unpaid)
        .selectExpr(
            "cutoff",
            "doc_date",
            "actual_date",
            "invoices",
            "weekdays",
            "ladders",
            param_grid,
        )
        .transform(derive, ladder="ladders[gap_days]")
        .transform(
            date_by_ladder,
            settings,
            "cutoff",
            lambda delay: date_after_delay(delay, "lead_days"),
        )
        # Add a placeholder row per combination so it appears in the result even when there are no invoices.
        .unionByName(
            ledger.sparkSession.sql(f"SELECT {param_grid}"), allowMissingColumns=True
        )
        .groupBy("gap_days", "lead_days")
        .agg(
            *aliased_columns(
                predicted=count_non_null("pred_date"),
                scored=count_non_null(error_days),
                mean_error=weighted_mean(error_days),
                mean_abs_error=weighted_mean(f"abs({error_days})"),
                week_hit_rate=weighted_mean(f"int({is_same_week})"),
            )
        )
        .transform(derive, setting_rank=rank)
    )


def receivables_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the receivables forecast against actual payments at four historical cutoffs."""
    cutoffs = [settings.cutoff - timedelta(weeks=weeks) for weeks in BACKTEST_WEEKS]
    return backtest(read_ledger(spark, data_dir), cutoffs, settings)


def forecast_parameter_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank twelve gap and lead combinations by forecast error at a cutoff one quarter earlier."""
    cutoff = settings.cutoff - timedelta(weeks=SWEEP_WEEKS)
    return sweep_parameters(read_ledger(spark, data_dir), cutoff, settings=settings)
