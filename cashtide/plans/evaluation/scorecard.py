"""Score the prediction rules against payments received after the cutoff."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import forecast_week
from cashtide.functions.expressions import derive, aliased_columns
from cashtide.functions.ladders import candidates, thin_by_gap, round_days
from cashtide.functions.money import safe_divide, total
from cashtide.operators.cleaning import ACCOUNT_KEY
from cashtide.operators.prediction import (
    PaymentHabits,
    aggregate_invoices,
    date_by_ladder,
    compute_delay_statistics,
    due_date_prediction,
    open_invoices,
)
from cashtide.operators.weekdays import get_preferred_weekdays
from cashtide.plans.evaluation.outcomes import with_outcomes
from cashtide.plans.forecast.variants import EXTRA_DELAY_OFFSETS, pulled_towards_cutoff
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, read_table

RULES = (
    "standard",
    "due_date_fallback",
    "extended_ladder",
    "near_cutoff",
    "mean_delay",
)


def predict_by_all_rules(
    invoices: DataFrame, ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add a predicted date column to open invoices for each of :data:`RULES`, joining payment habits only once."""
    profiles = compute_delay_statistics(ledger, settings).selectExpr(
        *ACCOUNT_KEY,
        f"{thin_by_gap(candidates(), settings.gap_days)} AS ladder",
        f"{thin_by_gap(candidates(EXTRA_DELAY_OFFSETS), settings.gap_days)} AS long_ladder",
        f"{round_days('mean')} AS mean_days",
    )
    return (
        date_by_ladder(
            PaymentHabits(profiles, get_preferred_weekdays(ledger)).attach(invoices),
            settings,
        )
        .withColumnRenamed("pred_date", "standard")
        .transform(
            date_by_ladder,
            settings,
            candidate=partial(pulled_towards_cutoff, settings=settings),
        )
        .transform(derive, near_cutoff="pred_date", ladder="long_ladder")
        .transform(date_by_ladder, settings)
        .transform(
            derive,
            extended_ladder="pred_date",
            due_date_fallback=f"coalesce(standard, {due_date_prediction(replace(settings, due_date_tries=3))})",
            mean_delay=settings.calendar.following("date_add(doc_date, mean_days)"),
        )
    )


def score_rules(
    ledger: DataFrame,
    updates: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    weeks: int = 8,
) -> DataFrame:
    """Compute each rule's coverage, accuracy on paid invoices and weekly cash error.

    ``weekly_cash_error`` is the absolute difference between predicted and actual cash, summed over
    the first ``weeks`` weeks and divided by the actual cash. Invoice-level errors can cancel out in this metric.
    """
    in_horizon = f"week BETWEEN 1 AND {weeks}"
    abs_week_error = "IF(is_prediction, abs(week - actual_week), NULL)"
    invoice_groups = aggregate_invoices(
        with_outcomes(open_invoices(ledger, settings), updates, settings),
        "due_date",
        "actual_week",
    )
    weekly_metrics = (
        predict_by_all_rules(invoice_groups, ledger, settings)
        .unpivot(["invoices", "amount", "actual_week"], list(RULES), "rule", "day")
        .transform(derive, pred_week=forecast_week("day", settings.cutoff_sql))
        .selectExpr(
            "*",
            "stack(2, true, pred_week, false, actual_week) AS (is_prediction, week)",
        )
        .groupBy("rule", "week")
        .agg(
            *aliased_columns(
                invoices="sum(IF(is_prediction, invoices, 0))",
                predicted=total("amount", "is_prediction"),
                actual=total("amount", "NOT is_prediction"),
                paid=f"sum(IF({abs_week_error} IS NULL, 0, invoices))",
                weeks_off=f"sum(invoices * {abs_week_error})",
                hits=f"sum(IF({abs_week_error} = 0, invoices, 0))",
            )
        )
    )
    return weekly_metrics.groupBy("rule").agg(
        *aliased_columns(
            dated_invoices="sum(IF(week IS NULL, 0, invoices))",
            dated_amount=total("predicted", "week IS NOT NULL"),
            undated_amount=total("predicted", "week IS NULL"),
            scored_invoices="sum(paid)",
            mean_weeks_off=safe_divide("sum(weeks_off)", "sum(paid)"),
            week_hit_rate=safe_divide("sum(hits)", "sum(paid)"),
            weekly_cash_error=safe_divide(
                total("abs(predicted - actual)", in_horizon),
                total("actual", in_horizon),
            ),
        )
    )


def prediction_rule_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the standard prediction rule and four alternatives on the weeks after the cutoff."""
    return score_rules(
        read_ledger(spark, data_dir),
        read_table(spark, data_dir, "ledger_updates"),
        settings,
    )
