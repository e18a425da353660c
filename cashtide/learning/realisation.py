"""Estimate how much of the plan is invoiced and when, and correct the plan forecast accordingly.

The baseline forecast assumes each planned amount is invoiced in full on a single day. This model
predicts a customer's monthly amount from a fitted blend of its plan and recent billing, then allocates
it across the month by historical invoice timing. Unmapped plan rows (those without a ledger customer)
represent all customers that have no plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import month_start, forecast_week
from cashtide.functions.expressions import array_of, derive, literal, aliased_columns
from cashtide.functions.ladders import floor_days
from cashtide.functions.money import TOTAL_TYPE, safe_divide, total
from cashtide.learning.linear import LinearModel, fit_least_squares
from cashtide.operators.cleaning import MISSING_ID, filter_since
from cashtide.operators.joins import lookup
from cashtide.operators.planning import (
    billing_habits,
    build_expected_invoices,
    planned_payment_date,
    still_to_invoice,
)
from cashtide.operators.weekdays import get_preferred_weekdays
from cashtide.plans.evaluation.outcomes import read_current_ledger
from cashtide.session import materialize, materialize_all
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import ForecastInputs, read_forecast_inputs

RUN_RATE_MONTHS = 6
# Number of training customer-months at which the fitted blend gets a credibility weight of 0.5.
BLEND_PRIOR_EXAMPLES = 1000
# Day-of-month buckets as (first day, last day). Forecast invoices are dated at the bucket midpoint.
MONTH_PARTS = ((1, 7), (8, 14), (15, 21), (22, 28), (29, 31))
# Pseudo-count for the uniform prior on a customer's invoice timing within the month.
TIMING_PRIOR_INVOICES = 2


class RealisationModel(NamedTuple):
    """A model of monthly invoicing from ``planned`` and ``run_rate``, with a scale factor for unmapped plan rows."""

    blend: LinearModel
    unmapped_factor: float

    @property
    def factor(self) -> str:
        """SQL expression for the expected invoiced-to-planned ratio of a :func:`build_customer_months` row."""
        mapped_factor = safe_divide(f"greatest({self.blend.score}, 0)", "planned")
        return f"IF(cust_id IS NULL, {literal(self.unmapped_factor)}, {mapped_factor})"


def get_planned_invoices(
    inputs: ForecastInputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return planned monthly invoices with a positive amount; ``cust_id`` is null for unmapped plan rows."""
    billing_profiles_df = billing_habits(inputs.ledger, settings)
    weekdays_df = get_preferred_weekdays(inputs.ledger)
    return (
        build_expected_invoices(
            inputs.plan, inputs.mapping, billing_profiles_df, weekdays_df, settings
        )
        .where("amount > 0")
        .selectExpr(
            f"nullif(cust_id, {MISSING_ID}) AS cust_id",
            "trunc(invoice_date, 'month') AS plan_month",
            *("invoice_date", "amount", "mean_dso", "weekdays"),
        )
    )


def summarise_recent_billing(ledger: DataFrame, months: Sequence[date]) -> DataFrame:
    """Aggregate billing per customer: the amount ``invoiced`` in each of ``months``, the preceding
    monthly ``run_rate``, and invoice counts per day-of-month bucket across both periods.
    """
    first_month = min(months)
    doc_month = "trunc(doc_date, 'month')"
    monthly_totals = (
        f"{literal(month)}, double({total('amount', f'{doc_month} = {literal(month)}')})"
        for month in months
    )
    bucket_counts = (
        f"count_if(day(doc_date) BETWEEN {start} AND {end})"
        for start, end in MONTH_PARTS
    )
    return (
        filter_since(ledger, "doc", month_start(first_month, -RUN_RATE_MONTHS))
        .where(f"doc_date < {literal(month_start(max(months), 1))}")
        .groupBy("cust_id")
        .agg(
            *aliased_columns(
                invoiced=f"map({', '.join(monthly_totals)})",
                run_rate=f"double({total('amount', f'doc_date < {literal(first_month)}')}) / {RUN_RATE_MONTHS}",
                part_counts=f"array({', '.join(bucket_counts)})",
                invoices="count(*)",
            )
        )
    )


def build_customer_months(invoices_df: DataFrame, billing_df: DataFrame) -> DataFrame:
    """Return ``planned``, ``run_rate`` and, for past months, ``invoiced`` per customer and plan month."""
    planned_df = invoices_df.groupBy("cust_id", "plan_month").agg(
        *aliased_columns(planned="double(sum(amount))")
    )
    return derive(
        lookup(planned_df, billing_df, ["cust_id"]),
        run_rate="coalesce(run_rate, 0)",
        invoiced="coalesce(try_element_at(invoiced, plan_month), 0)",
    )


def fit_realisation(
    monthly_df: DataFrame, billing_df: DataFrame, months: Sequence[date]
) -> RealisationModel:
    """Fit the realisation model on the past ``months``. With no training data, planned amounts are unchanged.

    Errors grow with customer size, so rows are weighted by inverse size. This also makes the fitted
    amounts sum to the invoiced total. The blend is sensitive to a few large invoices, so for small
    samples it is shrunk towards a single plan-wide factor.
    """
    train_df = monthly_df.where(f"array_contains({array_of(months)}, plan_month)")
    num_examples, planned_total, invoiced_total, unmapped_total = train_df.selectExpr(
        "count(cust_id)",
        "sum(IF(cust_id IS NULL, 0, planned))",
        "sum(invoiced)",
        "sum(IF(cust_id IS NULL, planned, 0))",
    ).first()
    weights, unmapped_factor = {"planned": 1.0}, 1.0
    if invoiced_total:
        mapped_df = train_df.where("cust_id IS NOT NULL")
        row_weight = "1 / (planned + run_rate)"
        model = fit_least_squares(
            mapped_df, ("planned", "run_rate"), "invoiced", row_weight, intercept=False
        )
        credibility = num_examples / (num_examples + BLEND_PRIOR_EXAMPLES)
        weights = {
            feature: credibility * weight for feature, weight in model.weights.items()
        }
        weights["planned"] += (1 - credibility) * invoiced_total / planned_total
    if invoiced_total and unmapped_total:
        ledger_total = billing_df.selectExpr(
            "sum(aggregate(map_values(invoiced), 0D, (a, b) -> a + b))"
        ).first()[0]
        unmapped_factor = max(ledger_total - invoiced_total, 0.0) / unmapped_total
    return RealisationModel(LinearModel(weights=weights), unmapped_factor)


def correct_plan_forecast(
    inputs: ForecastInputs,
    current_ledger: DataFrame,
    months: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the baseline and corrected plan forecasts per plan month and payment week.

    ``months`` are the plan months that ``current_ledger`` covers in full. Their rows are flagged
    ``learned_from``; rows for later months are out-of-sample forecasts.
    """
    invoices_df, billing_df = materialize_all(
        get_planned_invoices(inputs, settings),
        summarise_recent_billing(current_ledger, months),
    )
    monthly_df = materialize(build_customer_months(invoices_df, billing_df))
    model = fit_realisation(monthly_df, billing_df, months)
    factors_df = monthly_df.selectExpr(
        "cust_id", "plan_month", "part_counts", "invoices", f"{model.factor} AS factor"
    )

    def build_bucket_struct(index: int, start: int, end: int) -> str:
        midpoint = f"least(date_add(plan_month, {(start + end) // 2 - 1}), last_day(plan_month))"
        prior = literal(TIMING_PRIOR_INVOICES * (end - start + 1) / 31)
        share = f"(coalesce(part_counts[{index}], 0) + {prior}) / (coalesce(invoices, 0) + {TIMING_PRIOR_INVOICES})"
        return f"named_struct('invoice_date', {midpoint}, 'corrected', amount * factor * {share})"

    baseline_struct = (
        "named_struct('invoice_date', invoice_date, 'corrected', double(NULL))"
    )
    structs = ", ".join(
        [
            baseline_struct,
            *(build_bucket_struct(i, *bucket) for i, bucket in enumerate(MONTH_PARTS)),
        ]
    )
    return (
        lookup(invoices_df, factors_df, ["cust_id", "plan_month"])
        .selectExpr(
            "plan_month", "amount", "mean_dso", "weekdays", f"inline(array({structs}))"
        )
        .transform(still_to_invoice, settings)
        .transform(
            derive, expected_date=f"date_add(invoice_date, {floor_days('mean_dso')})"
        )
        .transform(
            derive,
            week=forecast_week(
                planned_payment_date(settings.calendar), settings.cutoff_sql
            ),
        )
        .groupBy("plan_month", "week")
        .agg(
            *aliased_columns(
                learned_from=f"array_contains({array_of(months)}, plan_month)",
                planned_amount=total("amount", "corrected IS NULL"),
                corrected_amount=total(f"CAST(corrected AS {TOTAL_TYPE})"),
            )
        )
        .transform(derive, difference="corrected_amount - planned_amount")
    )


def learn_plan_realisation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    past_months: int = 2,
) -> DataFrame:
    """Return the weekly plan forecast, corrected using actual invoicing in the plan's first months."""
    months = list(settings.plan_columns.values())[:past_months]
    inputs = read_forecast_inputs(spark, data_dir, settings)
    current_ledger = read_current_ledger(spark, data_dir)
    return correct_plan_forecast(inputs, current_ledger, months, settings)
