"""Compare the forecast and the revenue plan with actuals from the change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import from_serial, forecast_week
from cashtide.functions.expressions import array_of, derive, aliased_columns
from cashtide.functions.money import safe_divide, total
from cashtide.operators.changes import IS_UPSERT, apply_changes, get_latest_changes
from cashtide.operators.cleaning import IS_PAID, clean_ledger, filter_since
from cashtide.operators.joins import lookup
from cashtide.operators.planning import get_plan_by_customer
from cashtide.operators.prediction import predict_payments
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, read_mapping, read_plan, read_table


def with_outcomes(
    invoices: DataFrame, updates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each invoice's ``outcome`` ('paid', 'voided' or 'open') and ``actual_week``."""
    is_paid = f"{IS_UPSERT} AND {IS_PAID}"
    outcomes = get_latest_changes(updates).select(
        "ref_nbr",
        *aliased_columns(
            outcome=f"CASE WHEN {is_paid} THEN 'paid' WHEN NOT {IS_UPSERT} THEN 'voided' END",
            actual_week=f"IF({is_paid}, {forecast_week(from_serial('collection_serial'), settings.cutoff_sql)}, NULL)",
        ),
    )
    closed_invoices = outcomes.where("outcome IS NOT NULL")
    return derive(
        lookup(invoices, closed_invoices, ["ref_nbr"]),
        outcome="coalesce(outcome, 'open')",
    )


def compute_slippage(
    predictions: DataFrame, updates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate invoice-level predictions by predicted week, outcome and actual payment week."""
    return (
        with_outcomes(
            predictions.withColumnRenamed("week", "pred_week"), updates, settings
        )
        .groupBy("pred_week", "outcome", "actual_week")
        .agg(*aliased_columns(invoices="count(*)", amount=total("amount")))
    )


def compute_attainment(
    planned: DataFrame, ledger: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compare planned and invoiced amounts per customer ID and month.

    Both inputs are unioned and then aggregated, which acts as a full outer join with a single shuffle.
    """
    invoiced = filter_since(ledger, "doc", min(months)).selectExpr(
        "cust_id", "trunc(doc_date, 'month') AS plan_month", "amount AS invoiced"
    )
    return (
        planned.selectExpr("cust_id", "plan_month", "amount AS planned")
        .unionByName(invoiced, allowMissingColumns=True)
        .where(f"array_contains({array_of(months)}, plan_month)")
        .groupBy("cust_id", "plan_month")
        .agg(
            *aliased_columns(
                planned_amount=total("planned"), invoiced_amount=total("invoiced")
            )
        )
        .transform(
            derive,
            difference="invoiced_amount - planned_amount",
            attainment=safe_divide("invoiced_amount", "planned_amount"),
        )
    )


def read_current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ledger with the full change feed applied."""
    changes = get_latest_changes(read_table(spark, data_dir, "ledger_updates"))
    return clean_ledger(
        apply_changes(read_table(spark, data_dir, "invoice_ledger"), changes)
    )


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the amount that slipped from each predicted week to each actual payment week."""
    predictions = predict_payments(read_ledger(spark, data_dir), settings)
    return compute_slippage(
        predictions, read_table(spark, data_dir, "ledger_updates"), settings
    )


def plan_vs_invoiced(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 2,
) -> DataFrame:
    """Compare planned and invoiced revenue per customer for the first ``months`` months of the plan."""
    planned = get_plan_by_customer(
        read_plan(spark, data_dir, settings), read_mapping(spark, data_dir), settings
    )
    comparison_months = list(settings.plan_columns.values())[:months]
    return compute_attainment(
        planned, read_current_ledger(spark, data_dir), comparison_months
    )
