"""Backtest the plan forecast on historical revenue plans with known actuals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import forecast_week
from cashtide.functions.expressions import array_of, derive, aliased_columns
from cashtide.functions.money import total
from cashtide.operators.cleaning import (
    PAYER_KEY,
    normalise_plan,
    get_payments,
    filter_known_history,
)
from cashtide.operators.joins import lookup
from cashtide.operators.planning import (
    billing_habits,
    date_invoices,
    id_contains,
    invoice_months,
    map_customers,
    with_billing_habits,
)
from cashtide.operators.weekdays import get_preferred_weekdays
from cashtide.schemas import plan_feed
from cashtide.session import materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, read_mapping, read_table


def backtest_plans(
    ledger: DataFrame,
    plans: DataFrame,
    mapping: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return predicted and actual cash per ``plan_cutoff`` and week, for invoices within the plan horizon.

    ``plans`` are normalised plans, each starting in the month of its ``plan_cutoff``. Billing and payment
    patterns use only the ledger as of that date. ``unplanned_amount`` is the actual cash from customers
    missing from the forecast, and ``week_elapsed`` indicates whether the week has ended.
    The cutoff is an additional grouping and join key, so all plans share the same scans and shuffles.
    """
    # Only distinct dates are collected to the driver: at most 366 per year.
    cutoffs = array_of(
        row[0] for row in plans.select("plan_cutoff").dropna().distinct().collect()
    )
    ledger_by_cutoff = derive(
        ledger, plan_cutoff=f"explode(CAST({cutoffs} AS array<date>))"
    )
    ledger_snapshots = derive(
        filter_known_history(ledger_by_cutoff).where("doc_date <= plan_cutoff"),
        status="IF(collection_date > plan_cutoff, 'present', status)",
    )
    predicted = materialize(
        _sum_weekly_by_customer(
            _replay_plans(ledger_snapshots, plans, mapping, settings),
            "pred_date",
            "predicted",
        )
    )
    plan_end = f"add_months(trunc(plan_cutoff, 'month'), {settings.plan_months})"
    payments = get_payments(ledger_by_cutoff).where(
        f"doc_date > plan_cutoff AND doc_date < {plan_end}"
    )
    planned_customers = predicted.selectExpr(
        "plan_cutoff", "cust_id", "true AS is_planned"
    ).distinct()
    return (
        lookup(
            _sum_weekly_by_customer(payments, "collection_date", "actual"),
            planned_customers,
            ["plan_cutoff", "cust_id"],
        )
        .unionByName(predicted, allowMissingColumns=True)
        .groupBy("plan_cutoff", "week")
        .agg(
            *aliased_columns(
                predicted_amount=total("predicted"),
                actual_amount=total("actual"),
                unplanned_amount=total("actual", "is_planned IS NULL"),
                week_elapsed=f"date_add(plan_cutoff, 7 * week) <= {settings.cutoff_sql}",
            )
        )
    )


def _replay_plans(
    ledger_snapshots: DataFrame,
    plans: DataFrame,
    mapping: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return each plan's future invoices, with ``pred_date`` predicted as of the plan's cutoff."""
    settings = replace(settings, cutoff_column="plan_cutoff")
    return (
        map_customers(plans, mapping)
        .where(f"NOT {id_contains(settings.placeholder_tokens)}")
        .transform(
            with_billing_habits, billing_habits(ledger_snapshots, settings), settings
        )
        .transform(
            lookup,
            get_preferred_weekdays(ledger_snapshots, settings.scope),
            [*settings.scope, *PAYER_KEY],
        )
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(settings.plan_columns)})) AS (months_on, amount)",
        )
        .transform(
            derive, plan_month="add_months(trunc(plan_cutoff, 'month'), months_on)"
        )
        .transform(invoice_months, "plan_cutoff")
        .where("invoice_date > plan_cutoff AND amount > 0")
        .transform(date_invoices, settings)
    )


def _sum_weekly_by_customer(df: DataFrame, day: str, output_column: str) -> DataFrame:
    grouped = df.groupBy(
        "plan_cutoff",
        "cust_id",
        *aliased_columns(week=forecast_week(day, "plan_cutoff")),
    )
    return grouped.agg(*aliased_columns(**{output_column: "sum(amount)"}))


def plan_cash_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the historical plans and compare each one's point-in-time forecast with the actual cash received."""
    plans = read_table(
        spark,
        data_dir,
        "plan_history",
        f"plan_cutoff date, {plan_feed(settings).schema}",
    )
    return backtest_plans(
        read_ledger(spark, data_dir),
        normalise_plan(plans),
        read_mapping(spark, data_dir),
        settings,
    )
