"""Reconciliation of ledger and plan amounts to the forecasts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import month_start, months_apart
from cashtide.functions.expressions import array_of, derive, aliased_columns
from cashtide.functions.money import safe_divide, total
from cashtide.operators.cleaning import IS_OPEN, filter_since
from cashtide.operators.planning import (
    billing_habits,
    id_contains,
    map_customers,
    build_monthly_invoices,
    still_to_invoice,
    unpivot_months,
    with_billing_habits,
)
from cashtide.operators.prediction import (
    PaymentHabits,
    aggregate_invoices,
    date_by_ladder,
)
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import ForecastInputs, read_forecast_inputs, read_ledger


def reconcile_receivables(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each company's open rows by ``outcome``: 'predicted' or the first matching exclusion reason."""
    exceeds_max_age = (
        f"datediff({settings.cutoff_sql}, doc_date) > {settings.max_age_days}"
    )
    outcome = f"""CASE WHEN doc_date IS NULL THEN 'no_doc_date'
                       WHEN {exceeds_max_age} THEN 'too_old'
                       WHEN ladder IS NULL THEN 'no_history'
                       WHEN pred_date IS NULL THEN 'outlived'
                       ELSE 'predicted' END"""
    invoices = PaymentHabits.learn(ledger, settings).attach(
        aggregate_invoices(ledger.where(IS_OPEN))
    )
    return (
        derive(date_by_ladder(invoices, settings), outcome=outcome)
        .groupBy("company", "outcome")
        .agg(*aliased_columns(invoices="sum(invoices)", amount=total("amount")))
        .transform(
            derive,
            amount_share=safe_divide(
                "amount", "sum(amount) OVER (PARTITION BY company)"
            ),
        )
    )


def reconcile_plan(
    inputs: ForecastInputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute, per plan month, how much duplicate join keys add to the planned amount and each filter removes."""
    is_placeholder = id_contains(settings.placeholder_tokens)
    mapped_plan = map_customers(inputs.plan, inputs.mapping)
    billing_profiles = billing_habits(inputs.ledger, settings)
    months_expr = array_of(settings.plan_columns.values())
    stages = {
        "planned": unpivot_months(inputs.plan, settings),
        "placeholder": unpivot_months(mapped_plan.where(is_placeholder), settings),
        "scheduled": build_monthly_invoices(
            with_billing_habits(
                mapped_plan.where(f"NOT {is_placeholder}"), billing_profiles, settings
            ),
            settings,
        ),
        "every_month": inputs.plan.sparkSession.sql(
            f"SELECT explode({months_expr}) AS plan_month"
        ),
    }
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    is_after_cutoff = f"invoice_date > {settings.cutoff_sql}"
    return (
        reduce(
            union_by_name,
            (derive(df, stage=f"'{stage}'") for stage, df in stages.items()),
        )
        .transform(derive, month_offset=months_apart("plan_month", settings.cutoff_sql))
        .where("month_offset >= 0")
        .groupBy("month_offset")
        .agg(
            *aliased_columns(
                planned=total("amount", "stage = 'planned'"),
                multiplied=total("IF(stage = 'planned', -amount, amount)"),
                placeholder=total("amount", "stage = 'placeholder'"),
                scheduled=total("amount", "stage = 'scheduled'"),
                before_cutoff=total("amount", f"NOT {is_after_cutoff}"),
                negative=total("amount", f"{is_after_cutoff} AND amount < 0"),
                forecast=total("amount", f"{is_after_cutoff} AND amount > 0"),
            )
        )
    )


def find_overlap(
    inputs: ForecastInputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find customers with both a remaining plan amount and ledger invoices in the cutoff month.

    A month's full plan amount is forecast as long as its invoice date is after the cutoff. ``overlap`` is
    the smaller of the two amounts: cash that may be double-counted or has already been collected.
    """
    first_day = month_start(settings.cutoff)
    last_day = f"last_day({settings.cutoff_sql})"
    mapped_plan = map_customers(inputs.plan, inputs.mapping).where(
        f"NOT {id_contains(settings.placeholder_tokens)}"
    )
    enriched_plan = with_billing_habits(
        mapped_plan, billing_habits(inputs.ledger, settings), settings
    )
    planned = still_to_invoice(
        build_monthly_invoices(enriched_plan, settings), settings
    ).where("month_offset = 0")
    invoiced = filter_since(inputs.ledger, "doc", first_day).where(
        f"doc_date <= {last_day}"
    )
    return (
        planned.selectExpr("cust_id", "amount AS planned")
        .unionByName(
            invoiced.selectExpr("cust_id", "amount AS invoiced"),
            allowMissingColumns=True,
        )
        .groupBy("cust_id")
        .agg(
            *aliased_columns(
                still_planned=total("planned"), already_invoiced=total("invoiced")
            )
        )
        .transform(derive, overlap="least(still_planned, already_invoiced)")
        .where("overlap > 0")
    )


def receivables_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each company's open receivables, split into predicted amounts and exclusions by reason."""
    return reconcile_receivables(read_ledger(spark, data_dir), settings)


def plan_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each month's planned revenue to its forecast cash."""
    return reconcile_plan(read_forecast_inputs(spark, data_dir, settings), settings)


def plan_ledger_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report customers whose revenue for the cutoff month appears in both the ledger and the plan forecast."""
    return find_overlap(read_forecast_inputs(spark, data_dir, settings), settings)
