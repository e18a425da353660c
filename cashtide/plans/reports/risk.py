"""Cash forecast risk reports: customer concentration, credit exposure and unbilled customers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import month_start
from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.money import safe_divide, total
from cashtide.operators.cleaning import ACCOUNT_KEY, NOT_AVAILABLE, filter_since
from cashtide.operators.dashboards import filter_predicted
from cashtide.operators.joins import lookup
from cashtide.operators.ordering import fill_gaps
from cashtide.operators.prediction import predict_aggregated_payments
from cashtide.plans.reports.history import get_balance_movements
from cashtide.session import materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger


def stress_top_customers(
    predictions: DataFrame, top_n: int = 5, delay_weeks: int = 4
) -> DataFrame:
    """Compute each company's weekly cash if its ``top_n`` customers by forecast amount pay ``delay_weeks`` late."""
    weekly_totals = materialize(
        filter_predicted(predictions)
        .groupBy(*ACCOUNT_KEY, "week")
        .agg(*aliased_columns(amount="sum(amount)"))
    )
    top_customers = (
        weekly_totals.where(f"cust_id != {NOT_AVAILABLE}")
        .groupBy(*ACCOUNT_KEY)
        .agg(*aliased_columns(expected="sum(amount)"))
        .transform(
            derive,
            rank="row_number() OVER (PARTITION BY company ORDER BY expected DESC, cust_id)",
        )
        .where(f"rank <= {top_n}")
    )
    delay_adjustments = lookup(
        weekly_totals, top_customers, ACCOUNT_KEY, "semi"
    ).selectExpr(
        "company",
        f"stack(2, week, -amount, week + {delay_weeks}, amount) AS (week, shifted)",
    )
    shortfall_expr = "sum(forecast_amount - stressed_amount) OVER (PARTITION BY company ORDER BY week)"
    return (
        weekly_totals.unionByName(delay_adjustments, allowMissingColumns=True)
        .groupBy("company", "week")
        .agg(
            *aliased_columns(
                forecast_amount=total("amount"),
                stressed_amount=total("coalesce(amount, shifted)"),
            )
        )
        .transform(fill_gaps, ["company"], "week")
        .transform(derive, cumulative_shortfall=shortfall_expr)
    )


def compute_peak_balances(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS, lookback_days: int = 365
) -> DataFrame:
    """Compute peak balance, peak date and current balance per account with a positive balance in the lookback."""
    start_sql = literal(settings.cutoff - timedelta(lookback_days))
    return (
        get_balance_movements(ledger, *ACCOUNT_KEY)
        .where(f"day <= {settings.cutoff_sql}")
        .transform(derive, day=f"greatest(day, {start_sql})")
        .groupBy(*ACCOUNT_KEY, "day")
        .agg(*aliased_columns(change=total("coalesce(billed, -paid)")))
        .transform(
            derive,
            balance="sum(change) OVER (PARTITION BY cust_id, company ORDER BY day)",
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *aliased_columns(
                peak_balance="max(balance)",
                peak_date="min_by(day, struct(-balance, day))",
                current_balance="sum(change)",
            )
        )
        .where("peak_balance > 0")
        .transform(derive, share_of_peak=safe_divide("current_balance", "peak_balance"))
    )


def find_overdue_billing(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS, lookback_months: int = 6
) -> DataFrame:
    """Find accounts invoiced in each of the last ``lookback_months`` closed months but not in the cutoff month.

    An account is reported only once the cutoff is past the latest day of the month on which it was
    first invoiced in any of those months.
    """
    cutoff_month = literal(month_start(settings.cutoff))
    return (
        filter_since(ledger, "doc", month_start(settings.cutoff, -lookback_months))
        .where(f"doc_date <= last_day({cutoff_month}) AND cust_id != {NOT_AVAILABLE}")
        .groupBy(*ACCOUNT_KEY, *aliased_columns(month="trunc(doc_date, 'month')"))
        .agg(
            *aliased_columns(
                billed=total("amount"),
                first_day="min(day(doc_date))",
                last_date="max(doc_date)",
            )
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *aliased_columns(
                has_stopped=f"count(*) = {lookback_months} AND max(month) < {cutoff_month}",
                last_doc_date="max(last_date)",
                usually_billed_by="max(first_day)",
                least_monthly_amount="min(billed)",
                mean_monthly_amount=safe_divide("sum(billed)", "count(*)"),
            )
        )
        .where(f"has_stopped AND usually_billed_by < {settings.cutoff.day}")
        .drop("has_stopped")
    )


def late_customer_stress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each company's weekly shortfall if its five largest customers pay four weeks late."""
    return stress_top_customers(
        predict_aggregated_payments(read_ledger(spark, data_dir), settings)
    )


def peak_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each account's current open balance and its peak over the last year, for credit limit reviews."""
    return compute_peak_balances(read_ledger(spark, data_dir), settings)


def billing_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly-billed customers not yet invoiced this month, whose cash may be missing from both forecasts."""
    return find_overdue_billing(read_ledger(spark, data_dir), settings)
