"""Accounts receivable reports for collection agents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import month_start, months_apart
from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.money import AMOUNT_TYPE, safe_divide, total
from cashtide.operators.cleaning import (
    ACCOUNT_KEY,
    CLOSED_ON,
    IS_OPEN,
    NOT_AVAILABLE,
    clean_ledger,
    standardise_ledger,
    filter_known_history,
)
from cashtide.operators.dashboards import filter_predicted
from cashtide.operators.joins import lookup
from cashtide.operators.ordering import repeat_rows, running_total
from cashtide.operators.prediction import (
    PaymentHabits,
    predict_aggregated_payments,
    predict_payments,
)
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, read_table

AGE_BANDS = {
    "future_dated": "age_days < 0",
    "age_0_30": "age_days BETWEEN 0 AND 30",
    "age_31_60": "age_days BETWEEN 31 AND 60",
    "age_61_90": "age_days BETWEEN 61 AND 90",
    "age_91_120": "age_days BETWEEN 91 AND 120",
    "age_over_120": "age_days > 120",
    "undated": "age_days IS NULL",
}


def age_receivables(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each account's open amount by age band, overdue amount and exposure rank within its company.

    One company may have a third of all accounts, so ranks are computed per slice to avoid skew.
    """
    return (
        derive(
            ledger.where(IS_OPEN), age_days=f"datediff({settings.cutoff_sql}, doc_date)"
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *aliased_columns(
                invoices="count(*)",
                open_amount=total("amount"),
                **{
                    band: total("amount", predicate)
                    for band, predicate in AGE_BANDS.items()
                },
                overdue_amount=total("amount", f"due_date < {settings.cutoff_sql}"),
                largest_first="-sum(amount)",
            )
        )
        .transform(
            running_total,
            ["company"],
            ["largest_first", "cust_id"],
            "1",
            "exposure_rank",
        )
        .drop("largest_first")
    )


def build_worklists(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS, top_n: int = 10
) -> DataFrame:
    """Return each agent's ``top_n`` customers by overdue amount on forecastable invoices.

    Spark applies the rank limit in every task before the shuffle, so a busy agent does not become a hot key.
    """
    measures = {
        "invoices": "sum(invoices)",
        "overdue_amount": total("amount"),
        "unpredicted_amount": total("amount", "pred_date IS NULL"),
        "oldest_due_date": "min(due_date)",
        "next_pred_date": "min(pred_date)",
    }
    rank = "row_number() OVER (PARTITION BY collection_agent ORDER BY overdue_amount DESC, cust_id)"
    return (
        predict_aggregated_payments(ledger, settings, also=["collection_agent"])
        .where(f"due_date < {settings.cutoff_sql}")
        .transform(
            derive, collection_agent=f"coalesce(collection_agent, {NOT_AVAILABLE})"
        )
        .groupBy("collection_agent", "cust_id")
        .agg(*aliased_columns(**measures))
        .selectExpr("collection_agent", f"{rank} AS call_rank", "cust_id", *measures)
        .where(f"call_rank <= {top_n}")
    )


def apply_credits(raw_ledger: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Allocate each account's open credit notes to its open invoices, oldest first (FIFO).

    Identical invoices are grouped for the running total, then expanded again and credited individually.
    ``also`` lists additional columns of the cleaned ledger to keep.
    """
    columns = ("ref_nbr", *ACCOUNT_KEY, "doc_date", "amount", *also)
    credits = (
        raw_ledger.where(
            f"{IS_OPEN} AND amount < 0 AND company IS NOT NULL AND cust_id IS NOT NULL"
        )
        .transform(standardise_ledger)
        .groupBy(*ACCOUNT_KEY)
        .agg(*aliased_columns(credit="-sum(amount)"))
    )
    invoices = clean_ledger(raw_ledger).where(IS_OPEN).selectExpr(*columns)
    sort_keys = ["is_undated", "doc_date", "is_unnumbered", "ref_nbr", "amount", *also]
    remaining_credit = "credit - (billed_so_far - (copies - copy) * amount)"
    credited = (
        lookup(invoices, credits, ACCOUNT_KEY, "inner")
        .groupBy(*columns, "credit")
        .agg(
            *aliased_columns(
                copies="count(*)",
                is_undated="doc_date IS NULL",
                is_unnumbered="ref_nbr IS NULL",
            )
        )
        .transform(
            running_total, ACCOUNT_KEY, sort_keys, "copies * amount", "billed_so_far"
        )
        .transform(repeat_rows, "copies", "copy")
        .selectExpr(
            *columns, f"least(amount, greatest(0, {remaining_credit})) AS covered"
        )
    )
    uncredited = derive(lookup(invoices, credits, ACCOUNT_KEY, "anti"), covered="0")
    return credited.unionByName(uncredited).selectExpr(
        *columns,
        f"CAST(covered AS {AMOUNT_TYPE}) AS credit_applied",
        f"CAST(amount - covered AS {AMOUNT_TYPE}) AS net_amount",
    )


def forecast_net_of_credits(
    raw_ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the weekly receivables forecast, gross and net of credit notes."""
    invoices = apply_credits(raw_ledger, also=("customer_name", "status", "due_date"))
    detail = predict_payments(
        invoices, settings, PaymentHabits.learn(clean_ledger(raw_ledger), settings)
    )
    measures = {
        name: total(name) for name in ("amount", "credit_applied", "net_amount")
    }
    return filter_predicted(detail).groupBy("week").agg(*aliased_columns(**measures))


def compute_collection_effectiveness(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS, months: int = 12
) -> DataFrame:
    """Compute the collected share of the collectable amount per agent and closed month.

    The collectable amount is the amount collected plus the amount overdue at month end. Each
    row is exploded only into the months in which it was outstanding.
    """
    start_month = literal(month_start(settings.cutoff, -months))
    outstanding_months = (
        "IF(first_month <= last_month, sequence(first_month, last_month), NULL)"
    )
    is_overdue = "NOT (closed_month <=> step) AND due_date < last_day(month)"
    return (
        derive(
            filter_known_history(ledger),
            collection_agent=f"coalesce(collection_agent, {NOT_AVAILABLE})",
            first_month=f"greatest(0, {months_apart('doc_date', start_month)})",
            closed_month=months_apart(CLOSED_ON, start_month),
        )
        .transform(derive, last_month=f"least({months - 1}, closed_month)")
        .transform(derive, step=f"explode({outstanding_months})")
        .transform(derive, month=f"add_months({start_month}, step)")
        .groupBy("collection_agent", "month")
        .agg(
            *aliased_columns(
                collected=total("amount", "closed_month = step"),
                left_overdue=total("amount", is_overdue),
            )
        )
        .transform(
            derive, effectiveness=safe_divide("collected", "collected + left_overdue")
        )
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the aging report: each account's open balance by age band, ranked within its company."""
    return age_receivables(read_ledger(spark, data_dir), settings)


def collector_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten customers each agent should call first, with their next predicted payment date."""
    return build_worklists(read_ledger(spark, data_dir), settings)


def net_open_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open invoice's collectable amount net of credit notes, which the forecast ignores."""
    return apply_credits(read_table(spark, data_dir, "invoice_ledger"))


def net_receivables_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how much of each week's forecast will be settled by credit notes instead of cash."""
    return forecast_net_of_credits(
        read_table(spark, data_dir, "invoice_ledger"), settings
    )


def collection_effectiveness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each agent's monthly collection effectiveness, which unlike delays is independent of payment terms."""
    return compute_collection_effectiveness(read_ledger(spark, data_dir), settings)
