"""Fast summary reports for large ledgers, built on mergeable sketches and partial aggregates."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import next_weekday_on_or_after
from cashtide.functions.expressions import array_of, derive, literal, aliased_columns
from cashtide.functions.money import safe_divide, total
from cashtide.operators.cleaning import (
    ACCOUNT_KEY,
    NOT_AVAILABLE,
    filter_since,
    get_payments,
)
from cashtide.plans.reports.history import REPORTING_START
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger

PERCENTILES = (30, 50, 80, 90)
# The rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY of the group size.
PERCENTILE_ACCURACY = 500
# A HyperLogLog sketch with 2 ** 13 buckets has a standard error of about 1.1%.
SKETCH_BITS = 13


def compute_approx_percentiles(
    ledger: DataFrame, metrics: tuple[str, ...] = ("dso_days", "amount")
) -> DataFrame:
    """Compute approximate payment percentiles per company and metric, by month and overall (period 'all')."""
    quantiles = array_of(percentile / 100 for percentile in PERCENTILES)
    summary_exprs = (
        f"""named_struct(
            'metric', {literal(metric)},
            'value_count', count({metric}),
            'min_value', double(min({metric})),
            'max_value', double(max({metric})),
            'estimates', percentile_approx(double({metric}), {quantiles}, {PERCENTILE_ACCURACY}))"""
        for metric in metrics
    )
    return (
        derive(get_payments(ledger), month="trunc(collection_date, 'month')")
        .groupingSets([["company", "month"], ["company"]], "company", "month")
        .agg(*aliased_columns(summaries=f"array({', '.join(summary_exprs)})"))
        .selectExpr(
            "company",
            "coalesce(left(string(month), 7), 'all') AS period",
            "inline(summaries)",
        )
        .where("value_count > 0")
        .transform(
            derive,
            **{
                f"p{percentile}": f"estimates[{i}]"
                for i, percentile in enumerate(PERCENTILES)
            },
        )
        .drop("estimates")
    )


def active_customers(
    ledger: DataFrame, start_date: date, end_date: date, window_weeks: int = 13
) -> DataFrame:
    """Estimate distinct customers invoiced in the ``window_weeks`` up to ``as_of``, per company and 'All companies'.

    ``as_of`` steps back weekly from ``end_date``. Rows are first aggregated into weekly HyperLogLog
    sketches, so only the sketches are exploded across the sliding windows.
    """
    return (
        filter_since(ledger, "doc", start_date - timedelta(weeks=window_weeks))
        .where(f"doc_date <= {literal(end_date)} AND cust_id != {NOT_AVAILABLE}")
        .transform(
            derive,
            week_end=next_weekday_on_or_after("doc_date", str(end_date.weekday())),
        )
        .groupBy("company", "week_end")
        .agg(
            *aliased_columns(
                invoices="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(cust_id), {SKETCH_BITS})",
            )
        )
        .transform(derive, weeks_later=f"explode(sequence(0, {window_weeks - 1}))")
        .transform(derive, as_of="date_add(week_end, 7 * weeks_later)")
        .where(f"as_of BETWEEN {literal(start_date)} AND {literal(end_date)}")
        .transform(derive, company="explode(array(company, 'All companies'))")
        .groupBy("company", "as_of")
        .agg(
            *aliased_columns(
                invoices="sum(invoices)",
                active_customers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def find_major_customers(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the customers that account for at least ``min_share`` of their company's billing.

    Aggregating per account shuffles little enough data that no sketch is needed, so the shares are exact.
    At most k = ``1 / min_share`` customers can qualify, so each task emits only its top k per company.
    """
    account_totals = ledger.groupBy(*ACCOUNT_KEY).agg(
        *aliased_columns(amount="sum(amount)")
    )
    company_totals = account_totals.groupBy("company").agg(
        *aliased_columns(company_amount=total("amount"))
    )
    return (
        derive(
            account_totals,
            rank="row_number() OVER (PARTITION BY company ORDER BY amount DESC, cust_id)",
        )
        .where(f"rank <= {math.ceil(1 / min_share)}")
        .join(company_totals, "company")
        .where(f"amount >= company_amount * {min_share}")
        .selectExpr(
            *ACCOUNT_KEY,
            "company_amount",
            f"{safe_divide('amount', 'company_amount')} AS estimated_share",
        )
    )


def approx_ledger_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate percentiles of payment delay and amount per company, by month and overall."""
    return compute_approx_percentiles(read_ledger(spark, data_dir))


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    start: date = REPORTING_START,
) -> DataFrame:
    """Estimate how many distinct customers each company invoiced in the 13 weeks up to each weekly cutoff."""
    return active_customers(read_ledger(spark, data_dir), start, settings.cutoff)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers that dominate each company's billing, and therefore its forecast."""
    return find_major_customers(read_ledger(spark, data_dir))
