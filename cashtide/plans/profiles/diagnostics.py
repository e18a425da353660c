"""Diagnostics for unreliable payment delay statistics: irregular payers, outliers and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.functions.ladders import TOLERANCE
from cashtide.functions.money import safe_divide
from cashtide.operators.cleaning import (
    ACCOUNT_KEY,
    IS_PAID,
    NOT_AVAILABLE,
    get_delay_history,
)
from cashtide.operators.joins import lookup
from cashtide.operators.prediction import compute_delay_statistics, get_known_delays
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
# A fitted slope or intercept below this magnitude is treated as numerical noise.
TOLERANCE_DAYS = 1e-6


def compute_mode_frequencies(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each account's modal delay, its frequency and the number of tied modes.

    Delays are counted, then grouped by frequency. Every step is an aggregation, so no single task
    has to hold all of an account's rows.
    """
    return (
        get_known_delays(ledger, settings)
        .groupBy(*ACCOUNT_KEY, "dso_days")
        .agg(*aliased_columns(frequency="count(*)"))
        .groupBy(*ACCOUNT_KEY, "frequency")
        .agg(*aliased_columns(delays="count(*)", shortest="min(dso_days)"))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *aliased_columns(
                payments="sum(frequency * delays)",
                mode_frequency="max(frequency)",
                tied_modes="max_by(delays, frequency)",
                mode_dso="max_by(shortest, frequency)",
            )
        )
        .transform(derive, mode_share=safe_divide("mode_frequency", "payments"))
    )


def find_payment_outliers(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the payments whose delay lies outside their account's Tukey fences."""
    fences = compute_delay_statistics(
        ledger, settings, statistics=("p25", "p75")
    ).selectExpr(
        *ACCOUNT_KEY,
        f"p25 - {IQR_MULTIPLIER} * (p75 - p25) AS lower_fence",
        f"p75 + {IQR_MULTIPLIER} * (p75 - p25) AS upper_fence",
    )
    history = get_known_delays(ledger, settings).selectExpr(
        "ref_nbr", *ACCOUNT_KEY, "collection_date", "amount", "dso_days"
    )
    outlier_side = f"""CASE WHEN lower_fence - dso_days > {TOLERANCE} THEN 'early'
                    WHEN dso_days - upper_fence > {TOLERANCE} THEN 'late' END"""
    return derive(
        lookup(history, fences, ACCOUNT_KEY, "inner"), side=outlier_side
    ).where("side IS NOT NULL")


def compute_delays_as_of_invoice(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute delay statistics per customer and invoice date, using only payments before that date.

    Invoice and payment events share one daily timeline per customer, so the lookback is a
    window over calendar days instead of a join of invoices to payments.
    """
    payment_date = f"IF({IS_PAID} AND dso_days IS NOT NULL, collection_date, NULL)"
    events = ledger.selectExpr(
        "cust_id",
        f"stack(2, doc_date, double(NULL), {payment_date}, dso_days) AS (day, delay)",
    )
    timeline = (
        events.where("day IS NOT NULL")
        .groupBy("cust_id", "day")
        .agg(
            *aliased_columns(
                invoiced="bool_or(delay IS NULL)",
                paid="count(delay)",
                delay_sum="sum(delay)",
                longest="max(delay)",
            )
        )
        .transform(derive, day_number="unix_date(day)")
    )
    window_template = "OVER (PARTITION BY cust_id ORDER BY day_number RANGE BETWEEN {} PRECEDING AND 1 PRECEDING)"
    unbounded_window = window_template.format("UNBOUNDED")
    trailing_window = window_template.format(settings.trailing_days)
    return (
        timeline.select(
            "invoiced",
            "cust_id",
            *aliased_columns(
                doc_date="day",
                last_payment_date=f"max(IF(paid > 0, day, NULL)) {unbounded_window}",
                payments=f"coalesce(sum(paid) {trailing_window}, 0)",
                mean_dso=safe_divide(
                    f"sum(delay_sum) {trailing_window}", f"sum(paid) {trailing_window}"
                ),
                max_dso=f"max(longest) {trailing_window}",
            ),
        )
        .where("invoiced")
        .drop("invoiced")
    )


def fit_delay_trends(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a least-squares regression of payment delay on invoice date, in years, for each account."""

    def clean_coefficient(coefficient: str) -> str:
        return f"IF(has_spread, IF(abs({coefficient}) < {TOLERANCE_DAYS}, 0D, {coefficient}), NULL)"

    return (
        ledger.where(f"{IS_PAID} AND doc_date IS NOT NULL AND dso_days IS NOT NULL")
        .transform(derive, years=f"datediff(doc_date, {settings.cutoff_sql}) / 365")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *aliased_columns(
                payments="count(*)",
                mean_dso="avg(dso_days)",
                has_spread="min(doc_date) < max(doc_date)",
                slope="regr_slope(dso_days, years)",
                intercept="regr_intercept(dso_days, years)",
            )
        )
        .transform(
            derive,
            days_per_year=clean_coefficient("slope"),
            dso_at_cutoff=clean_coefficient("intercept"),
        )
        .drop("has_spread", "slope", "intercept")
    )


def profile_payment_runs(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_runs: int = 4
) -> DataFrame:
    """Profile the cadence of payment runs (distinct payment dates) for customers with at least ``min_runs``.

    ``on_rhythm_share`` is the share of gaps between runs that are within two days of the lower median
    gap. ``next_run_date`` extrapolates that gap to the first run after the cutoff.
    """
    gaps_to_next_run = (
        f"int(datediff({settings.cutoff_sql}, last_run_date) div usual_gap_days) + 1"
    )
    median_gap = "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY gap) OVER (PARTITION BY cust_id))"
    return (
        get_delay_history(ledger, settings.history_start)
        .where(
            f"collection_date <= {settings.cutoff_sql} AND cust_id != {NOT_AVAILABLE}"
        )
        .groupBy("cust_id", "collection_date")
        .agg(*aliased_columns(invoices="count(*)"))
        .transform(
            derive,
            previous="lag(collection_date) OVER (PARTITION BY cust_id ORDER BY collection_date)",
        )
        .transform(derive, gap="datediff(collection_date, previous)")
        .transform(derive, usual_gap_days=median_gap)
        .groupBy("cust_id", "usual_gap_days")
        .agg(
            *aliased_columns(
                runs="count(*)",
                invoices_per_run="avg(invoices)",
                on_rhythm_share="avg(int(abs(gap - usual_gap_days) <= 2))",
                last_run_date="max(collection_date)",
            )
        )
        .where(f"runs >= {min_runs}")
        .transform(
            derive,
            next_run_date=f"date_add(last_run_date, usual_gap_days * ({gaps_to_next_run}))",
        )
    )


def dso_mode_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure each account's regularity as the share of its payments made at its modal delay."""
    return compute_mode_frequencies(read_ledger(spark, data_dir), settings)


def dso_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return past payments early or late enough to distort their account's candidate delays."""
    return find_payment_outliers(read_ledger(spark, data_dir), settings)


def dso_known_at_invoice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's trailing payment delay as of each of its invoice dates."""
    return compute_delays_as_of_invoice(read_ledger(spark, data_dir), settings)


def customer_dso_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's payment delay trend, to detect drift that makes historical statistics misleading."""
    return fit_delay_trends(read_ledger(spark, data_dir), settings)


def payment_run_cadence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's payment cadence. Weekday alignment assumes weekly, so it predicts monthly payers early."""
    return profile_payment_runs(read_ledger(spark, data_dir), settings)
