"""Historical receivables and collection reports per company.

Each report first aggregates the ledger to one row per company and day, month or aging bucket. Window
functions run only on those rows, so a company with a third of the ledger does not skew them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtide.functions.dates import months_apart
from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.money import safe_divide, total
from cashtide.operators.cleaning import (
    CLOSED_ON,
    IS_OPEN,
    IS_PAID,
    filter_known_history,
)
from cashtide.operators.ordering import fill_gaps
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger

REPORTING_START = date(2023, 1, 1)

# Aging buckets mapped to their maximum days overdue, followed by the open-ended bucket and the paid state.
OVERDUE_BANDS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
WORST_BAND, SETTLED = "91+", "paid"
STATES = (*OVERDUE_BANDS, WORST_BAND, SETTLED)


def overdue_band(day: str) -> str:
    """Return a SQL expression for the aging bucket of a row that is still outstanding on ``day``."""
    cases = (
        f"WHEN datediff({day}, due_date) <= {max_days} THEN '{band}'"
        for band, max_days in OVERDUE_BANDS.items()
    )
    return f"CASE {' '.join(cases)} ELSE '{WORST_BAND}' END"


def get_balance_movements(ledger: DataFrame, *keys: str) -> DataFrame:
    """Unpivot each row with a known history into a ``billed`` and, if closed, a ``paid`` movement by ``day``."""
    unpivot_expr = f"stack(2, doc_date, amount, NULL, {CLOSED_ON}, NULL, amount) AS (day, billed, paid)"
    return (
        filter_known_history(ledger)
        .selectExpr(*keys, unpivot_expr)
        .where("day IS NOT NULL")
    )


def compute_daily_balances(
    ledger: DataFrame, start_date: date, end_date: date, sales_days: int = 90
) -> DataFrame:
    """Compute invoiced and collected amounts, open balance and days sales outstanding per company and day.

    Movements outside the date range and its sales lookback are clamped to a boundary date on either side.
    """
    lower_bound = literal(start_date - timedelta(sales_days))
    upper_bound = literal(end_date + timedelta(1))
    daily_window = "PARTITION BY company ORDER BY balance_date"
    return (
        get_balance_movements(ledger, "company")
        .transform(
            derive, balance_date=f"least(greatest(day, {lower_bound}), {upper_bound})"
        )
        .groupBy("company", "balance_date")
        .agg(*aliased_columns(invoiced=total("billed"), collected=total("paid")))
        .transform(fill_gaps, ["company"], "balance_date", lower_bound, upper_bound)
        .transform(
            derive,
            open_balance=f"sum(invoiced - collected) OVER ({daily_window})",
            sales=f"sum(invoiced) OVER ({daily_window} ROWS {sales_days - 1} PRECEDING)",
        )
        .transform(
            derive,
            days_sales_outstanding=f"{sales_days} * {safe_divide('open_balance', 'sales')}",
        )
        .where(f"balance_date BETWEEN {literal(start_date)} AND {literal(end_date)}")
        .drop("sales")
    )


def build_collection_triangle(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly collections and their cumulative share per company and invoice month."""
    cohort_keys = ["company", "invoice_month"]
    cohort_window = f"PARTITION BY {', '.join(cohort_keys)}"
    months_to_pay = f"greatest(0, {months_apart('collection_date', 'doc_date')})"
    return (
        _filter_invoiced_by_cutoff(ledger, settings)
        .transform(
            derive,
            invoice_month="trunc(doc_date, 'month')",
            months_after=f"IF(is_collected, {months_to_pay}, 0)",
        )
        .groupBy(*cohort_keys, "months_after")
        .agg(
            *aliased_columns(
                billed=total("amount"), collected_amount=total("amount", "is_collected")
            )
        )
        .transform(
            fill_gaps,
            cohort_keys,
            "months_after",
            "0",
            months_apart(settings.cutoff_sql, "invoice_month"),
        )
        .transform(
            derive,
            cohort_amount=f"sum(billed) OVER ({cohort_window})",
            collected_so_far=f"sum(collected_amount) OVER ({cohort_window} ORDER BY months_after)",
        )
        .selectExpr(
            *cohort_keys,
            "months_after",
            "cohort_amount",
            "collected_amount",
            f"{safe_divide('collected_so_far', 'cohort_amount')} AS cumulative_share",
        )
    )


def estimate_survival_curves(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of invoices unpaid at each age, per company."""
    age_expr = f"IF(is_collected, greatest(days_to_pay, 0), datediff({settings.cutoff_sql}, doc_date))"
    cumulative_window = Window.partitionBy("company").orderBy("age_days")
    return (
        derive(_filter_invoiced_by_cutoff(ledger, settings), age_days=age_expr)
        .groupBy("company", "age_days")
        .agg(
            *aliased_columns(
                payments="count_if(is_collected)", censored="count_if(NOT is_collected)"
            )
        )
        .selectExpr(
            "company",
            "age_days",
            "sum(payments + censored) OVER (PARTITION BY company ORDER BY age_days DESC) AS at_risk",
            "payments",
            "censored",
        )
        .withColumn(
            "unpaid_share",
            F.product(F.expr("1 - payments / at_risk")).over(cumulative_window),
        )
    )


def compute_roll_rates(
    ledger: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    start: date = REPORTING_START,
) -> DataFrame:
    """Compute the share of each aging bucket's balance in each bucket, or paid, a month later, per company.

    Transitions run from the end of the month of ``start`` through the last closed month. Each row is
    exploded only over the month ends at which it was outstanding.
    """
    start_sql = literal(start)
    last_transition_month = f"{months_apart(settings.cutoff_sql, start_sql)} - 2"
    next_band = overdue_band(f"last_day(add_months({start_sql}, month + 1))")
    return (
        filter_known_history(ledger)
        .where("due_date IS NOT NULL")
        .transform(
            derive,
            first_month=f"greatest(0, {months_apart('doc_date', start_sql)})",
            paid_month=f"IF({IS_PAID}, {months_apart('collection_date', start_sql)}, NULL)",
        )
        .transform(derive, last_month=f"least({last_transition_month}, paid_month - 1)")
        .transform(
            derive,
            month="explode(IF(first_month <= last_month, sequence(first_month, last_month), NULL))",
        )
        .transform(
            derive,
            from_band=overdue_band(f"last_day(add_months({start_sql}, month))"),
            to_band=f"IF(paid_month = month + 1, '{SETTLED}', {next_band})",
        )
        .groupBy("company", "from_band", "to_band")
        .agg(*aliased_columns(moves="count(*)", amount=total("amount")))
        .transform(
            derive,
            roll_rate=safe_divide(
                "amount", "sum(amount) OVER (PARTITION BY company, from_band)"
            ),
        )
    )


def project_recovery(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS, horizon_months: int = 12
) -> DataFrame:
    """Project each company's open balance month by month using the rates from :func:`compute_roll_rates`.

    This is a Markov chain over six states. The transition matrix fits in one row per company, so all
    months are computed in one expression. An aging bucket with no observed transitions keeps its balance.
    """
    open_balances = (
        _filter_invoiced_by_cutoff(ledger, settings)
        .where(f"{IS_OPEN} AND due_date IS NOT NULL")
        .transform(derive, band=overdue_band(settings.cutoff_sql))
        .groupBy("company")
        .agg(
            *aliased_columns(
                start=_build_state_array(
                    lambda state: f"double({total('amount', f'band = {state}')})"
                )
            )
        )
    )

    def build_rate_expr(source: str, target: str) -> str:
        observed_rate = (
            f"sum(IF(from_band = {source}, IF(to_band = {target}, roll_rate, 0), NULL))"
        )
        return f"coalesce({observed_rate}, {float(source == target)}D)"

    inflow_rates = _build_state_array(
        lambda target: _build_state_array(
            lambda source: build_rate_expr(source, target)
        )
    )
    transition_matrices = (
        compute_roll_rates(ledger, settings)
        .groupBy("company")
        .agg(*aliased_columns(inflows=inflow_rates))
    )

    def build_transition_expr(balances: str) -> str:
        inflow_amounts = f"zip_with({balances}, rates, (held, rate) -> held * rate)"
        return f"transform(inflows, rates -> aggregate({inflow_amounts}, 0D, (a, b) -> a + b))"

    paid_index = STATES.index(SETTLED)
    return (
        open_balances.join(transition_matrices, "company", "left")
        .transform(derive, months_ahead=f"explode(sequence(1, {horizon_months}))")
        .transform(
            derive,
            before=f"""aggregate(array_repeat(0, months_ahead - 1), start,
                                 (money, month) -> coalesce({build_transition_expr("money")}, money))""",
        )
        .transform(derive, after=f"coalesce({build_transition_expr('before')}, before)")
        .select(
            "company",
            "months_ahead",
            *aliased_columns(
                collected=" + ".join(
                    f"before[{i}] * coalesce(inflows[{paid_index}][{i}], 0)"
                    for i in range(paid_index)
                ),
                cumulative_collected=f"after[{paid_index}]",
                outstanding=" + ".join(f"after[{i}]" for i in range(paid_index)),
                over_90=f"after[{STATES.index(WORST_BAND)}]",
            ),
        )
    )


def _build_state_array(value: Callable[[str], str]) -> str:
    return f"array({', '.join(value(literal(state)) for state in STATES)})"


def _filter_invoiced_by_cutoff(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return rows with a known history dated up to the cutoff, with an ``is_collected`` flag as of that date."""
    invoiced = filter_known_history(ledger).where(f"doc_date <= {settings.cutoff_sql}")
    return derive(
        invoiced, is_collected=f"{IS_PAID} AND collection_date <= {settings.cutoff_sql}"
    )


def daily_open_balance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    start: date = REPORTING_START,
) -> DataFrame:
    """Report each company's daily receivables balance and days sales outstanding up to the cutoff."""
    return compute_daily_balances(read_ledger(spark, data_dir), start, settings.cutoff)


def collection_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how quickly each monthly invoice cohort is collected, as a collection triangle per company."""
    return build_collection_triangle(read_ledger(spark, data_dir), settings)


def payment_survival_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the probability that an invoice is still unpaid by age in days, treating open invoices as censored."""
    return estimate_survival_curves(read_ledger(spark, data_dir), settings)


def aging_roll_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how open balances move between aging buckets, or get paid, from one month end to the next."""
    return compute_roll_rates(read_ledger(spark, data_dir), settings)


def roll_rate_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report projected monthly collections and the remaining balance for open receivables of any age."""
    return project_recovery(read_ledger(spark, data_dir), settings)
