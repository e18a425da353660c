"""Uncertainty estimates for the receivables forecast.

Instead of a single predicted date, each open invoice gets one equally likely outcome per historical
payment of its account: its document date plus that payment's delay. Outcomes on or before the cutoff
are excluded, since the invoice is still open. Invoices are never joined directly to payments: both
sides are pre-aggregated by day, so an account's join size is bounded by its date range, not its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import forecast_week
from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.operators.cleaning import ACCOUNT_KEY
from cashtide.operators.joins import lookup
from cashtide.operators.ordering import repeat_rows
from cashtide.operators.prediction import get_known_delays, open_invoices
from cashtide.session import materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger

QUANTILES = {"cash_p10": 0.1, "cash_p50": 0.5, "cash_p90": 0.9}

# With this many trials, the cumulative probability at a sampled quantile has a standard error under 0.008.
NUM_TRIALS = 4000
# Use the normal approximation for small invoices only where the Berry-Esseen bound, with
# Shevtsova's constant, keeps the CDF error within this threshold.
MAX_NORMAL_ERROR = 0.02
BERRY_ESSEEN_CONSTANT = 0.56

_INVOICE_DAY_KEY = (*ACCOUNT_KEY, "doc_date")


def count_payment_outcomes(
    invoice_days: DataFrame, ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each possible payment ``week`` with a count of ``outcomes``, per account, document date and delay."""
    delay_counts = (
        derive(get_known_delays(ledger, settings), delay="int(floor(dso_days))")
        .groupBy(*ACCOUNT_KEY, "delay")
        .agg(*aliased_columns(outcomes="count(*)"))
    )
    week_expr = forecast_week("date_add(doc_date, delay)", settings.cutoff_sql)
    return derive(
        invoice_days.join(delay_counts, list(ACCOUNT_KEY)), week=week_expr
    ).where("week > 0")


def expected_cash(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the expected count and amount of invoices paid per week, and the amount's standard deviation."""
    agg_exprs = {
        "invoices": "count(*)",
        "money": "double(sum(amount))",
        "squares": "sum(pow(amount, 2))",
    }
    daily_totals = (
        open_invoices(ledger, settings)
        .groupBy(*_INVOICE_DAY_KEY)
        .agg(*aliased_columns(**agg_exprs))
    )
    probability_expr = (
        f"outcomes / sum(outcomes) OVER (PARTITION BY {', '.join(_INVOICE_DAY_KEY)})"
    )
    return (
        count_payment_outcomes(daily_totals, ledger, settings)
        .groupBy(*_INVOICE_DAY_KEY, *agg_exprs, "week")
        .agg(*aliased_columns(outcomes="sum(outcomes)"))
        .transform(derive, chance=probability_expr)
        .groupBy("week")
        .agg(
            *aliased_columns(
                expected_invoices="sum(invoices * chance)",
                expected_amount="sum(money * chance)",
                stddev_amount="sqrt(sum(squares * chance * (1 - chance)))",
            )
        )
    )


def estimate_cumulative_cash_quantiles(
    ledger: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    num_weeks: int = 13,
    num_trials: int = NUM_TRIALS,
) -> DataFrame:
    """Return the exact mean and three estimated quantiles of cumulative cash at the end of each week.

    Payments are assumed independent. A few large invoices make the total non-normal, so they use Monte
    Carlo simulation; the many small ones use a normal approximation, which covers more of the ledger
    as it grows. Random draws are hash-based, so the result does not depend on partitioning or retries.
    """
    probabilities = _compute_payment_probabilities(ledger, settings, num_weeks)
    class_moments = materialize(_compute_size_class_moments(probabilities))
    to_simulate = lookup(
        probabilities,
        class_moments.where("NOT is_normal"),
        ["week", "size_class"],
        "semi",
    )
    simulated_payments = _simulate_payments(to_simulate, num_weeks, num_trials)

    all_weeks = ledger.sparkSession.range(1, num_weeks + 1, numPartitions=1).selectExpr(
        "int(id) AS week"
    )
    weekly_moments = (
        all_weeks.unionByName(class_moments, allowMissingColumns=True)
        .groupBy("week")
        .agg(
            *aliased_columns(
                expected="coalesce(sum(mean), 0)",
                baseline="coalesce(sum(IF(is_normal, mean, 0)), 0)",
                spread="sqrt(sum(IF(is_normal, variance, 0)))",
            )
        )
    )
    gaussian_expr = f"sqrt(-2 * ln({_draw_uniform('trial, 1')})) * cos(2 * pi() * {_draw_uniform('trial, 2')})"
    quantile_exprs = {
        name: f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY cents) / 100"
        for name, fraction in QUANTILES.items()
    }
    return (
        derive(weekly_moments, trial=f"explode(sequence(1, {num_trials}))")
        .join(simulated_payments, ["week", "trial"], "left")
        .transform(
            derive,
            cents=f"rint(baseline + coalesce(paid, 0) + spread * {gaussian_expr})",
        )
        .groupBy("week")
        .agg(*aliased_columns(expected_cash="max(expected) / 100", **quantile_exprs))
    )


def _draw_uniform(seeds: str) -> str:
    """Build a SQL expression for a deterministic uniform sample from the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({seeds}), 12) + 0.5D) * {literal(2.0**-52)})"


def _compute_payment_probabilities(
    ledger: DataFrame, settings: Settings, num_weeks: int
) -> DataFrame:
    """Return the cumulative payment probability (``chance``) per week and group of identical invoices.

    Each row also has the invoice amount in ``cents`` and the group size in ``copies``.
    """
    invoices = open_invoices(ledger, settings)
    cdf_exprs = (
        f"sum(IF(week <= {week}, outcomes, 0)) / sum(outcomes)"
        for week in range(1, num_weeks + 1)
    )
    payment_cdfs = (
        count_payment_outcomes(
            invoices.select(*_INVOICE_DAY_KEY).distinct(), ledger, settings
        )
        .groupBy(*_INVOICE_DAY_KEY)
        .agg(*aliased_columns(chances=f"array({', '.join(cdf_exprs)})"))
    )
    invoice_groups = invoices.groupBy(*_INVOICE_DAY_KEY, "amount").agg(
        *aliased_columns(copies="count(*)")
    )
    probabilities = lookup(
        invoice_groups, payment_cdfs, _INVOICE_DAY_KEY, "inner"
    ).selectExpr(
        f"xxhash64({', '.join(_INVOICE_DAY_KEY)}, amount) AS seed",
        "double(amount * 100) AS cents",
        "int(floor(4 * log2(amount))) AS size_class",
        "copies",
        "chances",
    )
    by_week = materialize(probabilities).selectExpr(
        "*", "posexplode(chances) AS (week, chance)"
    )
    return derive(by_week, week="week + 1").drop("chances")


def _compute_size_class_moments(probabilities: DataFrame) -> DataFrame:
    """Compute moments per week and size class, setting ``is_normal`` up to the largest class within the error bound."""
    count_variance = "copies * chance * (1 - chance)"
    window = "OVER (PARTITION BY week ORDER BY size_class)"
    error_bound = f"{BERRY_ESSEEN_CONSTANT} * try_divide(sum(third_moment) {window}, pow(sum(variance) {window}, 1.5))"
    is_normal_expr = "bool_or(fits) OVER (PARTITION BY week ORDER BY size_class DESC)"
    return (
        probabilities.groupBy("week", "size_class")
        .agg(
            *aliased_columns(
                mean="sum(copies * cents * chance)",
                variance=f"sum({count_variance} * cents * cents)",
                third_moment=f"sum({count_variance} * pow(cents, 3) * (1 - 2 * chance * (1 - chance)))",
            )
        )
        .transform(derive, fits=f"coalesce({error_bound} <= {MAX_NORMAL_ERROR}, false)")
        .transform(derive, is_normal=is_normal_expr)
    )


def _simulate_payments(
    probabilities: DataFrame, num_weeks: int, num_trials: int
) -> DataFrame:
    """Simulate cumulative cents ``paid`` per week and trial. All weeks share one draw per invoice and trial."""
    week_columns = {f"by_week_{week}": week for week in range(1, num_weeks + 1)}
    invoices = probabilities.groupBy("seed", "cents", "copies").agg(
        *aliased_columns(
            **{
                column: f"max(IF(week = {week}, chance, 0))"
                for column, week in week_columns.items()
            }
        )
    )
    return (
        repeat_rows(invoices, "copies", "copy")
        .transform(
            derive,
            seed="xxhash64(seed, copy)",
            trial=f"explode(sequence(1, {num_trials}))",
        )
        .transform(derive, draw=_draw_uniform("seed, trial"))
        .groupBy("trial")
        .agg(
            *aliased_columns(
                **{
                    column: f"sum(IF(draw < {column}, cents, 0))"
                    for column in week_columns
                }
            )
        )
        .selectExpr(
            "trial", f"posexplode(array({', '.join(week_columns)})) AS (week, paid)"
        )
        .transform(derive, week="week + 1")
    )


def expected_weekly_cash(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate weekly cash and its uncertainty from each customer's full delay history."""
    return expected_cash(read_ledger(spark, data_dir), settings)


def weekly_cash_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate P10, P50 and P90 of cumulative cash received for each of the next 13 weeks."""
    return estimate_cumulative_cash_quantiles(read_ledger(spark, data_dir), settings)
