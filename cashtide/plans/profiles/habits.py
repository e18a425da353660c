"""Per-customer profile tables used by the forecasts, exposed for inspection and downstream tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import derive
from cashtide.functions.ladders import (
    candidates,
    thin_by_gap,
    thin_by_ratio,
    round_days,
)
from cashtide.operators import weekdays
from cashtide.operators.cleaning import (
    ACCOUNT_KEY,
    IS_PAID,
    STAFF_COLUMNS,
    get_delay_history,
)
from cashtide.operators.planning import (
    billing_habits,
    compute_trailing_delays,
    compute_trailing_invoice_days,
)
from cashtide.operators.prediction import (
    DELAY_GRAINS,
    delay_profiles,
    compute_delay_statistics,
)
from cashtide.operators.statistics import select_grain, describe, grain_name
from cashtide.session import materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger
from cashtide.sources.outputs import Outputs


def split_profiles_by_grain(profiles: DataFrame) -> dict[str, DataFrame]:
    """Split the delay profiles into one DataFrame per grain, keyed by output name."""
    return {
        f"dso_{grain_name(grain)}": select_grain(profiles, grain)
        for grain in DELAY_GRAINS
    }


def explode_candidate_delays(statistics: DataFrame, ladder: str) -> DataFrame:
    """Explode ``ladder``, an array expression over delay statistics, into one row per account and candidate delay."""
    delays = statistics.selectExpr(
        *ACCOUNT_KEY, f"posexplode({ladder}) AS (rung, delay_days)"
    )
    return derive(delays, rung="rung + 1")


def weekday_profile(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Compute each customer's payment counts, delays, shares and ranks by weekday, and write them as CSV."""
    profile = weekdays.weekday_profile(read_ledger(spark, data_dir))
    return (outputs or Outputs(spark)).csv("weekday_profile").replace(profile)


def dso_profiles_all_grains(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Compute sixteen exact payment delay statistics at five grains, and write each grain as CSV."""
    profiles = materialize(delay_profiles(read_ledger(spark, data_dir), settings))
    (outputs or Outputs(spark)).publish(csv=split_profiles_by_grain(profiles))
    return profiles


def agent_delay_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = STAFF_COLUMNS,
    metric: str = "days_to_pay",
) -> DataFrame:
    """Compare collection agents on the sixteen statistics of the days from invoice to payment.

    Accepts any grouping ``keys`` and numeric ``metric`` from the cleaned ledger; rows with a null key
    are dropped. The history starts at ``settings.history_start``.
    """
    history = get_delay_history(read_ledger(spark, data_dir), settings.history_start)
    return describe(history.dropna(subset=list(keys)), keys, metric)


def candidate_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's candidate delays and their offsets in days from the invoice date."""
    statistics = compute_delay_statistics(read_ledger(spark, data_dir), settings)
    delays = explode_candidate_delays(
        statistics, thin_by_gap(candidates(), settings.gap_days)
    )
    return derive(delays, offset_days=round_days(f"delay_days - {settings.lead_days}"))


def candidate_delays_by_ratio(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    ratio: float = 0.5,
) -> DataFrame:
    """Return each account's candidate delays spaced by a minimum ratio, which suits slow payers better."""
    statistics = compute_delay_statistics(read_ledger(spark, data_dir), settings)
    return explode_candidate_delays(statistics, thin_by_ratio(candidates(), ratio))


def trailing_mean_dso(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's mean payment delay over its own last 90 days of paid invoices."""
    return compute_trailing_delays(
        billing_habits(read_ledger(spark, data_dir).where(IS_PAID), settings)
    )


def trailing_invoice_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's mean invoice day of month over its last 90 days in closed months."""
    return compute_trailing_invoice_days(
        billing_habits(read_ledger(spark, data_dir), settings)
    )
