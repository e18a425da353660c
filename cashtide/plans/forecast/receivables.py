"""Receivables forecast: expected weekly cash from open invoices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators.cleaning import (
    ACCOUNT_KEY,
    LEDGER_KEYS,
    STAFF_COLUMNS,
    with_date_parts,
)
from cashtide.operators.dashboards import (
    build_receivables_rows,
    sum_receivables_by_week,
)
from cashtide.operators.prediction import (
    PaymentHabits,
    build_candidate_delays,
    delay_profiles,
    predict_payments,
)
from cashtide.operators.statistics import select_grain
from cashtide.operators.weekdays import weekday_profile, get_weekdays_from_profile
from cashtide.plans.profiles.habits import split_profiles_by_grain
from cashtide.plans.series import RunSeries
from cashtide.session import run_concurrently, materialize_all, materialized
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger
from cashtide.sources.exports import unpack_extra_columns
from cashtide.sources.outputs import Outputs, PublishedOutput

DETAIL_COLUMNS = (
    "ref_nbr",
    *LEDGER_KEYS,
    *STAFF_COLUMNS,
    "doc_date",
    "due_date",
    "amount",
    "age_days",
    "pred_date",
    "no_history_pred",
    "pred_weekday",
    "days_out",
    "week",
)


def publish_receivables(
    ledger: DataFrame,
    weekdays: DataFrame,
    delays: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    series: RunSeries | None = None,
) -> dict[str, PublishedOutput]:
    """Predict payment dates for a cleaned ledger's open invoices and publish the nine receivables outputs.

    ``weekdays`` and ``delays`` are the ledger's weekday profile and delay profiles. They are read several
    times, so they should be materialized. They do not depend on the cutoff, so the six profile outputs
    are reused if an earlier run in the ``series`` has written them.
    """
    series = series or RunSeries()
    candidate_delays = build_candidate_delays(
        select_grain(delays, ACCOUNT_KEY), settings
    )
    habits = PaymentHabits(candidate_delays, get_weekdays_from_profile(weekdays))

    def publish_profiles(staging: Outputs) -> dict[str, PublishedOutput]:
        if not series.profiles:
            series.profiles = staging.publish(
                csv={"weekday_profile": weekdays, **split_profiles_by_grain(delays)}
            )
        return series.profiles

    def publish_predictions(staging: Outputs) -> dict[str, PublishedOutput]:
        with materialized(predict_payments(ledger, settings, habits)) as invoice_detail:
            return staging.publish(
                tables={
                    "receivables_dashboard": build_receivables_rows(invoice_detail)
                },
                stamped_csv={
                    "predict_open_invoices": unpack_extra_columns(
                        with_date_parts(invoice_detail), ledger
                    ),
                    "receivables_forecast": sum_receivables_by_week(
                        invoice_detail
                    ).orderBy("week"),
                },
            )

    with outputs.release() as staging:
        tasks = (
            partial(publish, staging)
            for publish in (publish_profiles, publish_predictions)
        )
        profiles, predictions = run_concurrently(outputs.spark, *tasks)
    return profiles | predictions


def receivables_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Forecast weekly cash from open invoices, and write the profiles, detail, weekly totals and dashboard."""
    ledger = read_ledger(spark, data_dir)
    weekdays, delays = materialize_all(
        weekday_profile(ledger), delay_profiles(ledger, settings)
    )
    published = publish_receivables(
        ledger, weekdays, delays, outputs or Outputs(spark), settings
    )
    return published["receivables_forecast"].rows


def predict_open_invoices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each open invoice's payment date and week from the customer's delays and preferred weekdays."""
    return predict_payments(read_ledger(spark, data_dir), settings).selectExpr(
        *DETAIL_COLUMNS
    )


def receivables_dashboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Publish the dashboard table of open invoices that have a predicted date."""
    dashboard = build_receivables_rows(
        predict_payments(read_ledger(spark, data_dir), settings)
    )
    return (outputs or Outputs(spark)).table("receivables_dashboard").replace(dashboard)
