"""Plan forecast: expected weekly cash from planned revenue that has not been invoiced yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import month_start
from cashtide.operators.dashboards import sum_plan_by_week
from cashtide.operators.planning import (
    SCHEDULE_COLUMNS,
    billing_habits,
    date_invoices,
    build_expected_invoices,
    build_forecast_records,
    schedule_plan,
    compute_trailing_delays,
    compute_trailing_invoice_days,
)
from cashtide.operators.weekdays import get_preferred_weekdays
from cashtide.plans.series import RunSeries
from cashtide.session import materialize_all, scratch_scope
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_forecast_inputs
from cashtide.sources.exports import unpack_extra_columns
from cashtide.sources.outputs import Outputs, PublishedOutput


def publish_plan_forecast(
    plan: DataFrame,
    mapping: DataFrame,
    habits: DataFrame,
    weekdays: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    series: RunSeries | None = None,
) -> dict[str, PublishedOutput]:
    """Build the invoice schedule for a normalised plan and write the five plan outputs with the run timestamp.

    ``habits`` and ``weekdays`` are the ledger's billing habits and preferred weekdays. ``habits`` is read
    several times, so it should be materialized. Runs of a ``series`` in the same month reuse the schedule.
    """
    with scratch_scope():
        schedule = (series or RunSeries()).stored(
            (
                "schedule",
                month_start(settings.cutoff, 0),
                month_start(settings.plan_start, 0),
            ),
            lambda: date_invoices(
                build_expected_invoices(plan, mapping, habits, weekdays, settings),
                settings,
            ),
        )
        records = build_forecast_records(schedule, settings)
        return outputs.publish(
            stamped_csv={
                "trailing_mean_dso": compute_trailing_delays(habits),
                "trailing_invoice_day": compute_trailing_invoice_days(habits),
                "plan_invoice_schedule": unpack_extra_columns(schedule, plan, mapping),
                "plan_forecast_records": records,
                "plan_cash_forecast": sum_plan_by_week(records).orderBy("week"),
            }
        )


def plan_cash_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Forecast weekly cash from planned revenue, and write the billing habits, schedule, records and totals."""
    ledger, plan, mapping = read_forecast_inputs(spark, data_dir, settings)
    habits, weekdays = materialize_all(
        billing_habits(ledger, settings), get_preferred_weekdays(ledger)
    )
    published = publish_plan_forecast(
        plan, mapping, habits, weekdays, outputs or Outputs(spark), settings
    )
    return published["plan_cash_forecast"].rows


def plan_invoice_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Expand each plan row into monthly invoices, with invoice and payment dates from recent customer history."""
    return schedule_plan(
        *read_forecast_inputs(spark, data_dir, settings), settings
    ).selectExpr(*SCHEDULE_COLUMNS)


def plan_forecast_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Write the plan's future invoices to CSV with their predicted payment date and week, and return them."""
    records = build_forecast_records(
        schedule_plan(*read_forecast_inputs(spark, data_dir, settings), settings),
        settings,
    )
    return (
        (outputs or Outputs(spark))
        .stamped_csv("plan_forecast_records")
        .replace(records)
    )
