"""Treasury reports on receivables and planned cash: dashboards, calendars and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import SATURDAY, WEEKDAYS, forecast_week
from cashtide.functions.expressions import derive, aliased_columns
from cashtide.functions.money import TOTAL_TYPE, total
from cashtide.operators.cleaning import STAFF_COLUMNS
from cashtide.operators.dashboards import (
    PLANNED_TYPE,
    RECEIVABLES_TYPE,
    filter_predicted,
    build_planned_rows,
    build_receivables_rows,
)
from cashtide.operators.ordering import fill_gaps
from cashtide.operators.planning import build_forecast_records, schedule_plan
from cashtide.operators.prediction import predict_aggregated_payments, predict_payments
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import (
    ForecastInputs,
    read_forecast_inputs,
    read_ledger,
    read_table,
)
from cashtide.sources.outputs import Outputs

HIERARCHY = ("company", "bu_leader", "collection_agent")

_AMOUNT_BY_TYPE = {
    "receivables_amount": total("amount", f"type = {RECEIVABLES_TYPE}"),
    "plan_amount": total("amount", f"type = {PLANNED_TYPE}"),
}


def build_planned_dashboard(
    inputs: ForecastInputs,
    settings: Settings = DEFAULT_SETTINGS,
    organisation: DataFrame | None = None,
) -> DataFrame:
    """Build dashboard rows from the plan forecast."""
    return build_planned_rows(
        build_forecast_records(schedule_plan(*inputs, settings), settings), organisation
    )


def build_full_dashboard(
    inputs: ForecastInputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build dashboard rows from the receivables and plan forecasts."""
    return build_receivables_rows(
        predict_payments(inputs.ledger, settings)
    ).unionByName(build_planned_dashboard(inputs, settings))


def build_cash_forecast(
    inputs: ForecastInputs,
    settings: Settings = DEFAULT_SETTINGS,
    organisation: DataFrame | None = None,
) -> DataFrame:
    """Union both forecasts in the dashboard schema for summing. Open invoices are pre-aggregated, with a blank ``ref_nbr``."""
    predictions = derive(
        predict_aggregated_payments(
            inputs.ledger, settings, also=("company_id", *STAFF_COLUMNS)
        ),
        ref_nbr="''",
    )
    return build_receivables_rows(predictions).unionByName(
        build_planned_dashboard(inputs, settings, organisation)
    )


def pivot_weekdays(predictions: DataFrame) -> DataFrame:
    """Pivot predicted amounts to one row per week and one column per working day. Empty cells are null."""
    weekday_exprs = {
        day_name.lower(): f"CAST(sum(IF(weekday(pred_date) = {day_index}, amount, NULL)) AS {TOTAL_TYPE})"
        for day_index, day_name in enumerate(WEEKDAYS[:SATURDAY])
    }
    return (
        filter_predicted(predictions)
        .groupBy("week")
        .agg(*aliased_columns(**weekday_exprs))
    )


def build_cash_outlook(
    dashboard: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum dashboard rows by week, filling gaps. The running total's unpartitioned window has only one row per week."""
    return (
        derive(dashboard, week=forecast_week("pred_date", settings.cutoff_sql))
        .groupBy("week")
        .agg(*aliased_columns(**_AMOUNT_BY_TYPE, total_amount=total("amount")))
        .transform(fill_gaps, [], "week")
        .selectExpr(
            "week",
            f"date_add({settings.cutoff_sql}, 7 * week - 6) AS week_start",
            *_AMOUNT_BY_TYPE,
            "total_amount",
            "sum(total_amount) OVER (ORDER BY week) AS cumulative_amount",
        )
    )


def roll_up(dashboard: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute weekly amounts and distinct customer counts at every level of :data:`HIERARCHY`.

    Rows are pre-aggregated per customer before being expanded into the four grouping sets.
    """
    grouping_sets = [
        [*HIERARCHY[:depth], "week"] for depth in range(len(HIERARCHY) + 1)
    ]
    depth_expr = " + ".join(f"1 - grouping({column})" for column in HIERARCHY)
    return (
        derive(
            dashboard,
            **{
                column: f"coalesce(upper({column}), 'NOT AVAILABLE')"
                for column in HIERARCHY
            },
            week=forecast_week("pred_date", settings.cutoff_sql),
        )
        .groupBy(*HIERARCHY, "week", "cust_id")
        .agg(*aliased_columns(**_AMOUNT_BY_TYPE))
        .groupingSets(grouping_sets, *HIERARCHY, "week")
        .agg(
            *aliased_columns(
                depth=depth_expr,
                **{name: f"sum({name})" for name in _AMOUNT_BY_TYPE},
                customers="count(DISTINCT cust_id)",
            )
        )
        .selectExpr("depth", *HIERARCHY, "week", *_AMOUNT_BY_TYPE, "customers")
    )


def forecast_dashboard_mapped(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Publish the plan forecast as a dashboard, with company and staff from the organisation table."""
    organisation = read_table(spark, data_dir, "org_mapping")
    dashboard = build_planned_dashboard(
        read_forecast_inputs(spark, data_dir, settings), settings, organisation
    )
    return (
        (outputs or Outputs(spark))
        .table("forecast_dashboard_mapped")
        .replace(dashboard)
    )


def combined_dashboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Publish ``forecast_dashboard`` (planned invoices) and ``final_dashboard`` (planned and open invoices)."""
    dashboard = build_full_dashboard(
        read_forecast_inputs(spark, data_dir, settings), settings
    )
    with (outputs or Outputs(spark)).release() as draft:
        final_output = draft.publish({"final_dashboard": dashboard})["final_dashboard"]
        draft.table("forecast_dashboard").write(
            final_output.rows.where(f"type = {PLANNED_TYPE}")
        )
    return final_output.rows


def week_weekday_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report predicted receivables pivoted by week and weekday, for daily cash planning."""
    return pivot_weekdays(
        predict_aggregated_payments(read_ledger(spark, data_dir), settings)
    )


def weekly_cash_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report receivables and planned cash for every week, with a running total."""
    return build_cash_outlook(
        build_cash_forecast(read_forecast_inputs(spark, data_dir, settings), settings),
        settings,
    )


def cash_by_organisation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report weekly receivables and planned cash per collection agent, business unit, company and group."""
    organisation = read_table(spark, data_dir, "org_mapping")
    return roll_up(
        build_cash_forecast(
            read_forecast_inputs(spark, data_dir, settings), settings, organisation
        ),
        settings,
    )
