"""End-to-end weekly job: run both forecasts for one cutoff and publish their fourteen outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import month_start
from cashtide.functions.expressions import literal, aliased_columns
from cashtide.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from cashtide.operators.dashboards import build_planned_rows, summarise_weekly_by_source
from cashtide.operators.planning import billing_habits
from cashtide.operators.prediction import delay_profiles
from cashtide.operators.weekdays import weekday_profile, get_weekdays_from_profile
from cashtide.plans.forecast.receivables import publish_receivables
from cashtide.plans.forecast.revenue import publish_plan_forecast
from cashtide.plans.ingest.inputs import EmptyFeedError, prepare_exports
from cashtide.plans.ingest.loads import load_full_refresh
from cashtide.plans.series import RunSeries
from cashtide.schemas import ORGANISATION
from cashtide.session import run_concurrently, materialize, scratch_scope
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_forecast_inputs, read_table
from cashtide.sources.exports import read_export_files
from cashtide.sources.outputs import Outputs, PublishedOutput
from cashtide.sources.tables import create_empty_df

DASHBOARD_NAMES = ("receivables", "forecast", "final")
# Cutoffs for a series of releases, as week offsets from the current run's cutoff.
RELEASE_WEEKS = (-1, 0, 5)


def run_cash_forecast(
    ledger: DataFrame,
    plan: DataFrame,
    mapping: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    precomputed_profile: DataFrame | None = None,
    series: RunSeries | None = None,
) -> dict[str, PublishedOutput]:
    """Run both forecasts on cleaned inputs, write all outputs and return them as read back from storage.

    ``outputs`` provides the output directory and run time; ``settings`` provides the cutoff and the start of
    the delay history. Both forecasts share one weekday profile, which is computed from the ledger unless
    ``precomputed_profile`` is given. Publishing is all-or-nothing, so an interrupted run can safely be
    retried. A ``series`` computes the delay profiles once, and the billing habits once per month.
    """
    get_or_compute = (series or RunSeries()).stored
    month = month_start(settings.cutoff, 0)
    delays, habits, profile = run_concurrently(
        outputs.spark,
        lambda: get_or_compute("delays", partial(delay_profiles, ledger, settings)),
        lambda: get_or_compute(
            ("habits", month), partial(billing_habits, ledger, settings)
        ),
        lambda: (
            get_or_compute("weekdays", partial(weekday_profile, ledger))
            if precomputed_profile is None
            else precomputed_profile
        ),
    )
    weekdays = get_weekdays_from_profile(profile)
    with outputs.release() as staging:
        receivables_outputs, plan_outputs = run_concurrently(
            outputs.spark,
            partial(
                publish_receivables, ledger, profile, delays, staging, settings, series
            ),
            partial(
                publish_plan_forecast,
                plan,
                mapping,
                habits,
                weekdays,
                staging,
                settings,
                series,
            ),
        )
    return receivables_outputs | plan_outputs


def run_from_exports(
    lines: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
    series: RunSeries | None = None,
) -> dict[str, PublishedOutput]:
    """Run :func:`run_cash_forecast` on raw CSV export lines, quarantining invalid records.

    Extra columns in the exports are passed through to the invoice detail and the plan
    schedule. With ``strict``, raise ``EmptyFeedError`` if a feed has no valid records.
    """
    with outputs.release() as staging:
        ledger, plan, mapping, profile = prepare_exports(
            lines, staging, settings, strict, series
        )
        return run_cash_forecast(
            ledger, plan, mapping, staging, settings, profile, series
        )


def release_dashboards(
    lines: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    organisation_lines: DataFrame | None = None,
    series: RunSeries | None = None,
) -> dict[str, PublishedOutput]:
    """Run :func:`run_from_exports` in strict mode and publish all :data:`DASHBOARD_NAMES` plus ``quarantine``.

    No published location changes until every output is written, so dashboards and profiles always come from the
    same run. If a feed has no valid records, ``EmptyFeedError`` names it and the previous release is unchanged.
    Planned invoices are enriched with company and staff from the organisation export, if provided.
    """
    with scratch_scope(), outputs.release() as staging:
        published = run_from_exports(
            lines, staging, settings, strict=True, series=series
        )
        organisation = (
            None
            if organisation_lines is None
            else load_full_refresh(organisation_lines, ORGANISATION, staging)
        )
        planned = build_planned_rows(
            published["plan_forecast_records"].rows, organisation
        )
        combined = published["receivables_dashboard"].rows.unionByName(planned)
        published |= staging.publish(
            {"forecast_dashboard": planned, "final_dashboard": combined}
        )
    quarantine = outputs.table("quarantine")
    return published | {
        "quarantine": PublishedOutput(quarantine, quarantine.read().schema)
    }


def run_from_files(
    ledger_path: str,
    plan_path: str,
    mapping_path: str,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    organisation_path: str | None = None,
    multiline: bool = False,
) -> dict[str, PublishedOutput]:
    """Run :func:`release_dashboards` on CSV files, directories or globs; see :func:`read_export_files` for ``multiline``."""
    read_lines = partial(read_export_files, outputs.spark, multiline=multiline)
    lines = read_lines(
        {"ledger": ledger_path, "plan": plan_path, "mapping": mapping_path}
    )
    organisation_lines = (
        read_lines({ORGANISATION.name: organisation_path})
        if organisation_path
        else None
    )
    return release_dashboards(lines, outputs, settings, organisation_lines)


def summarise_outputs(
    spark: SparkSession, published: Mapping[str, PublishedOutput]
) -> DataFrame:
    """Compute control totals (row count and total amount) for each output in a single aggregation."""
    output_dfs = [
        output.rows.selectExpr(
            f"{literal(name)} AS output_name",
            f"{output.stamped} AS stamped",
            "true AS is_row",
            f"CAST({'amount' if 'amount' in output.schema.names else 'NULL'} AS {TOTAL_TYPE}) AS amount",
        )
        for name, output in published.items()
    ]
    # Add a placeholder row per output so that empty outputs still appear in the result.
    placeholder_rows = ", ".join(
        f"({literal(name)}, {output.stamped}, false, NULL)"
        for name, output in published.items()
    )
    return (
        reduce(DataFrame.union, [*output_dfs, spark.sql(f"VALUES {placeholder_rows}")])
        .groupBy("output_name", "stamped")
        .agg(*aliased_columns(row_count="count_if(is_row)", amount_total="sum(amount)"))
    )


def cash_forecast_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Run the full job on the source tables and return control totals for its fourteen outputs."""
    inputs = read_forecast_inputs(spark, data_dir, settings)
    return summarise_outputs(
        spark, run_cash_forecast(*inputs, outputs or Outputs(spark), settings)
    )


def cash_forecast_from_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Run the full job on raw CSV exports and return the weekly cash from both forecasts."""
    lines = read_table(spark, data_dir, "export_lines")
    published = run_from_exports(lines, outputs or Outputs(spark), settings)
    return summarise_weekly_by_source(
        published["predict_open_invoices"].rows, published["plan_forecast_records"].rows
    )


def dashboard_release(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
    weeks: Sequence[int] = RELEASE_WEEKS,
) -> DataFrame:
    """Release the dashboards for a series of cutoffs and return a log of the status and totals after each.

    Each cutoff requires a plan starting in its own month. A rejected release leaves the previous one in place.
    Inputs and profiles that do not depend on the cutoff are computed once and reused across releases.
    """
    lines, outputs, release_log = (
        read_table(spark, data_dir, "export_lines"),
        outputs or Outputs(spark),
        [],
    )
    with RunSeries() as series:
        for cutoff in (settings.cutoff + timedelta(weeks=offset) for offset in weeks):
            try:
                release_dashboards(
                    lines,
                    outputs,
                    replace(settings, cutoff=cutoff, plan_start=cutoff),
                    series=series,
                )
                status_cols = aliased_columns(
                    status="'published'", empty_feeds="string(NULL)"
                )
            except EmptyFeedError as exc:
                status_cols = aliased_columns(
                    status="'refused'", empty_feeds=literal(",".join(exc.feeds))
                )
            agg_cols = aliased_columns(
                row_count="count(*)",
                amount=total("amount"),
                first_pred_date="min(pred_date)",
            )
            summaries = (
                _read_released_dashboard(outputs, name).select(
                    *aliased_columns(cutoff=literal(cutoff), dashboard=literal(name)),
                    *status_cols,
                    *agg_cols,
                )
                for name in DASHBOARD_NAMES
            )
            release_log.append(materialize(reduce(DataFrame.union, summaries)))
    return reduce(DataFrame.union, release_log)


def _read_released_dashboard(outputs: Outputs, dashboard_name: str) -> DataFrame:
    table = outputs.table(f"{dashboard_name}_dashboard")
    return (
        table.read()
        if table.exists()
        else create_empty_df(outputs.spark, f"amount {AMOUNT_TYPE}, pred_date date")
    )
