"""Weekly forecast reruns on point-in-time snapshots of the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.money import total
from cashtide.operators.changes import get_ledger_as_of, build_ledger_timeline
from cashtide.operators.cleaning import (
    IS_OPEN,
    LEDGER_KEYS,
    STAFF_COLUMNS,
    clean_ledger,
)
from cashtide.operators.dashboards import filter_predicted, summarise_weekly_by_source
from cashtide.operators.planning import build_forecast_records, schedule_plan
from cashtide.operators.prediction import PaymentHabits, predict_payments
from cashtide.operators.timelines import VALIDITY_COLUMNS
from cashtide.plans.forecast.receivables import DETAIL_COLUMNS
from cashtide.session import (
    run_concurrently,
    list_folder,
    materialize,
    make_scratch_path,
    scratch_scope,
)
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_mapping, read_plan, read_table
from cashtide.sources.outputs import Outputs

# Open-invoice columns needed for prediction. doc_serial is included so its filter is pushed down to the scan.
_OPEN_COLUMNS = (
    "ref_nbr",
    *LEDGER_KEYS,
    *STAFF_COLUMNS,
    "doc_serial",
    "doc_date",
    "due_date",
    "amount",
    "status",
    *VALIDITY_COLUMNS,
)


class ForecastArchive:
    """Archive of forecast detail and weekly totals, with one folder per run, named by cutoff.

    Each attempt writes to its own numbered subfolder. The weekly totals are written last and act
    as the commit marker, so detail and totals always come from the same attempt.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def outputs(self, cutoff: date) -> Outputs | None:
        """Return the run's ``open_invoices``, ``planned_invoices`` and ``weekly``, or None if no attempt completed."""
        attempts = (
            self._attempt(cutoff, number)
            for number in range(self._attempts(cutoff), 0, -1)
        )
        return next(
            (outputs for outputs in attempts if outputs.table("weekly").exists()), None
        )

    def is_finished(self, cutoff: date) -> bool:
        """Return whether the run's latest attempt completed."""
        return self._attempt(cutoff, self._attempts(cutoff)).table("weekly").exists()

    def store(self, cutoff: date, detail: DataFrame, plan_records: DataFrame) -> None:
        """Archive both forecasts' rows for ``cutoff``, replacing only that run."""
        outputs = self._attempt(cutoff, self._attempts(cutoff) + 1)
        cutoff_filter = f"cutoff = {literal(cutoff)}"
        detail = detail.where(cutoff_filter).drop("cutoff")
        plan_records = plan_records.where(cutoff_filter).drop("cutoff")
        archived = outputs.publish(
            {"open_invoices": detail, "planned_invoices": plan_records}
        )
        weekly = summarise_weekly_by_source(
            archived["open_invoices"].rows, archived["planned_invoices"].rows
        )
        columns = (
            f"{literal(cutoff)} AS cutoff",
            "source",
            "week",
            "row_count",
            "amount",
        )
        outputs.table("weekly").replace(weekly.selectExpr(*columns))

    def complete(
        self,
        raw_ledger: DataFrame,
        updates: DataFrame,
        plan: DataFrame,
        mapping: DataFrame,
        cutoffs: Sequence[date],
        settings: Settings = DEFAULT_SETTINGS,
        repeat: Sequence[date] = (),
    ) -> DataFrame:
        """Run the cutoffs that are incomplete or listed in ``repeat``, and return weekly totals for all cutoffs.

        The runs share one ledger timeline, so a row valid at several cutoffs is aggregated and joined once.
        Each run then computes dates for its own rows and writes them directly to the archive.
        """
        if pending := [
            cutoff
            for cutoff in cutoffs
            if cutoff in repeat or not self.is_finished(cutoff)
        ]:
            with scratch_scope():
                timeline = clean_ledger(
                    build_ledger_timeline(raw_ledger, updates, pending)
                )
                run_settings = settings.on_timeline(pending)
                habits = PaymentHabits.learn(timeline, run_settings, run_settings.scope)
                habits = replace(habits, weekdays=materialize(habits.weekdays))
                detail, schedule = run_concurrently(
                    self.spark,
                    partial(
                        predict_payments,
                        timeline.select(*_OPEN_COLUMNS),
                        run_settings,
                        habits,
                        stored=True,
                    ),
                    partial(
                        schedule_plan,
                        timeline,
                        plan,
                        mapping,
                        run_settings,
                        habits.weekdays,
                    ),
                )
                forecasts = detail.selectExpr(
                    *DETAIL_COLUMNS, "cutoff"
                ), build_forecast_records(schedule, run_settings)
                run_concurrently(
                    self.spark,
                    *(partial(self.store, cutoff, *forecasts) for cutoff in pending),
                )
        return self.spark.read.parquet(
            *(self.outputs(cutoff).path("weekly") for cutoff in cutoffs)
        )

    def _attempts(self, cutoff: date) -> int:
        return max(
            map(
                int,
                filter(str.isdigit, list_folder(self.spark, f"{self.folder}/{cutoff}")),
            ),
            default=0,
        )

    def _attempt(self, cutoff: date, number: int) -> Outputs:
        return Outputs(self.spark, f"{self.folder}/{cutoff}/{number:06d}")


def explain_change(
    old_detail: DataFrame, new_detail: DataFrame, new_ledger: DataFrame
) -> DataFrame:
    """Compare two receivables forecasts per document and aggregate by the first matching change ``reason``."""
    columns = ("ref_nbr", "amount", "pred_date")
    tagged_sources = [
        filter_predicted(old_detail).selectExpr("'old' AS seen_in", *columns),
        filter_predicted(new_detail).selectExpr("'new' AS seen_in", *columns),
        new_ledger.where(IS_OPEN).selectExpr("'ledger'", "ref_nbr", "NULL", "NULL"),
    ]
    reason = """CASE WHEN ref_nbr IS NULL THEN 'no_reference'
                     WHEN old_date IS NULL THEN 'added'
                     WHEN NOT still_open THEN 'closed'
                     WHEN new_date IS NULL THEN 'dropped'
                     WHEN old_amount != new_amount THEN 'amount_changed'
                     WHEN new_date > old_date THEN 'later'
                     WHEN new_date < old_date THEN 'earlier'
                     ELSE 'same' END"""
    return (
        reduce(DataFrame.union, tagged_sources)
        .groupBy("ref_nbr")
        .agg(
            *aliased_columns(
                **{
                    f"{run}_amount": total("amount", f"seen_in = '{run}'")
                    for run in ("old", "new")
                },
                **{
                    f"{run}_date": f"min(IF(seen_in = '{run}', pred_date, NULL))"
                    for run in ("old", "new")
                },
                still_open="bool_or(seen_in = 'ledger')",
            )
        )
        .where("old_date IS NOT NULL OR new_date IS NOT NULL")
        .transform(derive, reason=reason)
        .groupBy("reason")
        .agg(
            *aliased_columns(
                documents="count(*)",
                old_amount="sum(old_amount)",
                new_amount="sum(new_amount)",
            )
        )
    )


def _read_ledger_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "invoice_ledger"), read_table(
        spark, data_dir, "ledger_updates"
    )


def forecast_roll_forward(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    runs: int = 4,
    repeat: Sequence[date] = (),
) -> DataFrame:
    """Archive both forecasts for the cutoff and the following weeks; return their weekly totals.

    Completed runs are reused unless their cutoffs are listed in ``repeat``.
    """
    cutoffs = [
        settings.cutoff + timedelta(weeks=week_offset) for week_offset in range(runs)
    ]
    plan = read_plan(spark, data_dir, settings)
    mapping = read_mapping(spark, data_dir)
    archive = ForecastArchive(spark, folder or make_scratch_path(spark, "archive"))
    return archive.complete(
        *_read_ledger_and_feed(spark, data_dir),
        plan,
        mapping,
        cutoffs,
        settings,
        repeat,
    )


def forecast_change_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise receivables forecast changes between the cutoff and one week later, by reason."""
    cutoffs = [settings.cutoff, settings.cutoff + timedelta(weeks=1)]
    timeline = build_ledger_timeline(*_read_ledger_and_feed(spark, data_dir), cutoffs)
    predictions = predict_payments(
        clean_ledger(timeline), settings.on_timeline(cutoffs)
    )
    details = materialize(
        predictions.select("cutoff", "ref_nbr", "amount", "pred_date")
    )
    old_detail, new_detail = (
        details.where(f"cutoff = {literal(cutoff)}") for cutoff in cutoffs
    )
    return explain_change(
        old_detail, new_detail, clean_ledger(get_ledger_as_of(timeline, cutoffs[1:]))
    )
