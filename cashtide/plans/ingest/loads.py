"""Validation and loading of CSV exports into typed tables. Rejected records are quarantined."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import months_apart
from cashtide.functions.expressions import literal, aliased_columns
from cashtide.operators.joins import lookup
from cashtide.operators.ordering import running_total
from cashtide.operators.planning import unpivot_months
from cashtide.schemas import BILLING_KEY, LEDGER, MAPPING, Feed, Field, plan_feed
from cashtide.session import run_concurrently
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_table
from cashtide.sources.exports import (
    POSITION_COLUMNS,
    REJECT_REASONS,
    ValidatedExports,
    filter_feed,
    read_export_files,
)
from cashtide.sources.outputs import Outputs
from cashtide.sources.tables import Table


def check_files(lines: DataFrame, feeds: Sequence[Feed], outputs: Outputs) -> DataFrame:
    """Quarantine invalid records and count each file's records by validation result.

    Reject counts are read from the written quarantine table, so lines are parsed only once.
    """
    exports = ValidatedExports(lines, feeds)
    quarantine = outputs.table("quarantine").replace(exports.rejected())
    reject_counts = quarantine.groupBy("file_name").agg(
        *aliased_columns(
            rejects="count(*)",
            **{reason: f"count_if(reason = '{reason}')" for reason in REJECT_REASONS},
        )
    )
    return lookup(exports.layouts, reject_counts, ["file_name"]).selectExpr(
        "file_name",
        "feed",
        "records",
        "records - coalesce(rejects, 0) AS accepted",
        *(f"coalesce({reason}, 0) AS {reason}" for reason in REJECT_REASONS),
    )


def load_ledger(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Append ledger exports to the typed ledger table and return it. Files already loaded are skipped."""
    ledger = outputs.log("ledger")
    with ValidatedExports(filter_feed(lines, LEDGER), [LEDGER]) as exports:
        run_concurrently(
            outputs.spark,
            partial(_append_new_files, ledger, exports.accepted(LEDGER)),
            partial(
                _append_new_files, outputs.log("ledger_quarantine"), exports.rejected()
            ),
        )
    return ledger.read()


def load_ledger_files(
    path: str, outputs: Outputs, note_header: str = "Note"
) -> DataFrame:
    """Append the ledger CSV files at ``path`` to ``noted_ledger`` and return it. Quoted fields may be multiline.

    The table has ``file_name``, ``record_no`` (1-based over each file's loaded records), ``note`` (from the
    ``note_header`` column) and the ledger columns. Files already loaded are skipped. A rejected record
    is written to ``noted_ledger_quarantine`` with all its lines, under its starting line number.
    """
    ledger = outputs.log("noted_ledger")
    with ValidatedExports(
        read_export_files(outputs.spark, {LEDGER.name: path}, multiline=True), [LEDGER]
    ) as exports:
        accepted = exports.accepted(LEDGER, optional=[Field(note_header, "note")])
        numbered = running_total(accepted, ["file_name"], ["line_no"], "1", "record_no")
        run_concurrently(
            outputs.spark,
            partial(
                _append_new_files,
                ledger,
                numbered.select("file_name", "record_no", "note", *LEDGER.columns),
            ),
            partial(
                _append_new_files,
                outputs.log("noted_ledger_quarantine"),
                exports.rejected(),
            ),
        )
    return ledger.read()


def load_plan(
    lines: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    month_headers: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the plan table with one row per exported plan line and month, and return it.

    ``month_headers`` lists the column headers of consecutive months starting at ``settings.plan_start``.
    """
    if month_headers is not None:
        settings = replace(settings, plan_months=len(month_headers))
    feed = plan_feed(settings, month_headers)
    month_offset = months_apart("plan_month", literal(settings.plan_start))
    with ValidatedExports(filter_feed(lines, feed), [feed]) as exports:
        monthly_plan = unpivot_months(exports.accepted(feed), settings).selectExpr(
            *POSITION_COLUMNS,
            f"{month_offset} AS month_offset",
            "plan_month",
            *BILLING_KEY,
            "amount",
        )
        return outputs.publish(
            {"plan": monthly_plan, "plan_quarantine": exports.rejected()}
        )["plan"].rows


def load_full_refresh(lines: DataFrame, feed: Feed, outputs: Outputs) -> DataFrame:
    """Overwrite and return the table for a feed that is always exported in full, such as the mapping."""
    with ValidatedExports(filter_feed(lines, feed), [feed]) as exports:
        tables = {
            feed.name: exports.accepted(feed),
            f"{feed.name}_quarantine": exports.rejected(),
        }
        return outputs.publish(tables)[feed.name].rows


def _append_new_files(table: Table, records: DataFrame) -> None:
    """Append records from files that are not yet in ``table``.

    Each table tracks its own loaded files, so a failure between two tables' writes is safe to retry.
    """
    if table.exists():
        records = lookup(
            records, table.read().select("file_name").distinct(), ["file_name"], "anti"
        )
    table.append(records)


def export_file_check(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Validate every CSV export and return each file's accepted count and rejected counts by reason."""
    lines = read_table(spark, data_dir, "export_lines")
    return check_files(
        lines, [LEDGER, plan_feed(settings), MAPPING], outputs or Outputs(spark)
    )


def ledger_csv_ingest(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Load ledger exports with different layouts into one typed table, matching columns by header."""
    return load_ledger(
        read_table(spark, data_dir, "export_lines"), outputs or Outputs(spark)
    )


def plan_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
    month_headers: Sequence[str] | None = None,
) -> DataFrame:
    """Load the wide revenue plan exports, unpivoted to one row per plan line and month."""
    lines = read_table(spark, data_dir, "export_lines")
    return load_plan(lines, outputs or Outputs(spark), settings, month_headers)


def mapping_csv_ingest(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Load the manually maintained customer mapping without normalising ids or names."""
    return load_full_refresh(
        read_table(spark, data_dir, "export_lines"), MAPPING, outputs or Outputs(spark)
    )
