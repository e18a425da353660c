"""Preparation of the cleaned inputs shared by both forecasts."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import literal, aliased_columns
from cashtide.functions.money import TOTAL_TYPE, total
from cashtide.operators import cleaning
from cashtide.operators.planning import map_customers
from cashtide.operators.weekdays import weekday_profile
from cashtide.plans.series import RunSeries
from cashtide.schemas import LEDGER, MAPPING, Feed, plan_feed
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, read_mapping, read_plan, read_table
from cashtide.sources.exports import (
    ValidatedExports,
    first_lines,
    filter_feed,
    exclude_feed,
)
from cashtide.sources.outputs import Outputs, PublishedOutput


class PreparedInputs(NamedTuple):
    """The cleaned ledger, the normalised plan and mapping, and the ledger's weekday profile."""

    ledger: DataFrame
    plan: DataFrame
    mapping: DataFrame
    weekday_profile: DataFrame


class EmptyFeedError(ValueError):
    """Raised to abort a run when the listed ``feeds`` have no valid records."""

    def __init__(self, feeds: list[str], quarantine: str) -> None:
        super().__init__(
            f"No usable record in: {', '.join(feeds)}. The rejected records are in {quarantine}"
        )
        self.feeds = feeds


def prepare_exports(
    lines: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
    series: RunSeries | None = None,
) -> PreparedInputs:
    """Parse, clean and persist the three feeds so that downstream stages do not reparse the CSV.

    Overwrites the previous run's ``prepared/<name>`` and ``quarantine`` tables. With ``strict``, a
    feed with no accepted records raises :class:`EmptyFeedError` instead, and only
    ``refused_quarantine`` is written. Tables written by an earlier run in the ``series`` are reused:
    only the plan is reparsed, and only if different plan months are needed.
    """
    series, feed = series or RunSeries(), plan_feed(settings)
    if feed != series.plan_feed:
        series.prepared |= _store_feeds(lines, feed, outputs, strict, series)
        series.plan_feed = feed
    ledger, plan, mapping = (
        series.prepared[f"prepared/{name}"].rows
        for name in ("ledger", "plan", "mapping")
    )
    if "prepared/weekday_profile" not in series.prepared:
        series.prepared |= outputs.publish(
            {"prepared/weekday_profile": weekday_profile(ledger)}
        )
    return PreparedInputs(
        ledger, plan, mapping, series.prepared["prepared/weekday_profile"].rows
    )


def _store_feeds(
    lines: DataFrame, plan: Feed, outputs: Outputs, strict: bool, series: RunSeries
) -> dict[str, PublishedOutput]:
    headers = series.stored("headers", partial(first_lines, lines))
    transforms = {
        LEDGER: lambda raw_df: cleaning.with_date_parts(cleaning.clean_ledger(raw_df)),
        plan: cleaning.normalise_plan,
        MAPPING: cleaning.normalise_mapping,
    }
    if series.prepared:
        lines, transforms = filter_feed(lines, plan), {plan: transforms[plan]}
    with ValidatedExports(lines, list(transforms), headers) as exports:
        rejected = exports.rejected()
        if series.prepared:
            rejected = rejected.unionByName(
                exclude_feed(series.prepared["quarantine"].rows, plan)
            )
        if strict and (
            empty_feeds := sorted(
                {feed.name for feed in transforms} - exports.feeds_with_records()
            )
        ):
            quarantine_table = outputs.immediate().table("refused_quarantine")
            quarantine_table.write(rejected)
            raise EmptyFeedError(empty_feeds, quarantine_table.path)
        tables = {
            f"prepared/{feed.name}": transform(
                exports.accepted(feed, keep=(), extras=True)
            )
            for feed, transform in transforms.items()
        }
        return outputs.publish({**tables, "quarantine": rejected})


def summarise_inputs(
    inputs: PreparedInputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return control totals per prepared table: row count, distinct id and name counts, and total amount."""
    customer_columns = ("cust_id", "customer_name")
    exprs_by_table = {
        "ledger": (*customer_columns, total("amount")),
        "plan": (
            "unique_id",
            "customer_name1",
            " + ".join(map(total, settings.plan_columns)),
        ),
        "mapping": (*customer_columns, "NULL"),
        "weekday_profile": (*customer_columns, "NULL"),
    }
    summaries = (
        getattr(inputs, table).select(
            *aliased_columns(
                table_name=literal(table),
                row_count="count(*)",
                distinct_ids=f"count(DISTINCT {id_column})",
                distinct_names=f"count(DISTINCT {name_column})",
                amount_total=f"CAST({amount_expr} AS {TOTAL_TYPE})",
            )
        )
        for table, (id_column, name_column, amount_expr) in exprs_by_table.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def prepare_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Write the four forecast input tables from the CSV feeds and return control totals."""
    lines = read_table(spark, data_dir, "export_lines")
    return summarise_inputs(
        prepare_exports(lines, outputs or Outputs(spark), settings), settings
    )


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive-amount ledger rows with normalised keys, parsed dates, date parts and day intervals."""
    return cleaning.with_date_parts(read_ledger(spark, data_dir))


def map_plan_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each revenue plan row to its ledger customer by billing key."""
    return map_customers(
        read_plan(spark, data_dir, settings), read_mapping(spark, data_dir)
    )
