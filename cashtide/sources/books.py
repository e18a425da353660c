"""Readers for the accounting data, stored in a folder with one Parquet file or dataset per input table."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.business_days import BusinessCalendar
from cashtide.functions.expressions import literal
from cashtide.operators.cleaning import clean_ledger, normalise_mapping, normalise_plan
from cashtide.schemas import TABLE_SCHEMAS, plan_feed
from cashtide.settings import DEFAULT_SETTINGS, Settings

# Approximate micro-batch size when processing a backlog. This also caps the data per batch for a skewed key.
MAX_BYTES_PER_BATCH = 4 * 1024**3


class ForecastInputs(NamedTuple):
    """The cleaned ledger with the normalised plan and mapping."""

    ledger: DataFrame
    plan: DataFrame
    mapping: DataFrame


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a raw input table."""
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    # The streaming file source requires a directory or glob; the braces make a single file a valid glob.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoice ledger."""
    return clean_ledger(read_table(spark, data_dir, "invoice_ledger"))


def read_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read and normalise the revenue plan."""
    return normalise_plan(
        read_table(spark, data_dir, "revenue_plan", plan_feed(settings).schema)
    )


def read_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalise the mapping from billing keys to ledger customers."""
    return normalise_mapping(read_table(spark, data_dir, "customer_mapping"))


def read_forecast_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> ForecastInputs:
    """Read the ledger, plan and mapping required for a full forecast."""
    return ForecastInputs(
        read_ledger(spark, data_dir),
        read_plan(spark, data_dir, settings),
        read_mapping(spark, data_dir),
    )


def read_calendar(
    spark: SparkSession, data_dir: str, base: BusinessCalendar
) -> BusinessCalendar:
    """Return ``base`` with the group's closure days added. Collects only distinct dates (at most 366 per year)."""
    closures_df = (
        read_table(spark, data_dir, "closure_days")
        .where(f"closure_date BETWEEN {literal(date.min)} AND {literal(date.max)}")
        .select("closure_date")
        .distinct()
    )
    return base.with_closures(row.closure_date for row in closures_df.collect())
