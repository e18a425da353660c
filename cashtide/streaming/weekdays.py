"""Streaming payment weekday profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import WEEKDAYS
from cashtide.functions.expressions import array_of
from cashtide.functions.money import safe_divide
from cashtide.operators.cleaning import PAYER_KEY, clean_ledger
from cashtide.operators.weekdays import summarise_payment_weekdays
from cashtide.sources.books import stream_table
from cashtide.sources.tables import KeyedTable
from cashtide.streaming.job import TableJob

_SCHEMA = """customer_name string, cust_id string, payments bigint, ranked_weekdays string,
    top_share double, last_payment_date date"""


class WeekdayProfiles(TableJob):
    """Runs the batch jobs' weekday aggregation on a stream of raw ledger rows.

    State holds seven counters per payer, and each micro-batch upserts only the payers that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._profiles = KeyedTable(
            spark, f"{self.folder}/profiles", PAYER_KEY, _SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return summarise_payment_weekdays(clean_ledger(stream)).selectExpr(
            *PAYER_KEY,
            "payments",
            f"array_join(transform(weekdays, day -> {array_of(WEEKDAYS)}[day]), ',') AS ranked_weekdays",
            f"{safe_divide('array_max(counts)', 'payments')} AS top_share",
            "last_payment_date",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self._profiles.upsert(batch, label=label)

    def result(self) -> DataFrame:
        return self._profiles.read()


def stream_weekday_profile(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Return each customer's ranked payment weekdays, updated incrementally from the ledger stream."""
    return WeekdayProfiles(spark, folder).catch_up(
        stream_table(spark, data_dir, "invoice_ledger"), state_partitions
    )
