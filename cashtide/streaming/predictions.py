"""Streaming payment date predictions for newly posted invoices, and alerts for missed payments."""

from __future__ import annotations

from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.money import AMOUNT_TYPE
from cashtide.operators.changes import IS_UPSERT, IS_VALID, POSTING_ORDER
from cashtide.operators.cleaning import clean_ledger
from cashtide.operators.prediction import (
    INVOICE_COLUMNS,
    PaymentHabits,
    date_by_ladder,
    get_open_invoices_as_of,
)
from cashtide.session import run_concurrently, materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, stream_table
from cashtide.sources.tables import KeyedTable, Table
from cashtide.streaming.job import TableJob
from cashtide.streaming.updates import deduplicate_updates, with_event_time

# A payment counts as missed once this many full days have passed after its predicted date.
GRACE_DAYS = 7

_PREDICTION_SCHEMA = f"""update_id bigint, ref_nbr string, company string, cust_id string,
    customer_name string, doc_date date, amount {AMOUNT_TYPE}, as_of date, pred_date date"""
_WATCH_SCHEMA = f"""update_id bigint, ref_nbr string, company string, cust_id string, amount {AMOUNT_TYPE},
    pred_date date, alert_date date, posted_at timestamp_ntz"""
_ACTIVITY_SCHEMA = "document string, day date, last_posting struct<posted_at: timestamp_ntz, update_id: bigint>"


class PredictionJob(TableJob):
    """Base class for prediction jobs. Persists payment habits so predictions are consistent across restarts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self._ladders = Table(spark, f"{self.folder}/ladders")
        self._weekdays = Table(spark, f"{self.folder}/weekdays")

    def seed(self, ledger: DataFrame) -> Self:
        """Learn payment habits from a cleaned ledger and persist them, unless they are already stored."""
        if not (self._ladders.exists() and self._weekdays.exists()):
            habits = PaymentHabits.learn(ledger, self.settings)
            run_concurrently(
                self.spark,
                lambda: self._ladders.replace(habits.ladders),
                lambda: self._weekdays.replace(habits.weekdays),
            )
        return self

    def openings(self, updates: DataFrame) -> DataFrame:
        """Return the updates that leave a forecastable invoice open, with ``as_of`` set to the posting date."""
        postings = derive(
            clean_ledger(updates.where(IS_UPSERT)), as_of="date(posted_at)"
        )
        invoices = get_open_invoices_as_of(postings, "as_of", self.settings)
        return invoices.selectExpr("update_id", *INVOICE_COLUMNS, "as_of", "posted_at")

    def predict(self, open_invoices: DataFrame) -> DataFrame:
        """Add ``pred_date``, the predicted payment date after each row's ``as_of`` date."""
        habits = PaymentHabits(self._ladders.read(), self._weekdays.read())
        predictions = date_by_ladder(
            habits.attach(open_invoices), self.settings, cutoff="as_of"
        )
        return predictions.selectExpr(*open_invoices.columns, "pred_date")


class InvoicePredictions(PredictionJob):
    """Appends a predicted payment date for every update that posts or reopens an invoice.

    Deduplication state holds every update ID seen or, with ``max_lateness``, only those within the watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        max_lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.max_lateness = max_lateness
        self._predictions = Table(
            spark, f"{self.folder}/predictions", _PREDICTION_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = with_event_time(self.openings(stream), self.max_lateness)
        return deduplicate_updates(events).drop("posted_at", "event_time")

    def apply(self, batch: DataFrame, label: str) -> None:
        self._predictions.append(self.predict(batch), label)

    def result(self) -> DataFrame:
        return self._predictions.read()


class MissedPayments(PredictionJob):
    """Tracks each predicted invoice and raises an alert if it has no further posting before its alert date.

    The current date comes from the latest posting, not the wall clock. Any later posting for the document
    dated before the alert date clears the alert, even if it arrives after the alert was raised or before
    tracking began. Checking this only requires each document's latest posting per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self._clock = Table(spark, f"{self.folder}/clock", "today date")
        self._activity = KeyedTable(
            spark,
            f"{self.folder}/activity",
            ["document", "day"],
            _ACTIVITY_SCHEMA,
            found_by=["document"],
        )
        self._watches = KeyedTable(
            spark,
            f"{self.folder}/watches",
            ["update_id"],
            _WATCH_SCHEMA,
            found_by=["ref_nbr"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        valid = batch.where(IS_VALID)
        postings = valid.selectExpr(
            "ref_nbr AS document",
            "date(posted_at) AS day",
            f"{POSTING_ORDER} AS last_posting",
        )
        activity = materialize(
            postings.union(self._activity.matching(postings))
            .groupBy("document", "day")
            .agg(*aliased_columns(last_posting="max(last_posting)"))
        )
        existing_alerts = self._watches.matching(valid)
        new_alerts = (
            self.predict(self.openings(valid))
            .where("pred_date IS NOT NULL")
            .transform(derive, alert_date=f"date_add(pred_date, {GRACE_DAYS + 1})")
            .select(*existing_alerts.columns)
        )
        is_cleared = F.expr(
            f"ref_nbr = document AND day < alert_date AND last_posting > {POSTING_ORDER}"
        )
        uncleared_alerts = (
            existing_alerts.union(new_alerts)
            .distinct()
            .join(activity, is_cleared, "anti")
        )
        # Invalid updates apply to no document, but still advance event time.
        posting_dates = self._clock.read().union(batch.selectExpr("date(posted_at)"))
        run_concurrently(
            self.spark,
            lambda: self._activity.upsert(activity, label=label),
            lambda: self._watches.upsert(uncleared_alerts, existing_alerts, label),
        )
        self._clock.replace(posting_dates.selectExpr("max(today) AS today"))

    def result(self) -> DataFrame:
        latest_posting_date = (
            self._clock.read().selectExpr("max(today)").first()[0] or date.min
        )
        return (
            self._watches.read()
            .where(f"alert_date <= {literal(latest_posting_date)}")
            .drop("posted_at")
        )


def stream_predict_new_invoices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Predict a payment date for each new or reopened invoice, using the last batch run's payment habits."""
    job = InvoicePredictions(spark, folder, settings).seed(read_ledger(spark, data_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "ledger_updates"), state_partitions
    )


def stream_missed_payments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Return an alert for each invoice with no further posting a week after its predicted payment date."""
    job = MissedPayments(spark, folder, settings).seed(read_ledger(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "ledger_updates"))
