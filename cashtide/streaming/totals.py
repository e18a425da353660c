"""Incremental aggregates over documents that can be updated, moved between groups or deleted at any time."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import forecast_week
from cashtide.functions.expressions import derive, aliased_columns
from cashtide.functions.money import total
from cashtide.operators.changes import IS_UPSERT, get_latest_changes
from cashtide.operators.cleaning import ACCOUNT_KEY, IS_OPEN, clean_ledger, get_payments
from cashtide.operators.dashboards import filter_predicted
from cashtide.operators.joins import lookup
from cashtide.operators.prediction import predict_aggregated_payments
from cashtide.schemas import LEDGER
from cashtide.session import materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, stream_table
from cashtide.sources.tables import KeyedTable, Table, create_empty_df
from cashtide.streaming.job import TableJob


class DocumentTotals(TableJob):
    """Incrementally maintains per-group totals from the change feed.

    Streaming state holds each document's latest update, so a batch emits the current version of its
    documents despite late or duplicate updates. An items table records each document's previous
    contribution, and the delta is applied to the stored sums, which are keyed by the ``groups``
    and ``detail`` columns.
    """

    output_mode = "update"
    groups: Sequence[str]
    detail: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        items = self.items(clean_ledger(create_empty_df(spark, LEDGER.schema)))
        self._items = KeyedTable(
            spark, f"{self.folder}/items", ["ref_nbr"], items.schema
        )
        self._cells = [*self.groups, *self.detail]
        sums = self._sum(items)
        self._sums = KeyedTable(
            spark, f"{self.folder}/sums", self._cells, sums.schema, found_by=self.groups
        )

    @abstractmethod
    def items(self, ledger: DataFrame) -> DataFrame:
        """Select the cleaned rows to sum: ``ref_nbr``, the group and detail columns, ``amount`` and ``1 AS items``."""

    def sums_changed(self, changed_groups: DataFrame, label: str) -> None:
        """Hook called after a batch updates the sums for ``changed_groups``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_latest_changes(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        additions = self.items(clean_ledger(batch.where(IS_UPSERT)))
        retractions = derive(
            self._items.matching(batch), items="-items", amount="-amount"
        )
        deltas = materialize(self._sum(additions.unionByName(retractions)))
        previous_sums = lookup(self._sums.matching(deltas), deltas, self._cells, "semi")
        # Write the sums first: until the items are upserted, a retried batch computes the same deltas.
        self._sums.upsert(
            self._sum(previous_sums.unionByName(deltas)).where("items > 0"),
            deltas,
            label,
        )
        self.sums_changed(deltas.select(*self.groups).distinct(), label)
        self._items.upsert(additions, batch, label)

    def _sum(self, items: DataFrame) -> DataFrame:
        return items.groupBy(*self._cells).agg(
            *aliased_columns(items="sum(items)", amount=total("amount"))
        )


class OpenBalances(DocumentTotals):
    """Maintains open invoice totals per account. Fully settled accounts are deleted from the table."""

    groups, detail = ACCOUNT_KEY, ("doc_date",)

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        schema = self._per_account(create_empty_df(spark, self._sums.schema)).schema
        self._balances = KeyedTable(
            spark, f"{self.folder}/balances", ACCOUNT_KEY, schema
        )

    def seed(self, ledger: DataFrame) -> OpenBalances:
        """Initialize balances from the cleaned ledger snapshot that precedes the feed, unless they already exist."""
        if not self._balances.exists():
            sums = self._sums.replace(
                self._sum(self._items.replace(self.items(ledger)))
            )
            self._balances.replace(self._per_account(sums))
        return self

    def items(self, ledger: DataFrame) -> DataFrame:
        return ledger.where(IS_OPEN).selectExpr(
            "ref_nbr", *ACCOUNT_KEY, "doc_date", "amount", "1 AS items"
        )

    def sums_changed(self, changed_groups: DataFrame, label: str) -> None:
        self._balances.upsert(
            self._per_account(self._sums.matching(changed_groups)),
            changed_groups,
            label,
        )

    def result(self) -> DataFrame:
        return self._balances.read()

    @staticmethod
    def _per_account(sums: DataFrame) -> DataFrame:
        return sums.groupBy(*ACCOUNT_KEY).agg(
            *aliased_columns(
                open_invoices="sum(items)",
                open_amount=total("amount"),
                oldest_doc_date="min(doc_date)",
            )
        )


class WeeklyCollections(DocumentTotals):
    """Tracks weekly payments per company against the forecast from the last batch run."""

    groups = ("company", "week")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.settings = settings
        super().__init__(spark, folder)
        self._forecast = Table(spark, f"{self.folder}/forecast")

    def seed(self, ledger: DataFrame) -> WeeklyCollections:
        """Compute and store the baseline forecast from a cleaned ledger, unless one already exists."""
        if not self._forecast.exists():
            forecast = filter_predicted(
                predict_aggregated_payments(ledger, self.settings)
            )
            self._forecast.replace(
                forecast.groupBy(*self.groups).agg(
                    *aliased_columns(forecast_amount=total("amount"))
                )
            )
        return self

    def items(self, ledger: DataFrame) -> DataFrame:
        payments = derive(
            get_payments(ledger),
            week=forecast_week("collection_date", self.settings.cutoff_sql),
        )
        return payments.selectExpr("ref_nbr", *self.groups, "amount", "1 AS items")

    def result(self) -> DataFrame:
        actuals = self._sums.read().withColumnsRenamed(
            {"items": "payments", "amount": "collected_amount"}
        )
        joined = actuals.join(self._forecast.read(), list(self.groups), "full")
        measures = ("payments", "collected_amount", "forecast_amount")
        return derive(joined, **{name: f"coalesce({name}, 0)" for name in measures})


def stream_open_balances(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Return each customer's open balance, seeded from the ledger and updated from the change feed."""
    job = OpenBalances(spark, folder).seed(read_ledger(spark, data_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "ledger_updates"), state_partitions
    )


def stream_weekly_collections(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Return actual versus forecast collections per company and week, net of bounced and voided payments."""
    job = WeeklyCollections(spark, folder, settings).seed(read_ledger(spark, data_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "ledger_updates"), state_partitions
    )
