"""The stored ledger and the delay profiles kept in sync with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import derive
from cashtide.operators.changes import (
    IS_UPSERT,
    POSTING_ORDER,
    apply_changes,
    get_invalid_updates,
    get_latest_changes,
    get_valid_updates,
    without_nan,
)
from cashtide.operators.cleaning import ACCOUNT_KEY, clean_ledger, get_delay_history
from cashtide.operators.joins import lookup
from cashtide.operators.statistics import describe
from cashtide.schemas import LEDGER, TABLE_SCHEMAS
from cashtide.session import (
    run_concurrently,
    materialize,
    make_scratch_path,
    scratch_scope,
)
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_table
from cashtide.sources.tables import KeyedTable, Table

STORED_STATISTICS = ("count", "mean", "median", "mode", "p80", "p100")

_DOCUMENT_SCHEMA = (
    f"{LEDGER.schema}, change_type string, update_id bigint, posted_at timestamp_ntz"
)
_DELAY_SCHEMA = "company string, cust_id string, ref_nbr string, dso_days double"
_QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['ledger_updates']}, reason string"


class StoredLedger:
    """The raw ledger table, maintained by merging change feed batches.

    A merge reads and writes only the batch's documents. Each document records its last applied update,
    and voided documents are kept as tombstones, so a late-arriving older update has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.documents = KeyedTable(
            spark, f"{folder}/ledger", ["ref_nbr"], _DOCUMENT_SCHEMA
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["update_id"], _QUARANTINE_SCHEMA
        )

    def seed(self, raw_ledger: DataFrame) -> None:
        """Write the initial ledger snapshot, unless the table already exists."""
        if not self.documents.exists():
            null_metadata = {
                "update_id": "bigint(NULL)",
                "posted_at": "CAST(NULL AS timestamp_ntz)",
            }
            seed_rows = derive(
                without_nan(raw_ledger), change_type="'upsert'", **null_metadata
            )
            self.documents.replace(seed_rows)

    def read(self) -> DataFrame:
        """Return the current ledger, with the ``last_update_id`` of each changed document."""
        return (
            self.documents.read()
            .where(IS_UPSERT)
            .selectExpr(*LEDGER.columns, "update_id AS last_update_id")
        )

    def pending(self, updates: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """Return the batch's latest change per document, if it is newer than the stored version.

        Pass ``stored`` to reuse rows already fetched for the batch's documents.
        """
        stored = (
            self.documents.matching(get_valid_updates(updates))
            if stored is None
            else stored
        )
        applied = stored.where("update_id IS NOT NULL")
        return (
            lookup(
                get_latest_changes(updates),
                applied.selectExpr("ref_nbr", f"{POSTING_ORDER} AS applied"),
                ["ref_nbr"],
            )
            .where(f"applied IS NULL OR {POSTING_ORDER} > applied")
            .drop("applied")
            .transform(without_nan)
        )

    def merge(self, updates: DataFrame, pending: DataFrame | None = None) -> None:
        """Apply a batch and quarantine its invalid updates. Idempotent, even after a partial failure.

        Pass ``pending`` to reuse changes already computed by :meth:`pending`.
        """
        changes = self.pending(updates) if pending is None else pending
        run_concurrently(
            self.spark,
            lambda: self.documents.upsert(changes),
            lambda: self.quarantine.upsert(get_invalid_updates(updates)),
        )


class StoredProfiles:
    """Per-account delay statistics, refreshed only for accounts whose history a batch affects.

    The ledger is keyed by document, so qualifying payments are also stored in a table indexed by account.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        stat_fields = (
            f"{name} {'bigint' if name == 'count' else 'double'}"
            for name in STORED_STATISTICS
        )
        schema = f"company string, cust_id string, {', '.join(stat_fields)}"
        self.settings = settings
        self.ledger = StoredLedger(spark, folder)
        self.profiles = KeyedTable(
            spark, f"{folder}/delay_profiles", ACCOUNT_KEY, schema
        )
        self.seed_counts = Table(spark, f"{folder}/seed_counts")
        self._delays = KeyedTable(
            spark,
            f"{folder}/delays",
            [*ACCOUNT_KEY, "ref_nbr"],
            _DELAY_SCHEMA,
            found_by=ACCOUNT_KEY,
        )

    @scratch_scope()
    def seed(self, raw_ledger: DataFrame) -> None:
        """Write the initial ledger, its profiles and their ``previous_count``, unless they already exist."""
        self.ledger.seed(raw_ledger)
        if not self.seed_counts.exists():
            delays = self._delays.replace(self._history(self.ledger.read()))
            # Materialize first, because sorting the table scans its input twice.
            profiles = self.profiles.replace(materialize(self._describe(delays)))
            self.seed_counts.replace(
                profiles.selectExpr(*ACCOUNT_KEY, "count AS previous_count")
            )

    @scratch_scope()
    def refresh(self, updates: DataFrame) -> None:
        """Merge a batch into the ledger and recompute the profiles of accounts that gain or lose a payment.

        Profiles are written before the ledger. Until the ledger merge commits, a retry finds the
        same affected accounts, so a failure between the writes loses no data.
        """
        valid_updates = get_valid_updates(updates)
        stored = materialize(self.ledger.documents.matching(valid_updates))
        current_rows = stored.where(IS_UPSERT)
        changes = materialize(self.ledger.pending(updates, stored))
        affected_delays = self._history(current_rows).union(
            self._history(valid_updates.where(IS_UPSERT))
        )
        affected_keys = materialize(affected_delays.drop("dso_days").distinct())
        self._delays.upsert(
            self._history(apply_changes(current_rows, changes)), affected_keys
        )
        self.profiles.upsert(
            self._describe(self._delays.matching(affected_keys)),
            affected_keys.select(*ACCOUNT_KEY).distinct(),
        )
        self.ledger.merge(updates, changes)

    def _history(self, raw_rows: DataFrame) -> DataFrame:
        history = get_delay_history(clean_ledger(raw_rows), self.settings.history_start)
        return history.select(*ACCOUNT_KEY, "ref_nbr", "dso_days")

    @staticmethod
    def _describe(history: DataFrame) -> DataFrame:
        return describe(history, ACCOUNT_KEY, "dso_days", STORED_STATISTICS)


def ledger_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored ledger, inserting, updating and deleting documents."""
    ledger = StoredLedger(spark, folder or make_scratch_path(spark, "ledger"))
    ledger.seed(read_table(spark, data_dir, "invoice_ledger"))
    ledger.merge(read_table(spark, data_dir, "ledger_updates"))
    return ledger.read()


def dso_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Apply the change feed and return the delay profiles, each with its initial count as ``previous_count``."""
    store = StoredProfiles(
        spark, folder or make_scratch_path(spark, "profiles"), settings
    )
    store.seed(read_table(spark, data_dir, "invoice_ledger"))
    store.refresh(read_table(spark, data_dir, "ledger_updates"))
    return lookup(store.profiles.read(), store.seed_counts.read(), ACCOUNT_KEY)
