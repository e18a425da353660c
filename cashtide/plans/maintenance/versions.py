"""SCD Type 2 version history of changed documents, with a validity interval per version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.functions.money import AMOUNT_TYPE
from cashtide.operators.changes import IS_UPSERT, get_valid_updates
from cashtide.operators.cleaning import IS_OPEN, IS_PAID
from cashtide.operators.joins import lookup
from cashtide.operators.ordering import assign_slices
from cashtide.session import make_scratch_path, scratch_scope
from cashtide.sources.books import read_table
from cashtide.sources.tables import KeyedTable

_POSTING_COLUMNS = (
    "update_id",
    "ref_nbr",
    "valid_from",
    "change_type",
    "status",
    "amount",
)
_SCHEMA = f"""update_id bigint, ref_nbr string, version int, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean, change_type string, status string, amount {AMOUNT_TYPE},
    reopened boolean"""


def build_version_history(postings: DataFrame) -> DataFrame:
    """Assign version numbers and validity intervals to each document's distinct postings.

    A document with very many postings spans several slices. Window functions run within each slice,
    and per-slice aggregates carry values across slice boundaries. Only a slice's first and last
    document can cross a boundary, so the boundary rows are small enough to broadcast.
    """
    sliced_postings = derive(
        assign_slices(postings, ["ref_nbr"], ["valid_from", "update_id"]),
        is_paid=IS_PAID,
    )
    cross_slice_window = "OVER (PARTITION BY ref_nbr ORDER BY slice)"
    slice_boundaries = (
        sliced_postings.groupBy("ref_nbr", "slice")
        .agg(
            *aliased_columns(
                postings="count(*)",
                starts_at="min(valid_from)",
                ends_paid="max_by(is_paid, struct(valid_from, update_id))",
            )
        )
        .select(
            "ref_nbr",
            "slice",
            *aliased_columns(
                earlier=f"sum(postings) {cross_slice_window} - postings",
                paid_before_slice=f"lag(ends_paid) {cross_slice_window}",
                next_slice_at=f"lead(starts_at) {cross_slice_window}",
            ),
        )
        .where("earlier > 0 OR next_slice_at IS NOT NULL")
    )
    slice_window = "OVER (PARTITION BY ref_nbr, slice ORDER BY valid_from, update_id)"
    slice_versions = derive(
        sliced_postings,
        place=f"row_number() {slice_window}",
        paid_before=f"lag(is_paid) {slice_window}",
        next_at=f"lead(valid_from) {slice_window}",
    )
    return lookup(
        slice_versions, F.broadcast(slice_boundaries), ["ref_nbr", "slice"]
    ).select(
        *_POSTING_COLUMNS,
        *aliased_columns(
            version="int(place + coalesce(earlier, 0))",
            valid_to="coalesce(next_at, next_slice_at)",
            is_current=f"coalesce(next_at, next_slice_at) IS NULL AND {IS_UPSERT}",
            reopened=f"coalesce({IS_OPEN} AND IF(place = 1, paid_before_slice, paid_before), false)",
        ),
    )


class VersionHistory:
    """Persisted version history. Each batch rebuilds the versions of only the documents it contains."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.versions = KeyedTable(
            spark, f"{folder}/versions", ["update_id"], _SCHEMA, found_by=["ref_nbr"]
        )

    @scratch_scope()
    def load(self, updates: DataFrame) -> None:
        """Upsert a batch idempotently. Late-arriving updates are inserted in posting order."""
        incoming = derive(
            get_valid_updates(updates), valid_from="posted_at"
        ).selectExpr(*_POSTING_COLUMNS)
        existing = self.versions.matching(incoming)
        self.versions.upsert(
            build_version_history(
                incoming.union(existing.selectExpr(*_POSTING_COLUMNS)).distinct()
            )
        )


def invoice_version_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each changed document's versions and validity intervals, for auditing any later cutoff."""
    history = VersionHistory(spark, folder or make_scratch_path(spark, "versions"))
    history.load(read_table(spark, data_dir, "ledger_updates"))
    return history.versions.read()
