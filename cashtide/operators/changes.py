"""Change data capture (CDC) for the ledger: select the latest update per document and apply it.

An update either upserts a document's full state or deletes it. The latest ``posted_at`` wins, with
``update_id`` as the tiebreaker, so out-of-order and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.operators.joins import lookup, split_join_candidates
from cashtide.operators.timelines import (
    VALIDITY_COLUMNS,
    with_unbounded_validity,
    as_of,
)
from cashtide.schemas import LEDGER
from cashtide.session import materialize

IS_VALID = (
    "coalesce(ref_nbr IS NOT NULL AND change_type IN ('upsert', 'delete'), false)"
)
IS_UPSERT = "change_type = 'upsert'"
POSTING_ORDER = "struct(posted_at, update_id)"

CHANGE_COLUMNS = ("posted_at", "update_id", "change_type")


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a non-null ``ref_nbr`` and a supported ``change_type``."""
    return updates.where(IS_VALID)


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct invalid updates, each with a rejection ``reason``."""
    reason = "IF(ref_nbr IS NULL, 'no_ref_nbr', 'unknown_change_type')"
    return derive(updates.where(f"NOT {IS_VALID}").distinct(), reason=reason)


def get_latest_changes(
    updates: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid update per document, optionally also grouped by ``group_columns``.

    Partial aggregation reduces a frequently updated document to one row per task before the
    shuffle. In a streaming query, the state holds one row per document.
    """
    columns = [
        *CHANGE_COLUMNS,
        *(column for column in LEDGER.columns if column != "ref_nbr"),
    ]
    latest = f"max_by(struct({', '.join(columns)}), {POSTING_ORDER})"
    per_document = (
        get_valid_updates(updates)
        .groupBy(*group_columns, "ref_nbr")
        .agg(*aliased_columns(latest=latest))
    )
    return per_document.selectExpr(*group_columns, "ref_nbr", "latest.*")


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in the ledger's double columns."""
    double_columns = [
        field.name for field in LEDGER.fields if field.data_type == "double"
    ]
    return derive(rows, **{name: f"nanvl({name}, NULL)" for name in double_columns})


def apply_changes(raw_ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the raw ledger. Each change replaces or removes all rows of its document."""
    candidates, unchanged = split_join_candidates(raw_ledger, changes, ["ref_nbr"])
    unmatched = unchanged.unionByName(
        lookup(candidates, changes.select("ref_nbr"), ["ref_nbr"], "anti")
    )
    return unmatched.selectExpr(*LEDGER.columns).unionByName(
        changes.where(IS_UPSERT).selectExpr(*LEDGER.columns)
    )


def build_ledger_timeline(
    raw_ledger: DataFrame, updates: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build a versioned raw ledger from the updates received by the end of each day in ``cutoffs``.

    Each row version appears once, valid from ``known_from`` (inclusive) to ``known_until`` (exclusive),
    where null means unbounded. The ledger is therefore joined to the feed once, regardless of the number
    of cutoffs. Use :func:`get_ledger_as_of` to expand the result into snapshots. The feed is read once. Only
    documents that it may change are shuffled and materialized; the rest are read directly from the source.
    """
    cutoff_cases = " ".join(
        f"WHEN date(received_at) <= {day} THEN {day}"
        for day in map(literal, sorted(cutoffs))
    )
    received = derive(updates, known_from=f"CASE {cutoff_cases} END").where(
        "known_from IS NOT NULL"
    )
    # Each document has at most one change per cutoff here, valid until a later-posted change is received.
    later_window = """PARTITION BY ref_nbr ORDER BY posted_at DESC, update_id DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    changes = derive(
        get_latest_changes(received, ["known_from"]),
        known_until=f"min(known_from) OVER ({later_window})",
    )
    columns = (*LEDGER.columns, *VALIDITY_COLUMNS)
    changes = materialize(changes.select("change_type", *columns))
    first_changes = changes.groupBy("ref_nbr").agg(
        *aliased_columns(known_until="min(known_from)")
    )
    candidates, unchanged = split_join_candidates(raw_ledger, changes, ["ref_nbr"])
    base_rows = derive(
        lookup(candidates, first_changes, ["ref_nbr"]), known_from="date(NULL)"
    )
    versions = materialize(base_rows.selectExpr(*columns)).union(
        changes.where(IS_UPSERT).selectExpr(*columns)
    )
    return with_unbounded_validity(unchanged).selectExpr(*columns).union(versions)


def get_ledger_as_of(timeline: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return a raw ledger snapshot per ``cutoff``, for a subset of those passed to :func:`build_ledger_timeline`."""
    return as_of(timeline, cutoffs).selectExpr(*LEDGER.columns, "cutoff")
