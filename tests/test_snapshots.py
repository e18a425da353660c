"""Tests that snapshot diffs compare all data but shuffle full rows only for changed documents."""

from cashtide.plans.maintenance.snapshots import diff_snapshots, ledger_snapshot_diff
from cashtide.sources.books import read_table
from tests.books import make_invoice, write_books
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    collect_sorted_rows,
)


def test_diff_does_not_shuffle_full_rows_of_unchanged_documents(
    spark, bulky_books, as_if_large, shuffled
):
    actual = []
    assert (
        0
        < shuffled(
            lambda: actual.extend(
                collect_sorted_rows(ledger_snapshot_diff(spark, bulky_books))
            )
        )
        < 500_000
    )
    assert actual == [("open", "changed", 1, 1, 10, 25, "amount")]


def test_prefiltered_diff_matches_reference(spark, awkward_books, as_if_large):
    assert_matches_reference(
        ledger_snapshot_diff(spark, awkward_books),
        "ledger_snapshot_diff",
        awkward_books,
    )


def test_diff_detects_values_moved_between_columns_or_rows(
    spark, tmp_path, as_if_large
):
    def make_snapshot(name, signed_zero, *assignments):
        rows = [
            make_invoice(ref, "2024-07-01", bu_leader=leader, collection_agent=agent)
            for ref, leader, agent in assignments
        ]
        rows.append(make_invoice("zero", "2024-07-01", dso_days=signed_zero))
        return read_table(
            spark, write_books(tmp_path / name, invoice_ledger=rows), "invoice_ledger"
        )

    old_df = make_snapshot(
        "old",
        0.0,
        ("moved", "a", None),
        ("cut", "ab", "c"),
        (None, "a", "b"),
        (None, "c", "d"),
    )
    new_df = make_snapshot(
        "new",
        -0.0,
        ("moved", None, "a"),
        ("cut", "a", "bc"),
        (None, "a", "d"),
        (None, "c", "b"),
    )
    actual = (
        diff_snapshots(old_df, new_df).select("ref_nbr", "changed_columns").collect()
    )
    changed_columns = "bu_leader,collection_agent"
    assert_same_rows(
        actual, [("moved", changed_columns), ("cut", changed_columns), (None, "")]
    )
