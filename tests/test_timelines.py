"""Tests that additional weekly runs add little overhead and shuffle only changed documents."""

from datetime import timedelta

import pytest

from cashtide.operators import joins
from cashtide.plans.maintenance.weekly_runs import (
    ForecastArchive,
    forecast_change_bridge,
    forecast_roll_forward,
)
from tests.books import CUTOFF, make_invoice, update, write_books
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    collect_sorted_rows,
)


def test_weekly_runs_do_not_shuffle_unchanged_documents(
    spark, bulky_books, as_if_large, shuffled
):
    results = []
    assert (
        0
        < shuffled(
            lambda: results.append(forecast_roll_forward(spark, bulky_books, runs=2))
        )
        < 500_000
    )
    assert collect_sorted_rows(results[0], "cutoff", "amount") == [
        (CUTOFF, 10),
        (CUTOFF + timedelta(weeks=1), 25),
    ]


def test_run_does_not_read_detail_rows_of_other_runs(spark, tmp_path, rows_read):
    # Rows without a document number are not deduplicated.
    ledger = [
        make_invoice("old", "2024-03-01", paid="2024-03-31"),
        *[make_invoice(None, "2024-07-25")] * 1000,
    ]
    data_dir = write_books(tmp_path / "books", invoice_ledger=ledger)
    archive_dir = f"{tmp_path}/archive"
    assert (
        1000
        < rows_read(lambda: forecast_roll_forward(spark, data_dir, folder=archive_dir))
        < 15 * 1000
    )
    for week in range(4):
        outputs = ForecastArchive(spark, archive_dir).outputs(
            CUTOFF + timedelta(weeks=week)
        )
        assert (
            outputs.table("open_invoices").read().count()
            == outputs.table("weekly").read().first().row_count
            == 1000
        )


def test_weekly_runs_read_change_feed_once(spark, tmp_path, as_if_large, rows_read):
    updates = [
        update(i, "2024-08-01", make_invoice("open", "2024-07-20", i))
        for i in range(1000)
    ]
    data_dir = write_books(
        tmp_path,
        invoice_ledger=[make_invoice("open", "2024-07-20")],
        ledger_updates=updates * 2,
    )
    assert (
        2000
        <= rows_read(lambda: forecast_roll_forward(spark, data_dir, runs=2))
        < 2 * 2000
    )


@pytest.mark.parametrize("job", [forecast_roll_forward, forecast_change_bridge])
def test_runs_on_prefiltered_ledger_match_reference(
    spark, awkward_books, as_if_large, job
):
    assert_matches_reference(job(spark, awkward_books), job.__name__, awkward_books)


@pytest.mark.parametrize("words", [1, 2**21])
def test_prefilter_preserves_rows_and_matches_at_any_bitmap_saturation(
    spark, monkeypatch, as_if_large, words
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    df = spark.range(2000).selectExpr("string(nullif(id DIV 2, 0)) AS key", "id")
    candidates, unmatched = (
        part.collect()
        for part in joins.split_join_candidates(df, df.where("id < 100"), ["key"])
    )
    assert_same_rows(candidates + unmatched, df.collect())
    assert all(row.id >= 100 for row in unmatched) and (
        words == 1 or len(candidates) < 110
    )
