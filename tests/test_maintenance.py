"""Test that stored tables converge regardless of change feed batching, ordering, replays or interruptions."""

from datetime import timedelta

import pytest

from cashtide.plans.maintenance.ledger_store import (
    StoredLedger,
    StoredProfiles,
    dso_profile_refresh,
)
from cashtide.plans.maintenance.versions import VersionHistory
from cashtide.plans.maintenance.weekly_runs import (
    ForecastArchive,
    forecast_roll_forward,
)
from cashtide.sources.books import read_table
from tests.books import CUTOFF, make_invoice, update, write_books
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    get_reference_rows,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def batches(spark, awkward_books):
    """Split the change feed into two batches regardless of posting order, then replay the first."""
    updates_df = read_table(spark, awkward_books, "ledger_updates")
    return [updates_df.where(f"update_id % 2 = {remainder}") for remainder in (0, 1, 0)]


def test_incremental_merge_matches_single_merge(
    spark, awkward_books, batches, tmp_path, stopped_at
):
    ledger = StoredLedger(spark, str(tmp_path))
    snapshot_df = read_table(spark, awkward_books, "invoice_ledger")
    ledger.seed(snapshot_df)
    with stopped_at("/ledger/"):
        ledger.merge(batches[0])
    assert ledger.read().where("last_update_id IS NULL").count() == snapshot_df.count()

    for batch in batches:
        ledger.documents.compact()
        ledger.seed(snapshot_df)
        ledger.merge(batch)
    assert_matches_reference(ledger.read(), "ledger_upsert", awkward_books)
    invalid_updates_sql = "FROM ledger_updates WHERE ref_nbr IS NULL OR change_type NOT IN ('upsert', 'delete')"
    expected = run_sql(
        awkward_books, f"SELECT DISTINCT update_id {invalid_updates_sql}"
    ).fetchall()
    assert_same_rows(
        collect_sorted_rows(ledger.quarantine.read(), "update_id"), expected
    )


def test_incremental_profile_refresh_matches_full_rebuild(
    spark, awkward_books, batches, tmp_path, stopped_at
):
    store = StoredProfiles(spark, str(tmp_path))
    store.seed(read_table(spark, awkward_books, "invoice_ledger"))
    with stopped_at("/ledger/"):
        store.refresh(batches[0])
    for batch in batches[1:]:
        store.refresh(batch)
    expected = get_reference_rows("dso_profile_refresh", awkward_books)
    assert_same_rows(store.profiles.read().collect(), [row[:-1] for row in expected])
    assert_same_rows(
        dso_profile_refresh(spark, awkward_books, folder=str(tmp_path)).collect(),
        expected,
    )


def test_refresh_writes_only_affected_accounts(spark, tmp_path):
    paid_invoices = {
        name: make_invoice(name, "2024-03-01", paid="2024-03-11", cust_id=name)
        for name in ("idle", "voided", "moved")
    }
    updates = [
        update(1, "2024-08-01", {"ref_nbr": "voided"}, "delete"),
        update(2, "2024-08-01", {**paid_invoices["moved"], "cust_id": "new"}),
    ]
    data_dir = write_books(
        tmp_path / "books",
        invoice_ledger=list(paid_invoices.values()),
        ledger_updates=updates,
    )
    store = StoredProfiles(spark, f"{tmp_path}/store")
    store.seed(read_table(spark, data_dir, "invoice_ledger"))
    store.refresh(read_table(spark, data_dir, "ledger_updates"))
    assert collect_sorted_rows(store.profiles.read(), "cust_id", "median") == [
        ("IDLE", 10),
        ("NEW", 10),
    ]
    assert ("IDLE",) not in collect_sorted_rows(
        spark.read.parquet(store.profiles.folders()[-1]), "cust_id"
    )


def test_version_history_handles_late_arriving_updates(
    spark, awkward_books, batches, tmp_path, many_slices
):
    history = VersionHistory(spark, str(tmp_path))
    for batch in batches:
        history.load(batch)
    assert_matches_reference(
        history.versions.read(), "invoice_version_history", awkward_books
    )


def test_archive_keeps_completed_runs_and_replaces_only_reruns(
    spark, small_books, tmp_path, stopped_at
):
    archive = ForecastArchive(spark, str(tmp_path))
    second_cutoff = CUTOFF + timedelta(weeks=1)
    with stopped_at(f"{second_cutoff}/000001/_history/planned_invoices"):
        forecast_roll_forward(spark, small_books, folder=str(tmp_path), runs=2)
    first_run_dir = archive.outputs(CUTOFF).folder
    assert archive.outputs(second_cutoff) is None

    weekly_df = forecast_roll_forward(spark, small_books, folder=str(tmp_path))
    assert_matches_reference(weekly_df, "forecast_roll_forward", small_books)
    assert archive.outputs(CUTOFF).folder == first_run_dir

    second_run_dir = archive.outputs(second_cutoff).folder
    assert collect_sorted_rows(
        forecast_roll_forward(spark, small_books, folder=str(tmp_path), repeat=[CUTOFF])
    ) == collect_sorted_rows(weekly_df)
    assert (
        archive.outputs(CUTOFF).folder != first_run_dir
        and archive.outputs(second_cutoff).folder == second_run_dir
    )


def test_interrupted_rerun_keeps_detail_and_totals_consistent(
    spark, tmp_path, stopped_at
):
    def roll_forward(num_invoices, **options):
        rows = [
            make_invoice("old", "2024-03-01", paid="2024-03-31"),
            *[make_invoice("new", "2024-07-20")] * num_invoices,
        ]
        data_dir = write_books(tmp_path / f"books{num_invoices}", invoice_ledger=rows)
        return forecast_roll_forward(
            spark, data_dir, folder=f"{tmp_path}/archive", runs=1, **options
        )

    def get_detail_and_total_counts():
        outputs = ForecastArchive(spark, f"{tmp_path}/archive").outputs(CUTOFF)
        return (
            outputs.table("open_invoices").read().count(),
            outputs.table("weekly").read().first().row_count,
        )

    roll_forward(5)
    with stopped_at("/weekly/"):
        roll_forward(2, repeat=[CUTOFF])
    assert get_detail_and_total_counts() == (5, 5)
    assert collect_sorted_rows(roll_forward(2), "row_count") == [
        (2,)
    ] and get_detail_and_total_counts() == (2, 2)
