"""Tests that streaming jobs match the reference regardless of arrival order, restarts and failed batches."""

from datetime import date
from pathlib import Path

import pytest

from cashtide.jobs import JOBS
from cashtide.sources.books import stream_table
from cashtide.streaming.exports import ExportLoader
from cashtide.streaming.feed import FeedMonitor, SettlementMatcher
from tests.books import (
    EDGE_CASE_SEED,
    generate_edge_case_tables,
    make_export_rows,
    make_invoice,
    update,
    write_books,
    write_table,
)
from tests.compare import assert_matches_reference, collect_sorted_rows
from tests.test_exports import LEDGER_HEADER, make_ledger_line


def append_stream_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a streaming source table as a new Parquet file."""
    table_dir = folder / f"{table}.parquet"
    write_table(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", table, rows
    )


@pytest.mark.parametrize(
    ("job", "streamed", "last_write"),
    [
        ("stream_export_ingest", "export_lines", "/headers/"),
        ("stream_weekday_profile", "invoice_ledger", "/profiles/"),
        ("stream_predict_new_invoices", "ledger_updates", "/predictions/"),
        ("stream_open_balances", "ledger_updates", "/items/"),
        ("stream_weekly_collections", "ledger_updates", "/items/"),
        ("stream_missed_payments", "ledger_updates", "/watches/"),
        ("stream_feed_monitor", "ledger_updates", "/hours/"),
        ("stream_settlement_match", "ledger_updates", None),
    ],
)
def test_results_match_reference_across_batches_restarts_and_failures(
    spark, awkward_books, tmp_path, stopped_at, job, streamed, last_write
):
    def run_job():
        return JOBS[job](spark, f"{tmp_path}/books", folder=f"{tmp_path}/job")

    tables = generate_edge_case_tables(EDGE_CASE_SEED)
    if streamed != "invoice_ledger":
        append_stream_file(
            tmp_path / "books", "invoice_ledger", tables["invoice_ledger"]
        )
    first_batch, second_batch, third_batch = (
        tables[streamed][start::3] for start in range(3)
    )

    append_stream_file(tmp_path / "books", streamed, first_batch)
    run_job()
    append_stream_file(tmp_path / "books", streamed, second_batch)
    if last_write:
        with stopped_at(last_write):
            run_job()
    append_stream_file(tmp_path / "books", streamed, third_batch)
    assert_matches_reference(run_job(), job, awkward_books)


def test_late_update_retracts_alert_only_if_posted_before_deadline(spark, tmp_path):
    def collect_alerts_after(*updates):
        append_stream_file(tmp_path, "ledger_updates", list(updates))
        alerts_df = JOBS["stream_missed_payments"](
            spark, str(tmp_path), folder=f"{tmp_path}/job"
        )
        return collect_sorted_rows(alerts_df, "ref_nbr", "alert_date")

    # The customer pays after 11 days on Tuesdays, so both invoices are expected on 6 August.
    append_stream_file(
        tmp_path,
        "invoice_ledger",
        [make_invoice("old", "2024-03-01", paid="2024-03-12")],
    )
    open_updates = [
        update(i, "2024-07-30", make_invoice(ref, "2024-07-30"))
        for i, ref in enumerate("ab")
    ]
    deadline = date(2024, 8, 14)
    assert (
        collect_alerts_after(*open_updates, update(2, "2024-08-13 23:59:59", {})) == []
    )
    assert collect_alerts_after(update(3, "2024-08-14", {})) == [
        ("a", deadline),
        ("b", deadline),
    ]
    on_time_delete = update(4, "2024-08-13 23:59:59", {"ref_nbr": "a"}, "delete")
    assert collect_alerts_after(
        on_time_delete, update(5, "2024-08-14", {"ref_nbr": "b"}, "delete")
    ) == [("b", deadline)]


def test_lines_load_exactly_once_with_late_header_and_redelivery(spark, tmp_path):
    header, *records = make_export_rows(
        "ledger/a.csv",
        LEDGER_HEADER,
        make_ledger_line("1"),
        make_ledger_line("2"),
        "cut short",
    )
    loader = ExportLoader(spark, f"{tmp_path}/job")
    for batch in (records, [header, header], [header, *records]):
        append_stream_file(tmp_path, "export_lines", batch)
        loader.catch_up(stream_table(spark, str(tmp_path), "export_lines"))
    assert collect_sorted_rows(loader.ledger(), "ref_nbr") == [("1",), ("2",)]
    assert collect_sorted_rows(loader.quarantine(), "line_no", "reason") == [
        (4, "bad_shape")
    ]


def test_running_query_updates_past_windows_regardless_of_time_zone(
    spark, tmp_path, configure
):
    # The event times below fall in New York's daylight saving gap.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    monitor = FeedMonitor(spark, f"{tmp_path}/job")
    append_stream_file(
        tmp_path, "ledger_updates", [update(1, "2024-03-10 02:10", {"ref_nbr": "a"})]
    )
    query = monitor.start(
        stream_table(spark, str(tmp_path), "ledger_updates"),
        processingTime="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        late_update = update(2, "2024-03-10 02:59", {}, received="2024-03-11 03:00")
        write_table(tmp_path / "late", "ledger_updates", [late_update])
        (tmp_path / "ledger_updates.parquet" / "late.parquet").hardlink_to(
            tmp_path / "late"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [(str(hour), *counts) for hour, *counts in monitor.result().collect()] == [
        ("2024-03-10 02:00:00", 2, 2, 1, 1, 86460)
    ]


@pytest.mark.parametrize("job_class", [FeedMonitor, SettlementMatcher])
def test_watermark_evicts_old_state_without_changing_result(spark, tmp_path, job_class):
    paid_invoice = make_invoice("a", "2024-01-02", paid="2024-05-01")
    at_boundary = update(2, "2024-05-01", paid_invoice)
    past_boundary = update(3, "2024-05-01 00:00:00.000001", paid_invoice)
    later_updates = [
        update(4, "2025-06-01", make_invoice("b", "2025-06-01")),
        update(5, "2025-06-01", paid_invoice),
    ]
    open_update = update(1, "2024-01-02", make_invoice("a", "2024-01-02"))
    append_stream_file(
        tmp_path,
        "ledger_updates",
        [open_update, at_boundary, past_boundary, *later_updates],
    )

    def run_with_watermark(max_lateness):
        job = job_class(spark, f"{tmp_path}/job-{bool(max_lateness)}", max_lateness)
        query = job.start(
            stream_table(spark, str(tmp_path), "ledger_updates"), availableNow=True
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        ), collect_sorted_rows(job.result())

    (bounded_state_rows, result), (unbounded_state_rows, unbounded_result) = map(
        run_with_watermark, ("14 days", None)
    )
    assert bounded_state_rows < unbounded_state_rows / 2
    assert result == unbounded_result and len(result) == (
        1 if job_class is SettlementMatcher else 3
    )


def test_small_state_store_uses_little_local_disk(spark, tmp_path):
    def get_manifest_disk_usage():
        local_dir = Path(
            spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
        )
        return {
            file: file.stat().st_blocks * 512 for file in local_dir.rglob("MANIFEST-*")
        }

    append_stream_file(
        tmp_path,
        "ledger_updates",
        [update(1, "2024-08-01", make_invoice("a", "2024-08-01"))],
    )
    existing_manifests = get_manifest_disk_usage()
    JOBS["stream_settlement_match"](spark, str(tmp_path), state_partitions=2)
    sizes = [
        size
        for file, size in get_manifest_disk_usage().items()
        if file not in existing_manifests
    ]
    assert sizes and max(sizes) < 1024**2


@pytest.mark.parametrize(
    ("salts", "copies"), [(16, 4 + 4), (6, 2 + 3), (5, 1 + 5), (1, 1 + 1)]
)
def test_salted_join_emits_each_hot_key_pair_once_with_limited_replication(
    spark, tmp_path, salts, copies
):
    open_invoice = make_invoice("hot", "2024-08-01")
    paid_invoice = make_invoice("hot", "2024-08-01", paid="2024-08-09")
    updates = [
        update(i, "2024-08-09", paid_invoice if i % 2 else open_invoice)
        for i in range(60)
    ]
    null_overrides = [{"ref_nbr": None}, {"amount": None}, {"status": None}]
    invalid_updates = [
        update(60 + i, "2024-08-09", open_invoice | override)
        for i, override in enumerate(null_overrides)
    ]
    data_dir = write_books(
        tmp_path / "books", ledger_updates=updates + updates[:10] + invalid_updates
    )

    job = SettlementMatcher(spark, f"{tmp_path}/job", salts=salts)
    query = job.start(
        stream_table(spark, data_dir, "ledger_updates"), availableNow=True
    )
    query.awaitTermination()
    state_rows = {
        operator.operatorName: operator.numRowsTotal
        for operator in query.lastProgress.stateOperators
    }
    assert state_rows["symmetricHashJoin"] == 30 * copies
    assert job.result().count() == 30 * 30
    assert_matches_reference(job.result(), "stream_settlement_match", data_dir)
