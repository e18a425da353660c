"""Tests for the receivables and plan forecasts against a hand-calculated example, and for run outputs."""

from datetime import date, datetime
from decimal import Decimal
from functools import reduce
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cashtide import Settings
from cashtide.cli import main
from cashtide.jobs import JOBS
from cashtide.schemas import LEDGER, MAPPING, ORGANISATION, plan_feed
from cashtide.sources.outputs import Outputs
from tests.books import make_export_rows, make_invoice, write_books
from tests.compare import assert_matches_reference, collect_sorted_rows

# Acme pays after 75, 30, 30, 20 and 20 days, four times on a Wednesday and once on a Friday.
LEDGER_ROWS = [
    make_invoice("h1", "2024-01-05", paid="2024-03-20"),
    make_invoice("h2", "2024-04-08", paid="2024-05-08"),
    make_invoice("h3", "2024-05-06", paid="2024-06-05"),
    make_invoice("h4", "2024-06-06", paid="2024-06-26"),
    make_invoice("h5", "2024-07-06", paid="2024-07-26"),
    make_invoice("o1", "2024-07-20", 100),
    make_invoice("o2", "2024-07-01", 200),
    make_invoice("o3", "2024-05-20", 350),
    make_invoice("o4", "2024-03-30", 400),
    make_invoice("o5", "2024-03-29", 500),
    make_invoice("o6", "2024-07-25", 600, cust_id="c2", customer_name="béta"),
    make_invoice("o7", "2024-07-22", -50),
]
PLAN_ROWS = [
    {
        "unique_id": unique_id,
        "customer_name1": "x",
        **{f"fcst_{n}": Decimal(amount) for n, amount in enumerate(amounts)},
    }
    for unique_id, amounts in {
        "u1": (1000, 2000, 3000, 4000),
        "u2": (10, 20, 0),
        "u3": (5, 5, 5, 5),
    }.items()
]
MAPPING_ROWS = [
    {
        "unique_id": "U1",
        "customer_name1": "X",
        "customer_name": "Acme",
        "ext_ref": "c1",
    },
    {"unique_id": "u3", "customer_name1": "x", "ext_ref": "tbd-1"},
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {
        "invoice_ledger": LEDGER_ROWS,
        "revenue_plan": PLAN_ROWS,
        "customer_mapping": MAPPING_ROWS,
    }
    data_dir = write_books(tmp_path_factory.mktemp("example"), **tables)
    return lambda job, **options: JOBS[job](spark, data_dir, **options)


def test_customer_payment_and_billing_profiles(run):
    assert collect_sorted_rows(
        run("weekday_profile"), "weekday_rank", "collection_weekday", "weekday_share"
    ) == [
        (1, "Wednesday", 0.8),
        (2, "Friday", 0.2),
    ]
    candidate_delays = collect_sorted_rows(
        run("candidate_delays"), "rung", "delay_days", "offset_days"
    )
    assert candidate_delays == [(1, 20, 16), (2, 35, 31), (3, 75, 71)]
    assert collect_sorted_rows(run("trailing_mean_dso"), "cust_id", "mean_dso") == [
        ("C1", 25)
    ]
    assert collect_sorted_rows(
        run("trailing_invoice_day"), "cust_id", "invoice_day"
    ) == [("C1", 16.5)]


def test_predicts_open_invoices_from_candidate_delays(run):
    assert collect_sorted_rows(
        run("predict_open_invoices"), "ref_nbr", "age_days", "string(pred_date)", "week"
    ) == [
        ("o1", 8, "2024-08-07", 2),
        ("o2", 27, "2024-08-07", 2),
        ("o3", 69, "2024-07-31", 1),
        ("o4", 120, None, None),
        ("o6", 3, None, None),
    ]
    assert collect_sorted_rows(run("receivables_forecast")) == [(1, 350), (2, 300)]


def test_planned_invoices_use_customer_profiles_or_defaults(run):
    columns = (
        "string(invoice_date)",
        "unique_id",
        "amount",
        "string(pred_date)",
        "week",
    )
    assert collect_sorted_rows(run("plan_forecast_records"), *columns) == [
        ("2024-07-30", "U2", 10, "2024-08-29", 5),
        ("2024-08-16", "U1", 2000, "2024-09-11", 7),
        ("2024-08-30", "U2", 20, "2024-09-30", 10),
        ("2024-09-16", "U1", 3000, "2024-10-16", 12),
        ("2024-10-16", "U1", 4000, "2024-11-13", 16),
    ]


def test_counts_tied_modes(run):
    columns = ("payments", "mode_frequency", "tied_modes", "mode_dso", "mode_share")
    assert collect_sorted_rows(run("dso_mode_frequency"), *columns) == [
        (5, 2, 2, 20, 0.4)
    ]


def test_extended_candidates_cover_invoice_older_than_all_base_candidates(run):
    # The extra candidates are 90, 105, 120, 135. From 30 March, 116 days end on 24 July and 131 on Thursday 8 August.
    predictions_df = run("extended_candidates_prediction").where(
        "ref_nbr IN ('o1', 'o4')"
    )
    assert collect_sorted_rows(
        predictions_df, "ref_nbr", "rung", "string(pred_date)"
    ) == [("o1", 1, "2024-08-07"), ("o4", 7, "2024-08-14")]


def test_weekday_pivot_assigns_all_cash_to_wednesdays(run):
    assert collect_sorted_rows(run("week_weekday_pivot")) == [
        (1, None, None, 350, None, None),
        (2, None, None, 300, None, None),
    ]


def test_credit_note_applies_to_oldest_invoice_outside_forecast(run):
    assert collect_sorted_rows(run("net_receivables_forecast")) == [
        (1, 350, 0, 350),
        (2, 300, 0, 300),
    ]


def test_late_top_customer_shifts_cash_by_four_weeks(run):
    columns = ("week", "forecast_amount", "stressed_amount", "cumulative_shortfall")
    expected = [
        (1, 350, 0, 350),
        (2, 300, 0, 650),
        (3, 0, 0, 650),
        (4, 0, 0, 650),
        (5, 0, 350, 300),
        (6, 0, 300, 0),
    ]
    assert collect_sorted_rows(run("late_customer_stress"), *columns) == expected


def test_forecast_dashboard_contains_only_planned_invoices(spark, run, tmp_path):
    assert run("combined_dashboard", outputs=Outputs(spark, str(tmp_path))).count() == 8
    grouped = spark.read.parquet(f"{tmp_path}/forecast_dashboard").groupBy(
        "type", "company", "ref_nbr", "cust_id"
    )
    assert collect_sorted_rows(grouped.sum("amount")) == [
        ("Forecast", "", "", "C1", 9000),
        ("Forecast", "", "", None, 30),
    ]


def test_schedule_is_anchored_to_clamped_first_invoice_date(run):
    february_settings = Settings(cutoff=date(2024, 2, 11), plan_start=date(2024, 2, 1))
    unmapped_df = run("plan_invoice_schedule", settings=february_settings).where(
        "unique_id = 'U2'"
    )
    assert collect_sorted_rows(unmapped_df, "invoice_date") == [
        (date(2024, month, 29),) for month in (2, 3, 4, 5)
    ]


@pytest.mark.parametrize(("tries", "old_invoice"), [(7, None), (8, "2024-08-07")])
def test_due_date_fallback_respects_max_tries(run, tries, old_invoice):
    fallback_df = run("due_date_fallback", tries=tries).where(
        "history_pred_date IS NULL"
    )
    assert collect_sorted_rows(fallback_df, "ref_nbr", "string(pred_date)") == [
        ("o4", old_invoice),
        ("o6", "2024-08-23"),
    ]


def test_jobs_accept_custom_tokens_keys_and_metrics(run):
    assert run("strict_plan_records").count() == 3
    assert run("strict_plan_records", tokens=["1"]).count() == 0
    settings = Settings(history_start=date(2024, 6, 1))
    profile_df = run(
        "agent_delay_profile", settings=settings, keys=["company"], metric="amount"
    )
    assert collect_sorted_rows(profile_df, "company", "count", "mean") == [
        ("NORTH", 3, 10)
    ]


def test_predictions_match_reference_with_custom_settings(spark, awkward_books):
    settings = Settings(
        cutoff=date(2024, 6, 30),
        history_start=date(2024, 3, 1),
        gap_days=5,
        lead_days=1,
    )
    predictions_df = JOBS["predict_open_invoices"](spark, awkward_books, settings)
    parameters = {
        "cutoff": "2024-06-30",
        "history_start": "2024-03-01",
        "gap": "5",
        "lead": "1",
    }
    assert_matches_reference(
        predictions_df, "predict_open_invoices", awkward_books, **parameters
    )


def test_rerun_after_interruption_overwrites_fixed_outputs_and_keeps_timestamped_ones(
    spark, run, tmp_path, stopped_at
):
    def read_timestamped_files():
        return {
            file: file.read_bytes() for file in tmp_path.glob("*_28_07_24_06_05_04/*")
        }

    first_outputs, second_outputs = (
        Outputs(spark, str(tmp_path), datetime(2024, 7, day, 6, 5, 4))
        for day in (28, 29)
    )
    totals = collect_sorted_rows(run("cash_forecast_run", outputs=first_outputs))
    first_run_files = read_timestamped_files()
    with stopped_at("plan_forecast_records"):
        run("cash_forecast_run", outputs=second_outputs)

    assert (
        collect_sorted_rows(run("cash_forecast_run", outputs=second_outputs)) == totals
    )
    assert first_run_files and read_timestamped_files() == first_run_files
    assert len(list(tmp_path.glob("[!_]*"))) == 7 + 2 * 7
    assert second_outputs.table("receivables_dashboard").read().count() == 3
    assert second_outputs.stamped_csv("plan_forecast_records").read().count() == 5
    assert {"doc_weekday", "terms_days", "week"} <= set(
        second_outputs.stamped_csv("predict_open_invoices").read().columns
    )


@pytest.mark.parametrize(("note", "options"), [("ø", []), ("ø\r\nø", ["--multiline"])])
def test_cli_runs_forecast_on_csv_files(spark, tmp_path, capsys, note, options):
    organisation_rows = [
        {"cust_id": "C1", "customer_name": "ACME", "collection_agent": "Rémy"}
    ]
    args = [
        "forecast",
        "--cutoff=2024-07-28",
        "--history-start=2024-01-01",
        "--closure=2024-07-31",
    ]
    for feed, rows in {
        LEDGER: LEDGER_ROWS,
        plan_feed(): PLAN_ROWS,
        MAPPING: MAPPING_ROWS,
        ORGANISATION: organisation_rows,
    }.items():
        lines = [[f"{feed.name} note", *(field.header for field in feed.fields)]]
        lines += [
            [f'"{note}"', *(str(row.get(column)) for column in feed.columns)]
            for row in rows
        ]
        Path(tmp_path, f"{feed.name}.csv").write_text(
            "".join(",".join(line) + "\r\n" for line in lines), "latin-1"
        )
        args.append(f"--{feed.name}={tmp_path}/{feed.name}.csv")
    main([*args, *options, f"--output={tmp_path}/out", "--run-time=2024-07-29T08:00"])

    outputs = Outputs(spark, f"{tmp_path}/out", datetime(2024, 7, 29, 8))
    detail_df = outputs.stamped_csv("predict_open_invoices").read()
    assert collect_sorted_rows(
        detail_df.where("ref_nbr = 'o3'"), "pred_date", "`ledger note`"
    ) == [("2024-08-02", note)]
    assert {"plan note", "mapping note"} <= set(
        outputs.stamped_csv("plan_invoice_schedule").read().columns
    )
    dashboard_df = (
        outputs.table("final_dashboard")
        .read()
        .groupBy("type", "collection_agent")
        .sum("amount")
    )
    assert collect_sorted_rows(dashboard_df) == [
        ("ARAging", None, 650),
        ("Forecast", None, 30),
        ("Forecast", "Rémy", 9000),
    ]
    stdout = capsys.readouterr().out
    assert all(
        f"{name}: {tmp_path}/out/{name}\n" in stdout
        for name in ("quarantine", "forecast_dashboard")
    )

    # An August run needs a November column, which this plan lacks.
    with pytest.raises(SystemExit, match="No usable record in: plan"):
        main([*args, *options, "--cutoff=2024-08-04", f"--output={tmp_path}/out"])
    assert (
        collect_sorted_rows(outputs.table("refused_quarantine").read(), "reason")
        == [("bad_header",)] * 3
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/forecast_dashboard"), "sum(amount)"
    ) == [(9030,)]


def test_release_overwrites_dashboards_unless_refused(spark, tmp_path):
    lines = []
    for feed, rows in {
        LEDGER: LEDGER_ROWS,
        plan_feed(): PLAN_ROWS,
        MAPPING: MAPPING_ROWS,
    }.items():
        records = (
            ",".join(str(row.get(column)) for column in feed.columns) for row in rows
        )
        lines += make_export_rows(
            f"{feed.name}/a.csv",
            ",".join(field.header for field in feed.fields),
            *records,
        )
    log_df = JOBS["dashboard_release"](
        spark, write_books(tmp_path, export_lines=lines), weeks=[-5, 0, 5]
    )
    expected_dashboards = [
        ("final", 8, 9680, "2024-07-31"),
        ("forecast", 5, 9030, "2024-08-29"),
    ]
    expected_dashboards += [("receivables", 3, 650, "2024-07-31")]
    columns = (
        "string(cutoff)",
        "status",
        "empty_feeds",
        "dashboard",
        "row_count",
        "amount",
        "string(first_pred_date)",
    )
    assert collect_sorted_rows(log_df, *columns) == [
        *(
            ("2024-06-23", "refused", "plan", dashboard[0], 0, 0, None)
            for dashboard in expected_dashboards
        ),
        *(
            ("2024-07-28", "published", None, *dashboard)
            for dashboard in expected_dashboards
        ),
        *(
            ("2024-09-01", "refused", "plan", *dashboard)
            for dashboard in expected_dashboards
        ),
    ]


def test_batched_releases_match_individual_releases_and_read_fewer_rows(
    spark, tmp_path, rows_read
):
    lines = make_export_rows("notes", "a,b", "1,2")
    plan_rows = [row | {"fcst_4": 7} for row in PLAN_ROWS]
    feeds = {
        LEDGER: [*LEDGER_ROWS, {"amount": 1}] * 50,
        plan_feed(Settings(plan_months=5)): plan_rows,
    }
    for feed, rows in (feeds | {MAPPING: MAPPING_ROWS}).items():
        records = (
            ",".join(["memo", *(str(row.get(column)) for column in feed.columns)])
            for row in rows
        )
        header = ",".join(
            [f"{feed.name} note", *(field.header for field in feed.fields)]
        )
        lines += make_export_rows(
            f"{feed.name}/a.csv", header, *records, "", "cut short"
        )
    data_dir = write_books(tmp_path / "books", export_lines=lines)

    def run_releases(folder, *weeks):
        outputs = Outputs(spark, f"{tmp_path}/{folder}", datetime(2024, 7, 29))
        return JOBS["dashboard_release"](spark, data_dir, outputs=outputs, weeks=weeks)

    def read_outputs(folder):
        tables = [
            *(tmp_path / folder).glob("[!_]*"),
            *(tmp_path / folder).glob("prepared/[!_]*"),
        ]
        files = {
            table.name: sorted(table.glob("part-*"))
            for table in tables
            if table.name != "prepared"
        }
        return {
            name: {row for file in parts for row in read_part_file(file)}
            for name, parts in files.items()
        }

    def read_part_file(file):
        return (
            file.read_text().splitlines()
            if file.suffix == ".csv"
            else map(str, pq.read_table(file).to_pylist())
        )

    # Two runs in July, one in August, and a refused one in September.
    logs = []
    batched_rows_read = rows_read(
        lambda: logs.append(run_releases("series", -1, 0, 1, 5))
    )
    individual_rows_read = rows_read(
        lambda: logs.extend(run_releases("alone", week) for week in (-1, 0, 1, 5))
    )
    assert batched_rows_read < 0.7 * individual_rows_read
    assert collect_sorted_rows(logs[0]) == collect_sorted_rows(
        reduce(DataFrame.union, logs[1:])
    )
    assert collect_sorted_rows(logs[0].where("dashboard = 'final'"), "status") == [
        ("published",)
    ] * 3 + [("refused",)]
    assert (
        read_outputs("series") == read_outputs("alone")
        and len(read_outputs("series")["quarantine"]) == 4
    )


def test_cli_list_sql_and_run_commands(spark, small_books, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    main(["sql", "receivables_aging"])
    assert "FROM invoice_ledger" in capsys.readouterr().out
    main(
        [
            "run",
            "receivables_aging",
            f"--data={small_books}",
            f"--output={tmp_path}",
            "--cutoff=2024-05-05",
        ]
    )
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_matches_reference(
        result_df, "receivables_aging", small_books, cutoff="2024-05-05"
    )
