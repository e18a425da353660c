"""Tests for additional prediction rules and reports, using small inputs with hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from cashtide.definitions import render_definition
from cashtide.jobs import JOBS
from tests.books import CUTOFF, make_invoice, update, write_books
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

# Acme pays after 30 days, on a Wednesday.
HISTORICAL_INVOICE = make_invoice("h", "2024-04-08", paid="2024-05-08")
MAPPING_ROWS = [
    {"unique_id": "u1", "customer_name1": "x", "customer_name": "acme", "ext_ref": "c1"}
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *ledger, **tables: JOBS[job](
        spark, write_books(tmp_path, invoice_ledger=list(ledger), **tables)
    )


def plan_row(*amounts, **overrides):
    monthly_amounts = {
        f"fcst_{month}": Decimal(amount) for month, amount in enumerate(amounts)
    }
    return {"unique_id": "u1", "customer_name1": "x", **monthly_amounts, **overrides}


def test_prediction_falls_back_to_coarser_grains_in_order(run):
    # Entity n1 has only a 30-day delay; its company also has a 60-day delay. Saturdays roll back to Friday.
    predictions_df = run(
        "company_stats_fallback",
        HISTORICAL_INVOICE,
        make_invoice(
            "h2", "2024-04-08", paid="2024-06-07", cust_id="c9", company_id="n2"
        ),
        make_invoice("own", "2024-07-20"),
        make_invoice("entity", "2024-07-20", cust_id="new"),
        make_invoice("company", "2024-06-23", cust_id="new"),
        make_invoice(
            "stranger", "2024-07-20", cust_id="new", company="south", company_id="s1"
        ),
    )
    assert collect_sorted_rows(
        predictions_df, "ref_nbr", "basis", "string(pred_date)"
    ) == [
        ("company", "company", "2024-08-02"),
        ("entity", "company_id", "2024-08-15"),
        ("own", "company+cust_id", "2024-08-21"),
        ("stranger", None, None),
    ]
    assert "RECURSIVE" not in render_definition("company_stats_fallback")


def test_candidate_dates_near_cutoff_snap_to_two_days_after_cutoff(run):
    # With a different customer name, the account keeps its 30-day delay but has no preferred weekday.
    rows = [
        make_invoice(
            str(days), str(CUTOFF + timedelta(days - 30)), customer_name="other"
        )
        for days in (-7, -6, 9, 10)
    ]
    predictions = dict(
        collect_sorted_rows(
            run("near_cutoff_prediction", HISTORICAL_INVOICE, *rows),
            "int(ref_nbr)",
            "string(pred_date)",
        )
    )
    assert predictions == {
        -7: None,
        -6: "2024-07-30",
        9: "2024-07-30",
        10: "2024-07-31",
    }


def test_delays_are_shared_by_customer_name_across_ids_and_companies(run):
    predictions_df = run(
        "predict_by_customer_name",
        HISTORICAL_INVOICE,
        make_invoice("o", "2024-07-20", cust_id="c2", company="south"),
    )
    assert collect_sorted_rows(
        predictions_df, "standard_pred_date", "string(pred_date)", "week"
    ) == [(None, "2024-08-15", 3)]


def test_identity_group_predicts_renumbered_account_without_changing_others(run):
    predictions_df = run(
        "predict_by_identity_group",
        HISTORICAL_INVOICE,
        *[make_invoice("quick", "2024-04-08", paid="2024-04-28", cust_id="c3")] * 3,
        make_invoice("kept", "2024-07-20"),
        make_invoice("renumbered", "2024-07-20", cust_id="c2"),
        make_invoice("elsewhere", "2024-07-20", cust_id="c2", company="south"),
    )
    assert collect_sorted_rows(
        predictions_df,
        "ref_nbr",
        "basis",
        "string(standard_pred_date)",
        "string(pred_date)",
    ) == [
        ("elsewhere", None, None, None),
        ("kept", "account", "2024-08-21", "2024-08-21"),
        ("renumbered", "group", None, "2024-08-05"),
    ]


def test_rules_are_scored_against_actual_payment_week(run):
    # The 30-day delay ends on Monday 19 August, in week 4. Only the near_cutoff rule predicts a week earlier.
    payment_update = update(
        1, "2024-08-21", make_invoice("o", "2024-07-20", 100, paid="2024-08-21")
    )
    scores_df = run(
        "prediction_rule_scorecard",
        HISTORICAL_INVOICE,
        make_invoice("o", "2024-07-20", 100),
        ledger_updates=[payment_update],
    )
    actual = collect_sorted_rows(
        scores_df,
        "rule",
        "dated_amount",
        "mean_weeks_off",
        "week_hit_rate",
        "weekly_cash_error",
    )
    perfect_scores = [
        (rule, 100, 0, 1, 0)
        for rule in ("standard", "due_date_fallback", "extended_ladder", "mean_delay")
    ]
    assert actual == sorted([*perfect_scores, ("near_cutoff", 100, 1, 0, 2)])


def test_credit_notes_offset_oldest_invoices_first(run):
    rows = (
        make_invoice("old", "2024-07-05", 40),
        make_invoice("new", "2024-07-20", 100),
        make_invoice("credit", "2024-07-22", -50),
    )
    assert collect_sorted_rows(
        run("net_receivables_forecast", HISTORICAL_INVOICE, *rows)
    ) == [(1, 40, 40, 0), (4, 100, 10, 90)]


def test_fortnightly_cadence_predicts_next_payment_run(run):
    payment_dates = [
        "2024-05-01",
        "2024-05-15",
        "2024-05-15",
        "2024-05-29",
        "2024-06-13",
        "2024-07-11",
    ]
    cadence_df = run(
        "payment_run_cadence",
        *(make_invoice("i", "2024-04-01", paid=day) for day in payment_dates),
    )
    assert collect_sorted_rows(cadence_df) == [
        ("C1", 14, 5, 1.2, 0.75, date(2024, 7, 11), date(2024, 8, 8))
    ]


def test_peak_exposure_sums_overlapping_invoices(run):
    rows = make_invoice("a", "2024-02-01", 300, paid="2024-03-10"), make_invoice(
        "b", "2024-03-01", 100
    )
    assert collect_sorted_rows(run("peak_exposure", *rows)) == [
        ("NORTH", "C1", 400, date(2024, 3, 1), 100, 0.25)
    ]


def test_billing_gaps_flag_only_missed_monthly_invoices(run):
    schedules = {
        "stopped": (range(1, 7), 5),
        "steady": (range(1, 8), 5),
        "late": (range(1, 7), 29),
        "rare": ([1, 6], 5),
    }
    rows = [
        make_invoice("i", str(date(2024, month, day)), cust_id=cust_id)
        for cust_id, (months, day) in schedules.items()
        for month in months
    ]
    assert collect_sorted_rows(run("billing_gaps", *rows)) == [
        ("NORTH", "STOPPED", date(2024, 6, 5), 5, 10, 10)
    ]


def test_early_invoice_overlaps_plan_for_same_month(run):
    rows = make_invoice("usual", "2024-06-30"), make_invoice("early", "2024-07-10", 400)
    overlap_df = run(
        "plan_ledger_overlap",
        *rows,
        revenue_plan=[plan_row(1000, 2000)],
        customer_mapping=MAPPING_ROWS,
    )
    assert collect_sorted_rows(overlap_df) == [("C1", 1000, 400, 400)]


def test_collection_effectiveness_counts_only_collectible_amounts(run):
    rows = make_invoice("paid", "2024-05-10", 30, paid="2024-06-05"), make_invoice(
        "due", "2024-05-10"
    )
    report_df = run(
        "collection_effectiveness", *rows, make_invoice("new", "2024-06-20")
    )
    actual = collect_sorted_rows(
        report_df, "month(month)", "collected", "left_overdue", "effectiveness"
    )
    assert actual == [(5, 0, 0, None), (6, 30, 10, 0.75)]


def test_receivables_movement_reconciles_weekly_balances(run):
    ledger = [
        make_invoice("two", "2024-07-01", 100),
        make_invoice("two", "2024-07-01", 50, company="south"),
    ]
    ledger += [make_invoice(None, "2024-07-01", 7), HISTORICAL_INVOICE]
    insert = update(1, "2024-07-29", make_invoice("new", "2024-07-29", 20))
    updates = [
        insert,
        insert,
        update(2, "2024-07-29", make_invoice("new", "2024-07-29", 25)),
    ]
    updates += [
        update(
            3, "2024-08-04", make_invoice("two", "2024-07-01", 150, paid="2024-08-04")
        )
    ]
    updates += [update(4, "2024-08-12", make_invoice("h", "2024-04-08"))]
    updates += [update(5, "2024-08-12", {"ref_nbr": "new"}, "delete")]
    assert collect_sorted_rows(
        run("receivables_movement", *ledger, ledger_updates=updates)
    ) == [
        ("NORTH", 1, 107, 20, -100, 0, 0, 5, 32),
        ("NORTH", 3, 32, 0, 0, -25, 10, 0, 17),
        ("SOUTH", 1, 50, 0, -50, 0, 0, 0, 0),
        ("SOUTH", 3, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_snapshot_diff_reports_changed_rows_and_columns(run):
    unchanged, duplicated, deleted, paid = (
        make_invoice(ref, "2024-07-01") for ref in ("same", "twice", "gone", "paid")
    )
    upserted_rows = [
        unchanged | {"dso_days": float("nan")},
        duplicated,
        paid | {"status": "past", "company": "North"},
        HISTORICAL_INVOICE,
    ]
    updates = [update(i, "2024-08-01", row) for i, row in enumerate(upserted_rows)]
    updates += [update(9, "2024-08-01", deleted, "delete")]
    assert collect_sorted_rows(
        run(
            "ledger_snapshot_diff",
            unchanged,
            duplicated,
            duplicated,
            deleted,
            paid,
            ledger_updates=updates,
        )
    ) == [
        ("gone", "removed", 1, 0, 10, 0, None),
        ("h", "added", 0, 1, 0, 10, None),
        ("paid", "changed", 1, 1, 10, 10, "company,status"),
        ("twice", "changed", 2, 1, 20, 10, ""),
    ]


def test_plan_backtest_has_no_lookahead_bias(run):
    # As of 19 May, Acme's history shows invoicing on the 8th and payment 30 days later, on a Wednesday.
    later_invoices = [
        make_invoice("slow", "2024-06-08", 190, paid="2024-08-20"),
        make_invoice("unknown", "2024-05-18", paid="2024-09-02"),
    ]
    later_invoices += [
        make_invoice("new", "2024-06-01", 5, paid="2024-07-09", cust_id="c2")
    ]
    later_invoices += [make_invoice("beyond", "2024-09-01", paid="2024-09-02")]
    plans = [plan_row(100, 200, plan_cutoff=date(2024, 5, 19))]
    weekly_df = run(
        "plan_cash_backtest",
        HISTORICAL_INVOICE,
        *later_invoices,
        plan_history=plans,
        customer_mapping=MAPPING_ROWS,
    ).drop("plan_cutoff")
    assert sorted(collect_sorted_rows(weekly_df)) == [
        (8, 200, 5, 5, True),
        (14, 0, 190, 0, False),
    ]


@pytest.mark.parametrize("books", ["small_books", "awkward_books", "empty_books"])
def test_batched_plan_backtest_matches_individual_backtests(spark, request, books):
    data_dir = request.getfixturevalue(books)
    expected = []
    for (cutoff,) in run_sql(
        data_dir, "SELECT DISTINCT plan_cutoff::TEXT FROM plan_history"
    ).fetchall():
        expected += run_sql(
            data_dir,
            render_definition("replayed_plan", cutoff=cutoff, plan_start=cutoff),
        ).fetchall()
    assert_same_rows(JOBS["plan_cash_backtest"](spark, data_dir).collect(), expected)
