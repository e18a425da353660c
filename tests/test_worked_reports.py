"""Tests for the mapped dashboard, mapping repair, audits and bridge reports, using hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from cashtide.jobs import JOBS
from cashtide.schemas import ORGANISATION
from tests.books import make_invoice, update, write_books
from tests.compare import assert_same_rows, collect_sorted_rows

# Acme pays after 30 days, on a Wednesday.
HISTORICAL_INVOICE = make_invoice("h", "2024-04-08", paid="2024-05-08")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *ledger, **tables: JOBS[job](
        spark, write_books(tmp_path, invoice_ledger=list(ledger), **tables)
    )


def planned(line, *amounts):
    monthly_amounts = {
        f"fcst_{month}": Decimal(amount) for month, amount in enumerate(amounts)
    }
    return {"unique_id": line, "customer_name1": "x", **monthly_amounts}


def make_mapping_row(line, cust_id="c1", name="acme"):
    return {
        "unique_id": line,
        "customer_name1": "x",
        "customer_name": name,
        "ext_ref": cust_id,
    }


def make_organisation_row(*values):
    return dict(zip(ORGANISATION.columns, values))


def test_duplicate_org_mapping_double_counts_cash_until_repaired(run):
    tables = {
        "revenue_plan": [
            planned("u1", 0, 100),
            planned("u2", 0, 20),
            planned("unmapped", 0, 3),
        ],
        "customer_mapping": [
            make_mapping_row("u1"),
            make_mapping_row("u2", "c2", "beta"),
        ],
        "org_mapping": [
            make_organisation_row("C1", "ACME", "NORTH", "N1", "ANN", "BOB"),
            make_organisation_row("C1", "ACME", "SOUTH", "S1", "ANN", None),
            make_organisation_row("c2", "beta", "west", "w1", "cy", "di"),
            make_organisation_row(None, None, "Pool"),
        ],
    }
    columns = (
        "cust_id",
        "company",
        "collection_agent",
        "amount",
        "string(doc_date)",
        "string(pred_date)",
    )
    # The join is case-sensitive, so Beta is unmatched. It is also null-safe, so the unmapped line matches the null row.
    assert collect_sorted_rows(
        run("forecast_dashboard_mapped", HISTORICAL_INVOICE, **tables), *columns
    ) == [
        ("C1", "NORTH", "BOB", 100, "2024-08-08", "2024-09-11"),
        ("C1", "SOUTH", None, 100, "2024-08-08", "2024-09-11"),
        ("C2", None, None, 20, "2024-08-30", "2024-09-30"),
        (None, "Pool", None, 3, "2024-08-30", "2024-09-30"),
    ]
    tables["org_mapping"] = [
        row.asDict()
        for row in run("org_mapping_repair", HISTORICAL_INVOICE, **tables).collect()
    ]
    repaired_rows = collect_sorted_rows(
        run("forecast_dashboard_mapped", HISTORICAL_INVOICE, **tables), *columns[:4]
    )
    assert repaired_rows == [
        ("C1", "NORTH", "BOB", 100),
        ("C2", "WEST", "DI", 20),
        (None, None, None, 3),
    ]


def test_mapping_repair_prefers_complete_then_recent_then_alphabetical_assignments(run):
    def make_customer_invoice(cust_id, doc_date, company, **overrides):
        return make_invoice(
            "r", doc_date, cust_id=cust_id, company=company, **overrides
        )

    ledger = [
        make_customer_invoice("kept", "2024-07-01", "b"),
        make_customer_invoice("new", "2024-07-01", None),
    ]
    ledger += [
        make_customer_invoice("recent", "2024-02-01", "b"),
        make_customer_invoice("recent", "2024-01-01", "a"),
    ]
    ledger += [
        make_customer_invoice("new", "2024-03-01", "z"),
        make_customer_invoice("new", "2024-02-01", "z"),
    ]
    ledger += [
        make_customer_invoice(None, "2024-07-01", "a"),
        make_customer_invoice("credit only", "2024-07-01", "a", amount=-5),
    ]
    assignments = [
        ("kept", "a"),
        ("KEPT", "A"),
        ("recent", "a"),
        ("recent", "b"),
        ("recent", "0"),
    ]
    assignments += [("tie", "b"), ("tie", "a")]
    repaired_df = run(
        "org_mapping_repair",
        *ledger,
        org_mapping=[
            make_organisation_row(cust_id, "acme", company, "n1")
            for cust_id, company in assignments
        ],
    )
    assert collect_sorted_rows(
        repaired_df, "cust_id", "company", "listed", "action", "last_doc_date"
    ) == [
        ("KEPT", "A", 1, "kept", None),
        ("NEW", "Z", 0, "added", date(2024, 3, 1)),
        ("RECENT", "B", 3, "resolved", date(2024, 2, 1)),
        ("TIE", "A", 2, "resolved", None),
    ]


def test_mapping_audit_reports_first_failed_check_per_plan_key(run):
    mapping = [
        make_mapping_row("2"),
        make_mapping_row("2", "c2"),
        make_mapping_row("3"),
        make_mapping_row("3"),
        make_mapping_row("4", "tbd"),
        make_mapping_row("5", "c9"),
    ]
    mapping += [make_mapping_row("6", name="acme ltd"), make_mapping_row("7")]
    plan = [planned(line, 10, -4, 1) for line in "12345677"]
    audit_df = run(
        "mapping_audit", HISTORICAL_INVOICE, revenue_plan=plan, customer_mapping=mapping
    )
    assert collect_sorted_rows(
        audit_df, "unique_id", "plan_rows", "mapping_rows", "plan_amount", "finding"
    ) == [
        ("1", 1, 0, 11, "unmapped"),
        ("2", 1, 2, 11, "conflicting"),
        ("3", 1, 2, 11, "repeated"),
        ("4", 1, 1, 11, "placeholder"),
        ("5", 1, 1, 11, "no_history"),
        ("6", 1, 1, 11, "no_weekday_profile"),
        ("7", 2, 1, 22, "ok"),
    ]


def test_duplicate_excess_amount_counts_only_open_invoices(run):
    ledger = [make_invoice("a", "2024-07-01", 5)] * 3 + [
        make_invoice("a", "2024-07-01", 5, cust_id="c1 ")
    ]
    ledger += [
        make_invoice("c", "2024-07-02", 7, cust_id="C1"),
        make_invoice("b", "2024-07-02", 7, paid="2024-07-20"),
    ]
    columns = (
        "first_ref",
        "row_count",
        "open_rows",
        "distinct_refs",
        "kind",
        "excess_open_amount",
    )
    duplicates_df = run(
        "duplicate_invoices",
        *ledger,
        *[make_invoice("d", "2024-07-03", cust_id=None)] * 2,
    )
    assert collect_sorted_rows(duplicates_df, *columns) == [
        ("a", 3, 3, 1, "repeated", 10),
        ("b", 2, 1, 2, "rekeyed", 7),
    ]


def test_roll_rates_track_aging_band_transitions_between_month_ends(run):
    # Both are due on 9 April. At the end of April, May and June the open one is 21, 52 and 82 days overdue.
    roll_rates_df = run(
        "aging_roll_rates",
        make_invoice("a", "2024-03-10", 30),
        make_invoice("b", "2024-03-10", 10, paid="2024-04-30"),
    )
    assert collect_sorted_rows(
        roll_rates_df, "from_band", "to_band", "moves", "amount", "roll_rate"
    ) == [
        ("1-30", "31-60", 1, 30, 1),
        ("31-60", "61-90", 1, 30, 1),
        ("current", "1-30", 1, 30, 0.75),
        ("current", "paid", 1, 10, 0.25),
    ]


def test_survival_curve_censors_open_invoices_at_cutoff(run):
    ledger = [
        make_invoice("a", "2024-07-01", paid="2024-07-06"),
        make_invoice("b", "2024-07-18", paid="2024-08-01"),
    ]
    ledger += [
        make_invoice("c", "2024-07-01", paid="2024-07-21"),
        make_invoice("d", "2024-07-08"),
    ]
    curve_df = run("payment_survival_curve", *ledger)
    actual = collect_sorted_rows(
        curve_df, "age_days", "at_risk", "payments", "censored", "unpaid_share"
    )
    assert_same_rows(
        actual, [(5, 4, 1, 0, 0.75), (10, 3, 0, 1, 0.75), (20, 2, 1, 1, 0.375)]
    )


def test_reconciliation_accounts_for_all_open_receivables(run):
    ledger = [
        make_invoice("a", "2024-07-20", 10, doc_serial=None),
        make_invoice("b", "2024-03-29", 15),
    ]
    ledger += [
        make_invoice("c", "2024-07-20", 20, cust_id="new"),
        make_invoice("d", "2024-03-30", 25),
    ]
    ledger += [make_invoice("e", "2024-07-20", 30)]
    actual = collect_sorted_rows(
        run("receivables_reconciliation", HISTORICAL_INVOICE, *ledger),
        "outcome",
        "amount",
        "amount_share",
    )
    outcomes = zip(
        ("no_doc_date", "too_old", "no_history", "outlived", "predicted"),
        (10, 15, 20, 25, 30),
    )
    assert_same_rows(
        actual, [(outcome, amount, amount / 100) for outcome, amount in outcomes]
    )


def test_plan_reconciles_to_forecast(run):
    # Acme is mapped twice and invoiced on the 8th, before the July cutoff. The unmapped line is invoiced on the 30th.
    plan = [
        planned("twice", 100, 200),
        planned("open", 10, 20),
        planned("unmapped", 1, -2),
    ]
    mapping = [
        make_mapping_row("twice"),
        make_mapping_row("twice"),
        make_mapping_row("open", "tbd"),
    ]
    bridge_df = run(
        "plan_reconciliation",
        HISTORICAL_INVOICE,
        revenue_plan=plan,
        customer_mapping=mapping,
    )
    assert collect_sorted_rows(bridge_df) == [
        (0, 111, 100, 10, 201, 200, 0, 1),
        (1, 218, 200, 20, 398, 0, -2, 400),
        *((month, *[0] * 7) for month in (2, 3)),
    ]


def test_forecast_bridge_assigns_reason_to_each_change(run):
    # The 3 July invoice is predicted to be paid on 31 July, which is before the next cutoff.
    ledger = [
        make_invoice(ref, "2024-07-20", 2**n)
        for n, ref in enumerate([None, "same", "void", "raised", "redated"])
    ]
    upserted_rows = [
        make_invoice("raised", "2024-07-20", 9),
        make_invoice("redated", "2024-07-27", 16),
    ]
    upserted_rows += [make_invoice("new", "2024-07-30", 64)]
    updates = [update(i, "2024-07-30", row) for i, row in enumerate(upserted_rows)]
    updates.append(update(9, "2024-07-30", {"ref_nbr": "void"}, "delete"))
    ledger += [HISTORICAL_INVOICE, make_invoice("missed", "2024-07-03", 32)]
    bridge_df = run("forecast_change_bridge", *ledger, ledger_updates=updates)
    assert collect_sorted_rows(bridge_df, "reason", "old_amount", "new_amount") == [
        ("added", 0, 64),
        ("amount_changed", 8, 9),
        ("closed", 4, 0),
        ("dropped", 32, 0),
        ("later", 16, 16),
        ("no_reference", 1, 1),
        ("same", 2, 2),
    ]
