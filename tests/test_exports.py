"""Tests for CSV export ingestion. All malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from cashtide import Settings
from cashtide.plans.forecast.run import run_from_exports
from cashtide.plans.ingest.loads import (
    check_files,
    load_ledger,
    load_plan,
    load_full_refresh,
)
from cashtide.schemas import LEDGER, MAPPING, TABLE_SCHEMAS
from cashtide.sources.exports import (
    ValidatedExports,
    read_export_files,
    unpack_extra_columns,
)
from cashtide.sources.outputs import Outputs
from tests.books import make_export_rows
from tests.compare import collect_sorted_rows

LEDGER_HEADER = ",".join(field.header for field in LEDGER.fields)
MAPPING_HEADER = ",".join(field.header for field in MAPPING.fields)


def make_ledger_line(ref_nbr="007", name="Café", amount="10"):
    return f"{ref_nbr},North,n1,c1,{name},NA,,45400.5,45430,,{amount},present,#N/A"


@pytest.fixture
def lines(spark):
    return lambda *files: spark.createDataFrame(
        [row for file in files for row in file], TABLE_SCHEMAS["export_lines"]
    )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, f"{tmp_path}/out")


def test_preserves_text_fields_and_rounds_amounts_to_cents(lines, outputs):
    records = [
        make_ledger_line(name='" A, ""B"" \\"', amount="-2.345") + "\r",
        make_ledger_line('"NULL"', 'x""y', "0.004"),
    ]
    ledger_df = load_ledger(
        lines(make_export_rows("ledger/a.csv", "", LEDGER_HEADER, *records)), outputs
    )
    assert collect_sorted_rows(
        ledger_df,
        "line_no",
        "ref_nbr",
        "customer_name",
        "bu_leader",
        "doc_serial",
        "amount",
    ) == [
        (3, "007", ' A, "B" \\', None, 45400.5, Decimal("-2.35")),
        (4, None, 'x""y', None, 45400.5, Decimal("0.00")),
    ]


def test_quarantines_invalid_records_with_first_reason_and_raw_bytes(lines, outputs):
    malformed_lines = [
        make_ledger_line(name='"open', amount="x"),
        make_ledger_line() + ",",
        make_ledger_line(amount='"1,250.00"'),
    ]
    lines_df = lines(
        make_export_rows(
            "ledger/a.csv", LEDGER_HEADER, make_ledger_line(), *malformed_lines
        ),
        make_export_rows("ledger/b.csv", LEDGER_HEADER.lower(), "é"),
        make_export_rows("ledger/blank.csv", "\r"),
    )
    assert collect_sorted_rows(check_files(lines_df, [LEDGER], outputs)) == [
        ("ledger/a.csv", "ledger", 4, 1, 0, 2, 1),
        ("ledger/b.csv", "ledger", 1, 0, 1, 0, 0),
        ("ledger/blank.csv", "ledger", 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        outputs.table("quarantine").read(),
        "line_no",
        "reason",
        "decode(raw_bytes, 'ISO-8859-1')",
    ) == [
        (2, "bad_header", "é"),
        *zip((3, 4, 5), ("bad_shape", "bad_shape", "bad_number"), malformed_lines),
    ]


def test_long_quoted_field_is_not_truncated(lines, outputs):
    name = 'a"b,' * 100_000
    line = make_ledger_line(name='"' + name.replace('"', '""') + '"')
    assert (
        load_ledger(
            lines(make_export_rows("ledger/a.csv", LEDGER_HEADER, line)), outputs
        )
        .first()
        .customer_name
        == name
    )


def test_file_is_loaded_exactly_once_after_interruption(lines, outputs, stopped_at):
    first_file, second_file = (
        make_export_rows(
            f"ledger/{name}.csv",
            LEDGER_HEADER,
            make_ledger_line(),
            make_ledger_line(),
            "bad",
        )
        for name in "ab"
    )
    with stopped_at("ledger_quarantine"):
        load_ledger(lines(first_file), outputs)
    assert load_ledger(lines(first_file), outputs).count() == 2
    assert load_ledger(lines(first_file, second_file), outputs).count() == 4
    assert collect_sorted_rows(
        outputs.log("ledger_quarantine").read(), "file_name"
    ) == [("ledger/a.csv",), ("ledger/b.csv",)]


def test_full_refresh_overwrites_mapping(lines, outputs):
    for customer_id in ("old", "0042"):
        load_full_refresh(
            lines(
                make_export_rows(
                    "mapping/m.csv", MAPPING_HEADER, f"b,s,1,u,x,y,{customer_id}"
                )
            ),
            MAPPING,
            outputs,
        )
    assert collect_sorted_rows(outputs.table("mapping").read(), "ext_ref") == [
        ("0042",)
    ]


def test_load_plan_accepts_custom_month_headers(lines, outputs):
    header = "Jan,BFC,SFC,Billing Customer ID,Unique ID,Customer Name1,Dec,Feb"
    lines_df = lines(
        make_export_rows("plan/p.csv", header, "2,b,s,1,u,acme,1,not a number")
    )
    plan_df = load_plan(
        lines_df,
        outputs,
        Settings(plan_start=date(2025, 12, 15)),
        month_headers=["Dec", "Jan"],
    )
    months = collect_sorted_rows(plan_df, "month_offset", "plan_month", "amount")
    assert months == [(0, date(2025, 12, 1), 1), (1, date(2026, 1, 1), 2)]


def test_extra_columns_pass_through_without_name_collisions(lines):
    lines_df = lines(
        make_export_rows(
            "ledger/a.csv",
            f"{LEDGER_HEADER},Memo,Memo,AMOUNT,a.b`c",
            make_ledger_line() + ",one,two,three,four",
        ),
        make_export_rows("ledger/b.csv", LEDGER_HEADER, make_ledger_line("008")),
    )
    valid_df = ValidatedExports(lines_df, [LEDGER]).accepted(LEDGER, extras=True)
    with_extras, without_extras = (
        row.asDict()
        for row in unpack_extra_columns(valid_df, valid_df).orderBy("ref_nbr").collect()
    )
    extras = {"Memo": "one", "Memo.14": "two", "AMOUNT_": "three", "a.b`c": "four"}
    assert (
        extras.items() <= with_extras.items()
        and dict.fromkeys(extras).items() <= without_extras.items()
    )


def test_wide_file_does_not_drop_extra_columns_of_other_files(lines, outputs):
    extra_columns = [f"Extra {i}" for i in range(501)]
    lines_df = lines(
        make_export_rows(
            "ledger/a.csv",
            f"{LEDGER_HEADER},Currency,Memo",
            make_ledger_line() + ",EUR,hello",
        ),
        make_export_rows(
            "ledger/b.csv",
            ",".join([LEDGER_HEADER, *extra_columns]),
            make_ledger_line("008") + ",x" * 501,
        ),
    )
    detail_df = run_from_exports(lines_df, outputs)["predict_open_invoices"].rows
    assert set(extra_columns) < set(detail_df.columns)
    assert collect_sorted_rows(
        detail_df, "ref_nbr", "Currency", "Memo", "`Extra 500`"
    ) == [
        ("007", "EUR", "hello", None),
        ("008", None, None, "x"),
    ]


def test_line_numbers_are_sequential_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    raw_lines = [f"é{i}\r".encode("latin-1") if i % 7 else b"" for i in range(1, 1000)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(b"\n".join(raw_lines))
    lines_df = read_export_files(spark, {"ledger": str(tmp_path)}).where(
        "file_name LIKE 'ledger/%b.csv'"
    )
    assert sorted(
        (row.line_no, bytes(row.raw_bytes)) for row in lines_df.collect()
    ) == list(enumerate(raw_lines, 1))
