"""Tests for multiline CSV parsing against Python's csv module. The notes and malformed lines are synthetic."""

import csv
import gzip
import io
import random

import pytest

from cashtide.plans.ingest.loads import load_ledger_files
from cashtide.schemas import LEDGER
from cashtide.sources.exports import ValidatedExports
from cashtide.sources.outputs import Outputs
from cashtide.sources.text_files import read_raw_lines, assemble_multiline_records
from tests.compare import collect_sorted_rows

HEADER = ",".join(["Note", *(field.header for field in LEDGER.fields)])


def make_csv_record(note, ref_nbr="007", amount="10"):
    return f"{note},{ref_nbr},North,n1,c1,Café,NA,,45400.5,45430,,{amount},present,#N/A"


@pytest.fixture
def tiny_blocks(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "151",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, f"{tmp_path}/out")


def test_records_are_reassembled_across_block_boundaries(spark, folder, tiny_blocks):
    rng = random.Random(3)
    fields = [
        "".join(rng.choices('aé",\n\n\r ', k=rng.randint(0, 9))) for _ in range(600)
    ]
    # These fields span entire blocks, so some blocks contain no quote and others no line break.
    fields[100:103] = ["line\n" * 120, "x" * 500, '"a","b"\n' * 50]
    records = []
    for start in range(0, len(fields), 3):
        csv.writer(buffer := io.StringIO(), lineterminator="\r\n").writerow(
            fields[start : start + 3]
        )
        records.append(buffer.getvalue().removesuffix("\n").encode("latin-1"))
    (folder / "cut.csv").write_bytes(b"\n".join(records))
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"\n".join(records) + b"\n"))

    lines_df = read_raw_lines(spark, str(folder))
    assert lines_df.select("block").distinct().count() > 20
    actual = sorted(assemble_multiline_records(lines_df).collect())
    start_line_numbers = [
        1 + sum(record.count(b"\n") + 1 for record in records[:i])
        for i in range(len(records))
    ]
    assert [(row.line_no, bytes(row.raw_bytes)) for row in actual] == list(
        zip(start_line_numbers, records)
    ) * 2


def test_notes_load_verbatim_and_malformed_records_are_quarantined_intact(
    folder, outputs, tiny_blocks
):
    quoted_record = f"memo\r\n\n{make_csv_record('inner', 'not a record')}\n"
    malformed = [
        make_csv_record('"one\ntwo"') + ",",
        make_csv_record("", amount='"1\n2"'),
        make_csv_record('5" pipe'),
    ]
    lines = [
        HEADER,
        make_csv_record(f'"{quoted_record}"', "a"),
        "",
        *malformed,
        make_csv_record("NA", "b"),
        make_csv_record("NA", "b"),
    ]
    lines += [
        make_csv_record('" ""x""\n"', '"c\nd"') + "\r",
        make_csv_record('"never closed'),
        make_csv_record("", "lost with it"),
    ]
    (folder / "a.csv").write_bytes("\n".join(lines).encode("latin-1"))
    multiline_header = HEADER.replace("Note", '"Other\nname"')
    (folder / "b.csv").write_bytes(
        f"{multiline_header}\n{make_csv_record('memo', 'e')}\n".encode("latin-1")
    )

    for _ in range(2):
        loaded_df = load_ledger_files(str(folder), outputs)
    assert loaded_df.columns == ["file_name", "record_no", "note", *LEDGER.columns]
    assert collect_sorted_rows(
        loaded_df,
        "right(file_name, 5)",
        "record_no",
        "ref_nbr",
        "note",
        "customer_name",
    ) == [
        ("a.csv", 1, "a", quoted_record, "Café"),
        ("a.csv", 2, "b", "NA", "Café"),
        ("a.csv", 3, "b", "NA", "Café"),
        ("a.csv", 4, "c\nd", ' "x"\n', "Café"),
        ("b.csv", 1, "e", None, "Café"),
    ]
    rejected_df = outputs.log("noted_ledger_quarantine").read()
    assert sorted(
        collect_sorted_rows(
            rejected_df, "line_no", "reason", "decode(raw_bytes, 'ISO-8859-1')"
        )
    ) == [
        *zip((7, 9, 11), ("bad_shape", "bad_number", "bad_shape"), malformed),
        (17, "bad_shape", "\n".join(lines[-2:])),
    ]


def test_oversized_record_with_unclosed_quote_is_rejected_line_by_line(
    spark, folder, tiny_blocks
):
    lines = [
        HEADER,
        make_csv_record('"a\nb"'),
        make_csv_record('"never closed'),
        *[make_csv_record("")] * 30,
    ]
    (folder / "a.csv").write_bytes("\n".join(lines).encode("latin-1"))
    records_df = assemble_multiline_records(
        read_raw_lines(spark, str(folder)), max_record_bytes=1000
    )
    exports = ValidatedExports(
        records_df.selectExpr("'ledger/a.csv' AS file_name", *records_df.columns[1:]),
        [LEDGER],
    )
    assert collect_sorted_rows(exports.accepted(LEDGER), "line_no") == [(2,)]
    assert sorted(collect_sorted_rows(exports.rejected(), "line_no", "reason")) == [
        (line, "bad_shape") for line in range(4, 35)
    ]


def test_empty_folder_and_empty_files_yield_no_records(folder, outputs):
    assert load_ledger_files(str(folder), outputs).collect() == []
    (folder / "empty.csv").touch()
    (folder / "header.csv").write_text(f"\n{HEADER}\n")
    assert load_ledger_files(str(folder), outputs).collect() == []
