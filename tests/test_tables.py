"""Tests that table writes are atomic, idempotent and lossless."""

from datetime import date
from decimal import Decimal

import duckdb
import pytest

from cashtide.sources.outputs import Output
from cashtide.sources.tables import KeyedTable, Table
from tests.compare import assert_same_rows, collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        "NULL",
        " padded ",
        "#1",
        'say "hi", twice',
        "back\\slash\\",
        "Fjørd \U0001d538",
    ]
    texts += ["two\nlines", "a\r\nb"]
    rows = [
        (text, 0.1 + 0.2, Decimal("-12.30"), date(1678, 1, 1), True) for text in texts
    ] + [(None,) * 5]
    df = spark.createDataFrame(
        rows, "text string, x double, amount decimal(18,2), day date, flag boolean"
    )
    assert_same_rows(
        Output(spark, f"{tmp_path}/output", "csv").replace(df).collect(), rows
    )


def test_replace_is_visible_only_after_commit(spark, tmp_path, frame, stopped_at):
    table = Table(spark, f"{tmp_path}/table")
    first_version_df = table.replace(frame(("a", 1)))
    with stopped_at("/table/"):
        table.replace(frame(("b", 2)))
    assert collect_sorted_rows(Table(spark, table.path).read()) == [("a", 1)]
    table.replace(frame(("c", 3)))
    assert collect_sorted_rows(Table(spark, table.path).read()) == [("c", 3)]
    assert collect_sorted_rows(first_version_df) == [("a", 1)]


def test_append_is_idempotent_per_label(spark, tmp_path, frame, stopped_at):
    table = Table(spark, f"{tmp_path}/table")
    with stopped_at("/table/"):
        table.append(frame(("a", 1)), "first")
    for label in ("first", "second", "first"):
        table.append(frame(("a", 1)), label)
    assert collect_sorted_rows(table.read()) == [("a", 1)] * 2


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize("max_parts", [2, 16])
def test_upsert_updates_deletes_and_reinserts_keys(spark, tmp_path, frame, max_parts):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, max_parts)
    table.replace(
        frame(
            ("twice", 1), ("twice", 2), ("kept", 3), ("gone", 4), (None, 5), ("back", 6)
        )
    )
    table.upsert(
        frame(("twice", 7)),
        touched=frame(("twice", 0), ("gone", 0), ("back", 0)),
        label="one",
    )
    table.upsert(frame(("back", 8), (None, 9)))
    table.upsert(frame(("twice", 10)))
    table.upsert(frame(("kept", 0)), label="one")
    assert_same_rows(
        table.read().collect(), [("twice", 10), ("kept", 3), ("back", 8), (None, 9)]
    )
    assert len(table.folders()) <= max_parts


def test_small_upserts_are_compacted_without_rewriting_base(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, max_parts=3)
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    [base_dir] = table.folders()
    for batch_id in range(5):
        table.upsert(
            frame(("changed", batch_id)),
            touched=frame((str(batch_id), 0)),
            label=f"batch{batch_id}",
        )
    assert (
        table.folders()[0] == base_dir
        and len(table.folders()) <= 3
        and table.has("batch0")
    )
    assert collect_sorted_rows(
        table.matching(frame(("changed", 0), ("0", 0), ("4", 0)))
    ) == [("changed", 4)]
    assert table.read().count() == 20_000 - 5 + 1


@pytest.mark.parametrize("wanted", [0, 3, 1000])
def test_page_skipping_returns_all_matches(spark, tmp_path, monkeypatch, wanted):
    monkeypatch.setattr("cashtide.sources.tables._BYTES_WORTH_SKIPPING", 0)
    table = KeyedTable(spark, str(tmp_path), ["value"], SCHEMA, found_by=["key"])
    table.replace(
        spark.range(6000).selectExpr(
            "string(nullif(id DIV 2, 0)) AS key", "int(id) AS value"
        )
    )
    matched_df = table.matching(
        spark.range(wanted).selectExpr("string(nullif(id, 0)) AS key")
    )
    assert sorted(row.value for row in matched_df.collect()) == list(range(2 * wanted))


def test_external_readers_see_only_latest_version_at_output_path(
    spark, tmp_path, frame, stopped_at
):
    def read_with_duckdb():
        return duckdb.sql(f"FROM '{tmp_path}/profile/*.csv'").fetchall()

    output = Output(spark, f"{tmp_path}/profile", "csv")
    output.replace(frame(("a", 1)).coalesce(1))
    with stopped_at("/profile/"):
        output.replace(frame(("b", 2)))
    assert read_with_duckdb() == [("a", 1)]
    output.replace(frame(("c", 3)).coalesce(1))
    assert read_with_duckdb() == [("c", 3)]
    assert collect_sorted_rows(spark.read.csv(output.path, header=True)) == [("c", "3")]
    assert collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/_history/profile/000001", header=True)
    ) == [("a", "1")]
