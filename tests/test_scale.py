"""Scalability tests for large, skewed ledgers."""

import contextlib
import io
import re

import pytest

from cashtide.jobs import JOBS
from cashtide.operators.joins import lookup
from cashtide.sources.tables import KeyedTable
from tests.compare import assert_matches_reference


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_lookup_against_aggregate_spreads_hot_key_across_partitions(
    spark, configure, no_broadcasts, adaptive
):
    configure(
        {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_key_expr = "string(IF(id % 3 = 0, 0, id)) AS key"
    df = spark.range(120_000, numPartitions=16).selectExpr(
        skewed_key_expr, "xxhash64(id) AS x"
    )
    counts_df = df.groupBy("key").count()

    def get_max_partition_rows(joined_df):
        return (
            joined_df.selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
            .task.value_counts()
            .max()
        )

    assert get_max_partition_rows(df.join(counts_df, "key", "left")) > 40_000
    assert get_max_partition_rows(lookup(df, counts_df, ["key"])) < 15_000


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_lookup_spreads_duplicate_rows_across_partitions_without_aqe(
    spark, configure, no_broadcasts, how
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    df = spark.range(60_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"], how)
    result_pdf = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert len(result_pdf) == 60_000 and (result_pdf.key == 0).sum() == 20_000
    assert result_pdf.task.value_counts().max() < 10_000


@pytest.mark.parametrize(
    "job",
    [
        "predict_open_invoices",
        "weekly_cash_outlook",
        "strict_plan_records",
        "receivables_backtest",
    ],
)
def test_forecasts_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, small_books, no_broadcasts, job
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast",
        get_query_plan(JOBS[job](spark, small_books)),
    )


def test_joins_to_an_unwritten_table_are_optimised_away(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint")
    table.upsert(spark.range(3))
    assert "Join" not in get_query_plan(table.read())


def test_status_amount_and_date_filters_are_pushed_down(spark, small_books):
    plan = get_query_plan(JOBS["predict_open_invoices"](spark, small_books))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert len(pushed_filters) == 3 and all(
        "EqualTo(status," in scan and "GreaterThan(amount," in scan
        for scan in pushed_filters
    )
    assert (
        "GreaterThanOrEqual(doc_serial,45381" in plan
        and "GreaterThanOrEqual(collection_serial,45292" in plan
    )
    assert (
        sum(
            "collection_agent" in columns
            for columns in re.findall(r"ReadSchema: (.*)", plan)
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", ["predict_open_invoices", "receivables_aging", "net_open_credits"]
)
def test_results_match_reference_with_many_partitions(
    spark, awkward_books, no_broadcasts, many_slices, job
):
    assert_matches_reference(JOBS[job](spark, awkward_books), job, awkward_books)
