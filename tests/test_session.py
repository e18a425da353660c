"""Tests for the shared folder, materialized DataFrames and session configuration."""

import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cashtide import Settings
from cashtide.jobs import JOBS
from cashtide.session import (
    SKEW_CONFIG,
    run_concurrently,
    apply_config_defaults,
    materialize,
    materialized,
    scratch_scope,
    get_shared_folder,
)
from tests.compare import assert_matches_reference


def test_materialize_writes_to_shared_folder(spark):
    folder = urlparse(get_shared_folder(spark)).path
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [urlparse(file).path for file in df.inputFiles()]
        assert df.count() == 3
    assert files and not any(map(os.path.exists, files))


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
    assert not any(
        os.path.exists(urlparse(file).path)
        for df in scoped_dfs
        for file in df.inputFiles()
    )
    assert outer_df.count() == 3


def test_jobs_preserve_session_config_and_respect_state_partitions(
    spark, small_books, tmp_path
):
    session = spark.newSession()
    for key in SKEW_CONFIG:
        session.conf.unset(key)
    original_config = session.conf.getAll
    JOBS["receivables_aging"](session, small_books).collect()
    JOBS["stream_settlement_match"](
        session, small_books, folder=str(tmp_path), state_partitions=3, salts=2
    )
    assert session.conf.getAll == original_config
    assert sorted(
        folder.name for folder in tmp_path.glob("checkpoint/state/0/[0-9]")
    ) == ["0", "1", "2"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_config_takes_precedence_over_defaults(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g"})
    assert (
        apply_config_defaults(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}
        )
        == []
    )
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1g"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="plan_months"):
        Settings(plan_months=0)


@pytest.mark.parametrize(
    "job", ["forecast_with_closures", "net_open_credits", "ledger_csv_ingest"]
)
def test_results_are_independent_of_session_config(
    spark, awkward_books, configure, job
):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    assert_matches_reference(JOBS[job](spark, awkward_books), job, awkward_books)
