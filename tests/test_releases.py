"""Test that published paths never mix outputs from different runs, whether a release succeeds or fails."""

import json
from datetime import date
from itertools import count

import duckdb
import pytest

from cashtide import Settings
from cashtide.cli import main
from cashtide.plans.forecast.run import DASHBOARD_NAMES, release_dashboards
from cashtide.sources import releases
from cashtide.sources.books import read_table
from cashtide.sources.outputs import Outputs
from cashtide.sources.releases import finish_release

NAMES = ("receivables", "forecast", "nested/final")
# Mark the manifest as pending, move three old outputs out and three new ones in, then archive the manifest.
NUM_MOVES = 8


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


def publish(outputs, run_id, names=NAMES):
    return outputs.publish(
        dict.fromkeys(names, outputs.spark.sql(f"SELECT {run_id} AS run"))
    )


def read_published_runs(output_dir):
    """Return the run ID rows at each published path, or None where the path has no Parquet files."""
    files_per_output = (list(output_dir.glob(f"{name}/*.parquet")) for name in NAMES)
    return [
        duckdb.read_parquet(list(map(str, files))).fetchall() if files else None
        for files in files_per_output
    ]


def publish_with_failures(outputs, run_id, should_fail):
    """Publish a run, injecting an OSError into each move whose zero-based index satisfies ``should_fail``."""
    original_move = releases._move
    move_counter = count()

    def move_or_fail(*args):
        if should_fail(next(move_counter)):
            raise OSError("stopped for the test")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(releases, "_move", move_or_fail)
        publish(outputs, run_id)


@pytest.mark.parametrize("name", ["receivables", "forecast", "final"])
def test_interrupted_write_leaves_published_outputs_unchanged(
    outputs, tmp_path, stopped_at, name
):
    publish(outputs, 1)
    with stopped_at(f"/{name}/"):
        publish(outputs, 2)
    assert read_published_runs(tmp_path) == [[(1,)]] * 3


def test_any_failed_move_rolls_back_to_previous_run(spark, outputs, tmp_path):
    publish(outputs, 1)
    for failing_index in range(NUM_MOVES):
        publish_with_failures(outputs, 2, failing_index.__eq__)
        assert finish_release(spark, outputs.folder) == []
        assert read_published_runs(tmp_path) == [[(1,)]] * 3


def test_crash_after_any_move_is_recoverable_without_mixing_runs(
    spark, outputs, tmp_path
):
    publish(outputs, 0)
    for run_id in range(1, NUM_MOVES):
        publish_with_failures(outputs, run_id, run_id.__le__)
        assert len({rows[0] for rows in read_published_runs(tmp_path) if rows}) <= 1
        assert [outputs.table(name).read().first().run for name in NAMES] == [
            run_id
        ] * 3
        assert sorted(finish_release(spark, outputs.folder)) == sorted(NAMES)
        assert read_published_runs(tmp_path) == [[(run_id,)]] * 3
    archived_runs = duckdb.sql(
        f"SELECT run FROM '{tmp_path}/nested/_history/final/0*/*.parquet' ORDER BY filename"
    )
    assert archived_runs.fetchall() == [(run_id,) for run_id in range(NUM_MOVES - 1)]


def test_subsequent_write_completes_interrupted_release_first(outputs, tmp_path):
    publish(outputs, 1)
    publish_with_failures(outputs, 2, lambda move_index: move_index >= 3)
    publish_with_failures(outputs, 3, lambda move_index: move_index >= 2)
    outputs.table("forecast").write(outputs.spark.sql("SELECT 4 AS run"))
    assert read_published_runs(tmp_path) == [[(2,)], [(4,)], [(2,)]]


def test_cli_recovers_interrupted_release(outputs, tmp_path, capsys):
    publish_with_failures(outputs, 1, lambda move_index: move_index >= 2)
    for message in (
        "Released: forecast, nested/final, receivables\n",
        "No release was interrupted.\n",
    ):
        main(["recover", f"--output={tmp_path}"])
        assert capsys.readouterr().out == message
    assert read_published_runs(tmp_path) == [[(1,)]] * 3


def test_nested_releases_commit_with_outer_release_in_one_manifest(outputs, tmp_path):
    with outputs.release() as staged_outputs:
        published = publish(staged_outputs, 1, NAMES[:1]) | publish(
            staged_outputs, 1, NAMES[1:]
        )
        assert (
            published["forecast"].rows.count() == 1
            and read_published_runs(tmp_path) == [None] * 3
        )
    assert (
        published["forecast"].rows.count() == 1
        and read_published_runs(tmp_path) == [[(1,)]] * 3
    )
    [manifest_path] = tmp_path.glob("_history/_releases/*.json")
    assert sorted(json.loads(manifest_path.read_text())["names"]) == sorted(NAMES)


def test_dashboards_and_profiles_stay_consistent_after_interrupted_release(
    spark, small_books, outputs, tmp_path, stopped_at
):
    def list_published_files():
        return {
            file for file in tmp_path.rglob("part-*") if "_history" not in file.parts
        }

    def get_min_pred_dates():
        sql = (
            "SELECT type, min(pred_date) FROM '{}/{}_dashboard/*.parquet' GROUP BY type"
        )
        return [
            dict(duckdb.sql(sql.format(tmp_path, name)).fetchall())
            for name in DASHBOARD_NAMES
        ]

    lines_df = read_table(spark, small_books, "export_lines")
    release_dashboards(lines_df, outputs, Settings(cutoff=date(2024, 7, 21)))
    previous_files = list_published_files()
    previous_dates = get_min_pred_dates()
    with stopped_at("final_dashboard"):
        release_dashboards(lines_df, outputs)
    assert list_published_files() == previous_files

    release_dashboards(lines_df, outputs)
    receivables, forecast, final = get_min_pred_dates()
    assert (
        not list_published_files() & previous_files
        and final == receivables | forecast != previous_dates[2]
    )
