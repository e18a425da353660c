"""Tests that outputs shared by the runs in a series are written only once."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from cashtide.operators.prediction import delay_profiles
from cashtide.operators.weekdays import weekday_profile
from cashtide.plans.forecast.receivables import publish_receivables
from cashtide.plans.series import RunSeries
from cashtide.session import materialize_all
from cashtide.settings import DEFAULT_SETTINGS
from cashtide.sources.books import read_ledger
from cashtide.sources.outputs import Outputs
from tests.books import make_invoice, write_books


def test_later_run_reuses_profiles_and_overwrites_dashboard(spark, tmp_path):
    rows = [
        make_invoice("old", "2024-03-01", paid="2024-03-31"),
        make_invoice(None, "2024-07-25"),
    ] * 2
    ledger_df = read_ledger(spark, write_books(tmp_path / "books", invoice_ledger=rows))
    profiles = materialize_all(weekday_profile(ledger_df), delay_profiles(ledger_df))
    outputs = Outputs(spark, f"{tmp_path}/out")
    files_by_run = []
    with RunSeries() as series:
        for week in (0, 1):
            settings = replace(
                DEFAULT_SETTINGS, cutoff=DEFAULT_SETTINGS.cutoff + timedelta(weeks=week)
            )
            published = publish_receivables(
                ledger_df, *profiles, outputs, settings, series
            )
            files_by_run.append(
                {
                    name: set(Path(output.path).glob("part-*"))
                    for name, output in published.items()
                }
            )

    reused_outputs = {
        name
        for name, parts in files_by_run[1].items()
        if parts and parts == files_by_run[0][name]
    }
    assert (
        reused_outputs == set(series.profiles)
        and len(reused_outputs) == 6
        and len(published) == 9
    )
    assert published["weekday_profile"].rows.first().weekday_count == 2
    assert published["receivables_dashboard"].rows.count() == 2
