"""Command-line interface. Run with ``python -m cashtide`` or ``spark-submit`` on ``__main__.py``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from cashtide.definitions import render_definition, is_defined
from cashtide.functions.business_days import (
    DEFAULT_YEARS,
    BusinessCalendar,
    federal_holidays,
)
from cashtide.jobs import JOBS
from cashtide.plans.forecast.run import run_from_files, summarise_outputs
from cashtide.plans.ingest.inputs import EmptyFeedError
from cashtide.session import build_session
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.outputs import Outputs
from cashtide.sources.releases import finish_release


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="stamp of the outputs (default: now)",
    )
    common.add_argument(
        "--plan-months",
        type=int,
        help="number of month columns in the plan (default: 4)",
    )
    common.add_argument(
        "--due-date-tries",
        type=int,
        help="date invoices without history from their due date",
    )
    common.add_argument(
        "--closure",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="a further day without payments",
    )

    parser = argparse.ArgumentParser(
        prog="cashtide", description="Forecast weekly cash from the receivables books."
    )
    subparsers = parser.add_subparsers(required=True)

    forecast = subparsers.add_parser(
        "forecast", parents=[common], help="run the weekly forecast on CSV exports"
    )
    for feed in ("ledger", "plan", "mapping"):
        forecast.add_argument(
            f"--{feed}",
            required=True,
            help=f"file, folder or pattern of the {feed} export",
        )
    forecast.add_argument(
        "--organisation",
        help="export of who looks after each customer, for the final dashboard",
    )
    forecast.add_argument("--output", required=True, help="folder for all outputs")
    forecast.add_argument(
        "--multiline", action="store_true", help="let quoted fields span lines"
    )
    forecast.set_defaults(command=_forecast)

    recover = subparsers.add_parser(
        "recover", help="complete a release that was interrupted among its moves"
    )
    recover.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    recover.add_argument("--output", required=True, help="folder of the outputs")
    recover.set_defaults(command=_recover_releases)

    run = subparsers.add_parser(
        "run", parents=[common], help="run one job on a folder of Parquet tables"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output",
        help="folder for the job's tables and result (default: print the first rows)",
    )
    run.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of a stream's state, fixed at its first start",
    )
    run.add_argument(
        "--salts",
        type=int,
        help="tasks that may share one document in a join of two streams",
    )
    run.set_defaults(
        command=_run_job,
        cutoff=DEFAULT_SETTINGS.cutoff,
        plan_start=DEFAULT_SETTINGS.plan_start,
    )

    for subparser in (forecast, run):
        date_options = {"type": date.fromisoformat, "required": subparser is forecast}
        subparser.add_argument(
            "--cutoff", help="the day on which the books were exported", **date_options
        )
        subparser.add_argument(
            "--history-start",
            help="learn delays from payments since this day",
            **date_options,
        )
        subparser.add_argument(
            "--plan-start",
            type=date.fromisoformat,
            help="a day in the plan's first month",
        )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    sql = subparsers.add_parser("sql", help="print the SQL that defines a job's result")
    sql.add_argument("job", choices=list(filter(is_defined, JOBS)), metavar="JOB")
    sql.set_defaults(command=lambda arguments: print(render_definition(arguments.job)))
    return parser


def _build_settings(arguments: argparse.Namespace) -> Settings:
    """Build settings from the CLI arguments, extending the holiday calendar to cover the cutoff."""
    overrides = {
        field.name: getattr(arguments, field.name, None) for field in fields(Settings)
    }
    years = {
        *DEFAULT_YEARS,
        *range(arguments.cutoff.year - 1, arguments.cutoff.year + 4),
    }
    overrides["calendar"] = BusinessCalendar(federal_holidays(years)).with_closures(
        arguments.closure
    )
    overrides["plan_start"] = arguments.plan_start or arguments.cutoff
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _forecast(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    outputs = Outputs(spark, arguments.output, arguments.run_time)
    paths = (arguments.ledger, arguments.plan, arguments.mapping)
    try:
        published = run_from_files(
            *paths,
            outputs,
            _build_settings(arguments),
            arguments.organisation,
            arguments.multiline,
        )
    except EmptyFeedError as exc:
        raise SystemExit(f"Nothing was published. {exc}") from exc
    summarise_outputs(spark, published).orderBy("output_name").show(
        len(published), truncate=False
    )
    print("\n".join(f"{name}: {published[name].path}" for name in sorted(published)))


def _recover_releases(arguments: argparse.Namespace) -> None:
    names = finish_release(build_session(arguments.master), arguments.output)
    print(
        f"Released: {', '.join(sorted(names))}"
        if names
        else "No release was interrupted."
    )


def _run_job(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    job = JOBS[arguments.job]
    outputs = Outputs(spark, arguments.output, arguments.run_time)
    options = {
        "settings": _build_settings(arguments),
        "outputs": outputs,
        "folder": outputs.path(arguments.job),
    }
    options |= {
        name: value
        for name in ("state_partitions", "salts")
        if (value := getattr(arguments, name))
    }
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(spark, arguments.data, **job_kwargs)
    if arguments.output:
        table = outputs.table(f"results/{arguments.job}")
        table.replace(result_df)
        print(table.path)
    else:
        result_df.show(truncate=False)


def _list_jobs(arguments: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    print(
        "\n".join(
            f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        )
    )
