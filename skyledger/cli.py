"""Command-line interface. See ``python -m skyledger --help``."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from skyledger.jobs import all_jobs
from skyledger.plans.loading.importing import import_delivery
from skyledger.plans.reports.aircraft import write_popular_aircraft
from skyledger.plans.reports.airports import write_top_airports
from skyledger.plans.reports.delays import write_average_delay
from skyledger.plans.reports.suite import write_report_suite
from skyledger.session import build_session
from skyledger.streaming.following import FILE_INGESTION, STREAMING_JOBS, follow
from skyledger.streaming.runner import await_all

REPORTS = {
    "top-airports": (
        write_top_airports,
        "the three airports with most departures in a year",
    ),
    "average-delay": (write_average_delay, "each US airline's mean delay in a year"),
    "popular-aircraft": (
        write_popular_aircraft,
        "each US airline's five most flown types",
    ),
    "all-reports": (
        write_report_suite,
        "all three reports, skipping those already finished",
    ),
}
# Parsers for job parameter values, keyed by the type of the parameter's default.
_OPTION_PARSERS = {
    bool: lambda text: {"true": True, "false": False}[text],
    int: int,
    tuple: lambda text: tuple(text.split(",")),
    datetime.date: datetime.date.fromisoformat,
}


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _run_with_session(function: Callable[..., object], **options: object) -> None:
    function(_get_or_create_session(), **options)


def _list_jobs() -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(
    job: str,
    tables: str,
    parameters: Sequence[str] = (),
    save: str | None = None,
    **given: str,
) -> None:
    function = all_jobs()[job]
    job_params = inspect.signature(function).parameters
    job_kwargs = {}
    for name, text in [
        *given.items(),
        *(pair.partition("=")[::2] for pair in parameters),
    ]:
        try:
            job_kwargs[name] = _OPTION_PARSERS.get(type(job_params[name].default), str)(
                text
            )
        except (KeyError, ValueError):
            raise SystemExit(f"skyledger: {job} does not take {name}={text}") from None
    result_df = function(_get_or_create_session(), tables, **job_kwargs)
    if save:
        result_df.write.mode("errorifexists").parquet(save)
    else:
        result_df.show(truncate=False)


def _run_streams(**options: str) -> None:
    await_all(follow(_get_or_create_session(), **options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skyledger", description="Airline on-time analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[..., None], summary: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    for name, (writer, summary) in REPORTS.items():
        add_arg = add_command(
            name, partial(_run_with_session, writer), f"from CSV files, write {summary}"
        )
        if "year" in inspect.signature(writer).parameters:
            add_arg("--year", required=True)
        add_arg(
            "--size", required=True, help="label of the flights file and the report"
        )
        add_arg("--inpath", required=True, dest="input_prefix")
        add_arg("--outpath", required=True, dest="output_prefix")
        if writer is write_report_suite:
            add_arg(
                "--restart",
                action="store_false",
                dest="resume",
                help="redo finished reports",
            )

    add_arg = add_command(
        "import",
        partial(_run_with_session, import_delivery),
        "store CSV files as tables",
    )
    add_arg("--size", required=True, help="label of the flights file")
    add_arg("--inpath", required=True, dest="input_prefix")
    add_arg("--tables", required=True, help="folder to write the Parquet tables to")
    add_arg(
        "--start-archive",
        action="store_true",
        help="also create the archive and registers",
    )

    add_command(
        "jobs", _list_jobs, "list the jobs that run on a folder of Parquet tables"
    )
    add_arg = add_command("run", _run, "run one of those jobs")
    add_arg("job", choices=all_jobs(), metavar="JOB")
    add_arg(
        "--tables", required=True, help="folder with flights.parquet and the others"
    )
    add_arg("--year", help="for jobs about one year")
    add_arg("--output", help="for jobs that keep tables or files of their own")
    add_arg(
        "--set",
        action="append",
        dest="parameters",
        metavar="NAME=VALUE",
        help="any other",
    )
    add_arg(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )

    add_arg = add_command(
        "follow", _run_streams, "keep a result current as files arrive in a folder"
    )
    add_arg("name", choices=[*STREAMING_JOBS, FILE_INGESTION])
    add_arg("--landing", required=True, help="folder in which the files arrive")
    add_arg(
        "--output", required=True, help="folder for the job's tables and checkpoints"
    )
    add_arg("--tables", help="folder with the registers, for jobs that use them")
    add_arg("--year", help="for the mean delay")
    add_arg(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master and all Spark settings come from ``spark-submit``."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    options.pop("action")(**options)
