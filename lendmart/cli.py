"""Command-line interface to seed tables, refresh the mart, check its status, and run reports or jobs."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from lendmart.errors import LendmartError
from lendmart.mart.sql_reports import STANDARD_REPORTS, run_reports
from lendmart.mart.store import Mart
from lendmart.plans.daily import STAGES, DailyRefresh
from lendmart.plans.status import get_refresh_status
from lendmart.registry import get_all_jobs
from lendmart.session import start_session
from lendmart.sources.jdbc import Database
from lendmart.sources.synthetic import SyntheticLibrary
from lendmart.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 100
_MART_HELP = "the mart's folder"
_OUTPUT_HELP = "a folder or JDBC URL for the whole result, instead of showing it"
_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# Date options default to today, except these: model evaluation needs several months of completed loans.
_DEFAULT_DAYS_AGO = {"test_from": 200, "score_from": 50}
# Timestamps that cannot default to the current time.
_REQUIRED_PARAMETERS = ("snapshot_time",)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendmart").setLevel(logging.INFO)
    try:
        options.command(start_session(), options)
    except LendmartError as error:
        print(f"lendmart: {error}", file=sys.stderr)
        return 1
    return 0


def _seed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write synthetic books, patrons and loans to a folder, failing if the tables already exist."""
    library = SyntheticLibrary(spark, **_options_to_kwargs(SyntheticLibrary, options))
    for entity, df in library.tables().items():
        Warehouse(spark, options.target).write(f"{entity.name}.parquet", df, "fail")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all or selected stages of the daily refresh, or resume an interrupted run."""
    refresh = DailyRefresh(spark, options.source, options.target, options.run_time)
    if options.resume:
        refresh.resume()
    else:
        refresh.run(options.first, options.last)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the status of the last refresh, and fail unless it left the mart in a healthy state."""
    status = get_refresh_status(Warehouse(spark, options.target))
    print(status.notice)
    if not status.is_sound:
        raise LendmartError(
            f"The last refresh of {options.target} did not end with a sound mart"
        )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the standard reports or the given SQL files against a stored mart."""
    statements = {path.stem: path.read_text(encoding="utf-8") for path in options.sql}
    mart = Mart(spark, options.target)
    for name, df in run_reports(
        mart, options.run_time, statements or STANDARD_REPORTS
    ).items():
        _output_result(name, df, options.output)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job."""
    job = get_all_jobs()[options.job]
    _output_result(
        options.job, job(spark, **_options_to_kwargs(job, options)), options.output
    )


def _output_result(name: str, df: DataFrame, output: str | None) -> None:
    if output is None:
        print(name)
        df.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif output.startswith("jdbc:"):
        Database(df.sparkSession, output).write(name, df, "fail")
    else:
        Warehouse(df.sparkSession, output).write(name, df, "fail")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    seed = add_command("seed", _seed)
    seed.add_argument("--target", required=True, help="a folder for the tables")
    _add_options(seed, SyntheticLibrary)

    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "--source", required=True, help="a folder of tables or a JDBC URL"
    )
    refresh.add_argument("--target", required=True, help=_MART_HELP)
    _add_option(refresh, "run_time", datetime)
    refresh.add_argument(
        "--resume", action="store_true", help="needs the stopped run's --run-time"
    )
    refresh.add_argument("--first", choices=STAGES, default=STAGES[0])
    refresh.add_argument("--last", choices=STAGES, default=STAGES[-1])

    add_command("status", _status).add_argument(
        "--target", required=True, help=_MART_HELP
    )

    report = add_command("report", _report)
    report.add_argument("--target", required=True, help=_MART_HELP)
    _add_option(report, "run_time", datetime)
    report.add_argument(
        "--sql", type=Path, nargs="+", default=[], help="one statement per file"
    )
    report.add_argument("--output", help=_OUTPUT_HELP)

    jobs = add_command("run", _run).add_subparsers(
        required=True, dest="job", metavar="JOB"
    )
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        job_parser = jobs.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(job_parser, job)
        job_parser.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def _get_parameters(function: Callable[..., Any]) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each parameter except ``spark``."""
    type_hints = get_type_hints(function)
    return [
        (name, type_hints[name], parameter.default)
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable[..., Any]) -> None:
    """Add a CLI option for each function parameter, expanding dataclasses into their fields."""
    for name, param_type, default in _get_parameters(function):
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        else:
            _add_option(parser, name, param_type, default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any = None
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    if name in _REQUIRED_PARAMETERS:
        default = inspect.Parameter.empty
    elif param_type is datetime:
        default = datetime.now().replace(microsecond=0)
    elif param_type is date:
        default = date.today() - timedelta(days=_DEFAULT_DAYS_AGO.get(name, 0))
    required = default is inspect.Parameter.empty
    parser.add_argument(
        flag,
        type=_CONVERTERS[next(iter(get_args(param_type)), param_type)],
        nargs="+" if get_origin(param_type) is Sequence else None,
        required=required,
        default=default,
        help=None if required or default is None else "default: %(default)s",
    )


def _options_to_kwargs(
    function: Callable[..., Any], options: argparse.Namespace
) -> dict[str, Any]:
    """Convert the parsed options defined by `_add_options` into keyword arguments for ``function``."""
    return {
        name: (
            param_type(**_options_to_kwargs(param_type, options))
            if dataclasses.is_dataclass(param_type)
            else getattr(options, name)
        )
        for name, param_type, _ in _get_parameters(function)
    }
