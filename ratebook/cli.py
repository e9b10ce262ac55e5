"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import datetime as dt
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratebook.catalog import all_jobs
from ratebook.loading.snapshot import database_extract
from ratebook.report.blocks import BLOCKS
from ratebook.report.export import FORMATS
from ratebook.session import build_session
from ratebook.sources.database import Database
from ratebook.sources.schemas import INPUT_TABLES, SOURCE_TABLES
from ratebook.sources.tables import open_tables
from ratebook.storage.csv_files import write_csv

# Option value parsers, keyed by the type annotation of the job parameter.
_TYPE_PARSERS = {int: int, float: float, str: str, dt.date: dt.date.fromisoformat}

# Help text for parameters shared by several jobs.
_HELP = {
    "target": "folder of the stored result; if left out, a new scratch folder",
    "files_per_batch": "most files to read in one micro-batch",
    "interval": "keep polling at this interval, such as '1 minute'",
    "exact_text": "compare texts exactly, not ignoring case and trailing spaces",
}
_CHOICES = {"block": list(BLOCKS), "file_format": FORMATS, "table": list(SOURCE_TABLES)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either show its first rows or write the full result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratebook").setLevel(logging.INFO)
    run = options.pop("run")
    output = options.pop("output")
    as_csv = options.pop("csv")
    result = run(build_session(), **options)
    if output is None:
        result.show()
    elif as_csv:
        write_csv(result, output)
    else:
        result.write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratebook")
    commands = parser.add_subparsers(metavar="JOB", required=True)

    def add_command(function: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        command = commands.add_parser(
            function.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "--output", help="new folder to write the returned rows to"
        )
        command.add_argument(
            "--csv", action="store_true", help="write CSV instead of Parquet"
        )
        return command

    _add_database_options(add_command(database_extract))
    for _, function in sorted(all_jobs().items()):
        _add_job_options(add_command(function), function)
    return parser


def _add_database_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file with url and, optionally, options, table_names and connections",
    )
    command.add_argument("--target", required=True, help="folder of the snapshot")
    command.add_argument("--years", type=int, nargs="+")
    command.add_argument("--agents", type=int, nargs="+")
    command.set_defaults(run=_run_database_extract)


def _add_job_options(command: argparse.ArgumentParser, function: Callable) -> None:
    command.add_argument("--source", required=True, help="folder of the input tables")
    command.add_argument(
        "--input",
        dest="inputs",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="take one input table from another Parquet path or from a .csv file",
    )
    for parameter in list(
        inspect.signature(function, eval_str=True).parameters.values()
    )[2:]:
        _add_parameter(command, parameter)
    command.set_defaults(run=partial(_run_job, function))


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Expose a job parameter as an option, unless its type cannot be parsed from a string."""
    name = parameter.name
    type_args = typing.get_args(parameter.annotation)
    param_type = type_args[0] if type(None) in type_args else parameter.annotation
    add_option = partial(command.add_argument, "--" + name.replace("_", "-"))
    if param_type is bool:
        add_option(action="store_true", help=_HELP.get(name))
    elif parameter.default is parameter.empty:
        add_option(type=_TYPE_PARSERS[param_type], required=True)
    elif param_type in _TYPE_PARSERS:
        help_text = _HELP.get(name, "default: %(default)s")
        add_option(
            type=_TYPE_PARSERS[param_type],
            default=parameter.default,
            choices=_CHOICES.get(name),
            help=help_text,
        )


def _run_database_extract(
    spark: SparkSession, connection: Path, **parameters
) -> DataFrame:
    return database_extract(
        spark, Database(**json.loads(connection.read_text())), **parameters
    )


def _run_job(
    function: Callable,
    spark: SparkSession,
    source: str,
    inputs: list[list[str]],
    **parameters,
) -> DataFrame:
    overrides = {name: _read_table(spark, name, path) for name, path in inputs}
    return function(
        spark, open_tables(spark, source).replacing(**overrides), **parameters
    )


def _read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read an input table from Parquet or CSV.

    Requests and allow-lists are maintained manually, so they may be CSV exports of a spreadsheet.
    """
    if name not in INPUT_TABLES:
        raise SystemExit(
            f"unknown input {name!r}; choose from {', '.join(INPUT_TABLES)}"
        )
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    schema = INPUT_TABLES[name].ddl
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
