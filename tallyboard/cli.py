"""Command-line interface: `python -m tallyboard JOB --input FOLDER [options]`.

Options are generated from each job function's parameters, so `as_of` becomes `--as-of`.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, time
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallyboard.catalog import JOBS
from tallyboard.plans.bonus.targets import Target, Targets
from tallyboard.reporting import Period
from tallyboard.session import build_session
from tallyboard.sources.tables import describe_read_failure
from tallyboard.streaming.runner import StreamSource


def day(text: str) -> date:
    """Parse a YYYY-MM-DD date, or 'today' for scheduled runs."""
    return date.today() if text == "today" else date.fromisoformat(text)


def period(text: str) -> Period:
    """Parse a start and end date separated by a slash."""
    start, end = text.split("/")
    return Period(day(start), day(end))


def numbers(text: str) -> list[int]:
    """Parse a comma-separated list of integers."""
    return [int(part) for part in text.split(",")]


def file_text(path: str) -> str:
    """Read a local UTF-8 text file."""
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def targets(path: str) -> Targets:
    """Load a JSON file that maps each metric to the fields of its `Target`."""
    return {
        metric: Target(**fields)
        for metric, fields in json.loads(file_text(path)).items()
    }


# (parser, metavar) for each option, looked up by parameter name first and then by type.
_OPTION_PARSERS = {
    "template": (file_text, "HTML_FILE"),
    "output": (str, "FOLDER"),
    "landing": (str, "FOLDER"),
    "deposits": (str, "FOLDER"),
    "address": (str, "HTML_FILE"),
    Targets: (targets, "JSON_FILE"),
    Period: (period, "FIRST/LAST"),
    date: (day, "DAY"),
    time: (time.fromisoformat, "HH:MM"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    Sequence[int]: (numbers, "N,N,..."),
    str: (str, "TEXT"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyboard", description="Operations KPIs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--input", required=True, metavar="FOLDER", help="what to read"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result here, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        _add_options(command, job)
    return parser


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    type_hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = _unwrap_optional(type_hints[name])
        if param_type is StreamSource:
            _add_options(command, StreamSource)
        elif parameter.default is not parameter.empty and (
            name in _OPTION_PARSERS or param_type in _OPTION_PARSERS
        ):
            parse_value, metavar = (
                _OPTION_PARSERS.get(name) or _OPTION_PARSERS[param_type]
            )
            show_default = isinstance(parameter.default, date | time | int | str)
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=parse_value,
                metavar=metavar,
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}" if show_default else None,
            )


def _unwrap_optional(kind: object) -> object:
    if isinstance(kind, UnionType):
        return next(member for member in get_args(kind) if member is not NoneType)
    return kind


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = dict(vars(arguments))
    job_name, input_dir, output_dir, num_rows = (
        options.pop(key) for key in ("job", "input", "save", "show")
    )
    stream_fields = [field.name for field in dataclasses.fields(StreamSource)]
    if stream_options := {
        key: options.pop(key) for key in stream_fields if key in options
    }:
        options["arrivals"] = StreamSource(**stream_options)
    result = JOBS[job_name](spark, input_dir, **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=60)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyboard").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, arguments)
    except Exception as error:
        if reason := describe_read_failure(error):
            raise SystemExit(f"Cannot read the input: {reason}") from error
        raise
    finally:
        spark.stop()
