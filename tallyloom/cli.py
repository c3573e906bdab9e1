"""Command-line interface with one subcommand per batch job, plus ``query`` and ``stream``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom import queries
from tallyloom.jobs import (
    books,
    ratings,
    recommendations,
    screen_time,
    sensors,
    surveys,
    text,
)
from tallyloom.session import get_session
from tallyloom.sources.tables import load, read_table_stream
from tallyloom.sources.writers import write_parquet
from tallyloom.streaming.catalogue import STREAMS


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on the tables in a data directory."""
    return queries.get_queries()[name](spark, data_dir)


def stream(
    spark: SparkSession,
    name: str,
    arrivals: str,
    folder: str,
    data_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on a directory of incoming Parquet files, storing its tables and checkpoints in another.

    Static tables are loaded from the data directory. Without a trigger interval, the job stops once it has
    processed all available data.
    """
    job_factory, source_table, static_tables = STREAMS[name]
    if static_tables and data_dir is None:
        raise ValueError(
            f"The stream {name} needs a data folder with the tables {', '.join(static_tables)}."
        )
    job = job_factory(
        spark, folder, *(load(spark, data_dir, table) for table in static_tables)
    )
    job.start(
        read_table_stream(spark, arrivals, source_table), every
    ).awaitTermination()
    return job.result()


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from function signatures: required parameters become positional arguments, others options."""
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (
        text,
        surveys,
        screen_time,
        sensors,
        books,
        ratings,
        recommendations,
    ):
        for job in queries.get_public_functions(module).values():
            _add_command(subparsers, job)
    _add_command(subparsers, query, names=sorted(queries.get_queries()))
    _add_command(subparsers, stream, names=sorted(STREAMS))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and show or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    command, show_rows, save_path = (
        arguments.pop(name) for name in ("command", "show", "save")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    result = command(get_session(f"tallyloom {command.__name__}"), **arguments)
    if save_path:
        result = write_parquet(result, save_path)
    if show_rows:
        result.show(show_rows, truncate=80)


def _add_command(
    subparsers, function: Callable[..., DataFrame], names: Sequence[str] | None = None
) -> None:
    description = inspect.getdoc(function)
    command = function.__name__.replace("_", "-")
    summary = description.splitlines()[0]
    parser = subparsers.add_parser(command, help=summary, description=description)
    parser.set_defaults(command=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        option = parameter.name.replace("_", "-")
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(
                parameter.name,
                type=arg_type,
                choices=names if parameter.name == "name" else None,
            )
        elif arg_type is bool:
            parser.add_argument(f"--{option}", action="store_true")
        else:
            parser.add_argument(
                f"--{option}",
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="also write the whole result as Parquet"
    )
