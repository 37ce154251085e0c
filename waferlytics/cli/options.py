"""Command-line options and helpers shared by subcommands."""

import dataclasses
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waferlytics.streaming.runner import Schedule

_MAX_ROWS_SHOWN = 100


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand named after ``handler``, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_dataclass_options(parser: ArgumentParser, settings_cls: type) -> None:
    """Add a command-line option for each field of a settings dataclass."""
    group = parser.add_argument_group(settings_cls.__doc__.splitlines()[0].rstrip("."))
    for field in dataclasses.fields(settings_cls):
        group.add_argument(
            "--" + field.name.replace("_", "-"),
            type=str if field.default is None else type(field.default),
            default=field.default,
            help="default: %(default)s",
        )


def read_dataclass_options[Settings](
    options: Namespace, settings_cls: type[Settings]
) -> Settings:
    """Build a settings dataclass from the options added by ``add_dataclass_options``."""
    return settings_cls(
        **{f.name: getattr(options, f.name) for f in dataclasses.fields(settings_cls)}
    )


def add_output_option(parser: ArgumentParser) -> None:
    """Add the ``--out`` option, the output directory for result tables."""
    parser.add_argument(
        "--out", help="folder for the tables as Parquet; without it they are shown"
    )


def write_or_show_tables(options: Namespace, **tables: DataFrame) -> None:
    """Write each table as Parquet to a new subdirectory of ``--out`` if set, else show its first rows."""
    for name, df in tables.items():
        if options.out:
            df.write.parquet(f"{options.out}/{name}")
        else:
            print(name)
            df.show(_MAX_ROWS_SHOWN, truncate=False)


def add_schedule_options(parser: ArgumentParser) -> None:
    """Add the input directory, checkpoint and trigger interval options for a streaming job."""
    parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="folder that keeps the job's progress"
    )
    parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )


def read_schedule(options: Namespace) -> Schedule:
    """Build a ``Schedule`` from the options added by ``add_schedule_options``."""
    return Schedule(options.checkpoint, options.interval)
