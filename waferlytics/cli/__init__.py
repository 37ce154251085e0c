"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from waferlytics.cli import analysis, ticks
from waferlytics.session import build_session
from waferlytics.sources.hourly import NoDataError


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser and register all subcommands."""
    parser = argparse.ArgumentParser(
        "waferlytics", description="Wafer analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    ticks.add_commands(subparsers)
    analysis.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waferlytics").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master), options)
    except (NoDataError, ValueError) as error:
        raise SystemExit(f"waferlytics: {error}") from error
