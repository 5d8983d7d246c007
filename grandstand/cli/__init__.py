"""Run a job on your own paths and topics, or a named query on a folder of tables.

A LOG is a folder of Parquet files or kafka://host:port/topic. A streaming job resumes when it is
started again with the same --state, and stops cleanly on Ctrl-C.
"""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from grandstand.cli import batch, streams
from grandstand.queries import catalog
from grandstand.session import build_session
from grandstand.streaming.runner import stopping_on_signal

COMMANDS = {**streams.commands, **batch.commands}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="grandstand", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalog().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("grandstand").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    spark = spark or build_session(settings=dict(args.conf))
    with (
        stopping_on_signal(spark) if args.command in streams.commands else nullcontext()
    ):
        handler(spark, args)
