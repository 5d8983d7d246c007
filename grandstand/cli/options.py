"""Command registration helpers and shared CLI options."""

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from grandstand.operators.counts import Windows
from grandstand.sources.tables import read_with_schema
from grandstand.streaming.consumers import OffsetStore
from grandstand.streaming.relay import RELAY_GROUP

Args = argparse.Namespace
Action = Callable[[SparkSession, Args], None]


class Option(NamedTuple):
    """A CLI flag and its ``argparse`` keyword arguments."""

    flag: str
    settings: dict


class Commands(dict[str, tuple[Action, Sequence[Option]]]):
    """Registry of actions and their options, keyed by command name. An action's docstring is its help text."""

    def add(self, name: str, *options: Option) -> Callable[[Action], Action]:
        """Return a decorator that registers an action as the command ``name``."""

        def register(action: Action) -> Action:
            self[name] = action, options
            return action

        return register


def path_option(flag: str, description: str, metavar: str = "PATH") -> Option:
    """Build a required path or address option."""
    return Option(flag, {"required": True, "help": description, "metavar": metavar})


def number_option(flag: str, default: int | None, description: str) -> Option:
    """Build an optional integer option."""
    help_text = (
        description if default is None else f"{description} (default: {default})"
    )
    return Option(
        flag, {"type": int, "default": default, "metavar": "N", "help": help_text}
    )


STATE = path_option("--state", "shared folder for positions and open windows")
OUTPUT = path_option("--output", "folder to write to")
REJECTS = path_option("--rejects", "folder for the rows that are set aside")

SUBMISSIONS = path_option("--source", "submissions")
REACTIONS = path_option("--source", "stored reactions")
COUNT_LOG = path_option("--source", "the count log", "LOG")
FRAMES = path_option("--source", "frames handed to the socket servers")
CLUSTERS = path_option("--clusters", "the table of delivery clusters")
CONNECTIONS = path_option("--connections", "the socket servers' log")
EVENT_LOG_SINK = path_option("--sink", "the event log", "LOG")
RELAY_LOG_SINK = path_option("--sink", "the log to forward to", "LOG")
GROUP = Option(
    "--group",
    {
        "default": RELAY_GROUP,
        "help": f"the relay's consumer group (default: {RELAY_GROUP})",
    },
)
COMMITS = (
    Option(
        "--commits",
        {
            "metavar": "PATH",
            "help": "offset commits to read and add to (default: in --state)",
        },
    ),
    Option(
        "--imported",
        {
            "metavar": "PATH",
            "help": "a further table of offset commits, which is only read",
        },
    ),
)

WINDOW_SHAPE = (
    number_option("--window", Windows.size, "window length in seconds"),
    number_option("--slide", Windows.slide, "seconds between window starts"),
    number_option(
        "--lateness",
        Windows.lateness,
        "seconds that a window stays open behind the newest event",
    ),
)
WINDOWS = (
    *WINDOW_SHAPE,
    number_option(
        "--threshold", Windows.threshold, "only counts above this are published"
    ),
)


def windows_from_args(args: Args) -> Windows:
    """Build the window configuration from the ``WINDOWS`` or ``WINDOW_SHAPE`` options."""
    return Windows(
        args.window,
        args.slide,
        args.lateness,
        getattr(args, "threshold", Windows.threshold),
    )


def commits_from_args(spark: SparkSession, args: Args) -> OffsetStore:
    """Build the offset store from the ``COMMITS`` options."""
    imported_df = (
        read_with_schema(spark, args.imported, "offset_commits")
        if args.imported
        else None
    )
    return OffsetStore(args.commits or f"{args.state}/commits", imported_df)
