"""CLI command registration. A function's name, docstring and parameters define its interface."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from changewake.sources.export import export_json

Argument = tuple[str, dict[str, Any]]

_MAX_DISPLAY_ROWS = 1000
_ALL_ROWS = 2**31 - 1


class CheckFailed(Exception):
    """Raised when a command runs to completion but one of its checks fails."""


def argument(name: str, description: str, **options: Any) -> Argument:
    """Define a command argument. ``options`` are passed to ``add_argument``."""
    return name, {"help": description, **options}


class CommandGroup:
    """A group of commands. Each is called with the warehouse and its own arguments."""

    def __init__(self) -> None:
        self._declared: list[tuple[Callable, tuple[Argument, ...]]] = []

    def add(self, *arguments: Argument) -> Callable[[Callable], Callable]:
        """Register the decorated function as a command."""

        def register(handler: Callable) -> Callable:
            self._declared.append((handler, arguments))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for each registered command."""
        for handler, arguments in self._declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for flag, options in arguments:
                parser.add_argument(flag, **options)


def show(df: DataFrame, output: str | None = None) -> None:
    """Print a small report (one row per day or table) in full, or write it to a new directory."""
    if output is None:
        df.show(_ALL_ROWS, truncate=False)
    else:
        df.write.parquet(output)


def show_or_write(
    df: DataFrame, output: str | None, output_format: str = "parquet"
) -> None:
    """Print the first rows of a result of any size, or write the full result to a directory."""
    if output is None:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif output_format == "json":
        export_json(df, output)
    else:
        df.write.parquet(output)


def month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


OUTPUT_ARG = argument(
    "--output", "write the whole result to this new Parquet folder instead"
)
MONTH_ARG = argument("month", "as YYYY-MM", type=month)
FEED_ARG = argument("feed", "which changes", choices=["users", "events"])
TOPIC_ARG = argument("topic", "a folder of messages, or kafka://host:port/name")
FIRST_DAY_ARG = argument(
    "first", "the first day, as YYYY-MM-DD", type=date.fromisoformat
)
LAST_DAY_ARG = argument("last", "the last day, included", type=date.fromisoformat)
AS_OF_ARG = argument("as_of", "the day to take as today", type=date.fromisoformat)
FEED_TOPIC_ARGS = (
    argument("users", "the user topic"),
    argument("events", "the event topic"),
)
