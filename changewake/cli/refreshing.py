"""Commands that refresh the gold layer."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from changewake.cli.commands import (
    AS_OF_ARG,
    FIRST_DAY_ARG,
    LAST_DAY_ARG,
    OUTPUT_ARG,
    CommandGroup,
    argument,
    show,
)
from changewake.plans import summaries
from changewake.plans.gold_refresh import GoldRefresh, refresh_changed_users
from changewake.quality.audits import RECOVERY_LOOKBACK_DAYS
from changewake.warehouse import Warehouse

commands = CommandGroup()

LOOKBACK_ARG = argument(
    "--lookback", "earlier days to redo", type=int, default=RECOVERY_LOOKBACK_DAYS
)


@commands.add(
    argument("--day", "default: the previous UTC day", type=date.fromisoformat),
    OUTPUT_ARG,
)
def daily_run(warehouse: Warehouse, day: date | None, output: str | None) -> None:
    """Overwrite one day of activity, compact its month, validate and report."""
    output_run_report(GoldRefresh.from_silver(warehouse).daily_run(day), output)


@commands.add(FIRST_DAY_ARG, LAST_DAY_ARG, OUTPUT_ARG)
def backfill(warehouse: Warehouse, first: date, last: date, output: str | None) -> None:
    """Recompute a historical date range."""
    output_run_report(GoldRefresh.from_silver(warehouse).backfill(first, last), output)


@commands.add(FIRST_DAY_ARG, LAST_DAY_ARG, OUTPUT_ARG)
def catch_up(warehouse: Warehouse, first: date, last: date, output: str | None) -> None:
    """Compute only the days that no previous run has processed."""
    output_run_report(GoldRefresh.from_silver(warehouse).catch_up(first, last), output)


@commands.add(AS_OF_ARG, LOOKBACK_ARG, OUTPUT_ARG)
def recover(
    warehouse: Warehouse, as_of: date, lookback: int, output: str | None
) -> None:
    """Recompute the lookback window after an outage."""
    output_run_report(
        GoldRefresh.from_silver(warehouse).recover(as_of, lookback), output
    )


@commands.add(
    argument(
        "--since",
        "time of the last run (default: its mark)",
        type=datetime.fromisoformat,
    ),
    OUTPUT_ARG,
)
def refresh_late(
    warehouse: Warehouse, since: datetime | None, output: str | None
) -> None:
    """Recompute only the days that have received new events."""
    output_run_report(
        GoldRefresh.from_silver(warehouse).refresh_late_days(since), output
    )


@commands.add()
def refresh_users(warehouse: Warehouse) -> None:
    """Update changed users' activity rows with their current name, email and active flag."""
    refresh_changed_users(warehouse)


@commands.add(FIRST_DAY_ARG, LAST_DAY_ARG, OUTPUT_ARG)
def stage_and_publish(
    warehouse: Warehouse, first: date, last: date, output: str | None
) -> None:
    """Recompute a date range in staging and publish only if its counts match the source events."""
    output_run_report(
        GoldRefresh.from_silver(warehouse).stage_and_publish(first, last), output
    )


@commands.add()
def summarize(warehouse: Warehouse) -> None:
    """Refresh daily metrics, lifetime totals and daily user sketches from silver."""
    summaries.summarize(warehouse)


def output_run_report(report_df: DataFrame, output: str | None) -> None:
    """Print or write the report for a gold refresh."""
    show(report_df.drop("_version").orderBy("target_date"), output)
