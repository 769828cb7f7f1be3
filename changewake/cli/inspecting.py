"""Commands that read the warehouse: checks, queries and exports."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from changewake.cli.commands import (
    FEED_ARG,
    FIRST_DAY_ARG,
    LAST_DAY_ARG,
    OUTPUT_ARG,
    TOPIC_ARG,
    CheckFailed,
    CommandGroup,
    argument,
    show_or_write,
    show,
)
from changewake.operators.days import day_range, collect_distinct_days
from changewake.plans import loads
from changewake.quality import monitoring, reconciliation
from changewake.quality.monitoring import Layers
from changewake.schemas import FEEDS
from changewake.session import cached
from changewake.sources.topics import open_topic
from changewake.streaming.lag import MAX_LAG_MESSAGES, LagMonitor
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import GOLD_USER_ACTIVITY, LAYER_TABLES, SILVER_USERS

log = logging.getLogger(__name__)
commands = CommandGroup()


@commands.add(
    argument("text", "a Spark SQL query"),
    argument("--output", "write the whole answer to this folder instead"),
    argument(
        "--output-format",
        "how to write it",
        choices=["parquet", "json"],
        default="parquet",
    ),
)
def sql(
    warehouse: Warehouse, text: str, output: str | None, output_format: str
) -> None:
    """Run SQL against the tables and views."""
    show_or_write(warehouse.sql(text), output, output_format)


@commands.add(
    FIRST_DAY_ARG,
    LAST_DAY_ARG,
    argument("--event-type", "only this type"),
    argument("--user-id", "only this user", type=int),
    argument("--product-id", "only this product"),
    OUTPUT_ARG,
)
def events(warehouse: Warehouse, output: str | None, **selection) -> None:
    """Fetch silver events for a date range."""
    show_or_write(loads.read_events_in_range(warehouse, **selection), output)


@commands.add(argument("path", "the export's folder"))
def export_users(warehouse: Warehouse, path: str) -> None:
    """Export each user's latest state as JSON Lines and print the output directory."""
    print(loads.export_users(warehouse[SILVER_USERS].read(), path))


@commands.add()
def health(warehouse: Warehouse) -> None:
    """Print each layer's row count and fail if any layer is empty."""
    layer_counts = monitoring.count_layer_rows(Layers.stored_in(warehouse)).collect()
    for layer in layer_counts:
        print("PASS" if layer.has_rows else "FAIL", layer.table_name, layer.row_count)
    if empty_tables := [
        layer.table_name for layer in layer_counts if not layer.has_rows
    ]:
        raise CheckFailed(f"No rows in {', '.join(empty_tables)}")


@commands.add()
def verify(warehouse: Warehouse) -> None:
    """Print per-layer statistics, five user states and the five latest events."""
    monitoring.print_verification_report(Layers.stored_in(warehouse))


@commands.add(FIRST_DAY_ARG, LAST_DAY_ARG, OUTPUT_ARG)
def profile(warehouse: Warehouse, first: date, last: date, output: str | None) -> None:
    """Profile the source data for gold by day and warn about days with no events."""
    events_df = loads.read_events_in_range(warehouse, first, last)
    users_df = warehouse[SILVER_USERS].read()
    with cached(
        reconciliation.profile_source(events_df, users_df, day_range(first, last))
    ) as profile_df:
        show(profile_df.orderBy("target_date"), output)
        if empty_days := collect_distinct_days(
            profile_df.filter("NOT has_data"), "target_date"
        ):
            log.warning("No events on %s", ", ".join(empty_days))


@commands.add(FIRST_DAY_ARG, LAST_DAY_ARG, OUTPUT_ARG)
def reconcile(
    warehouse: Warehouse, first: date, last: date, output: str | None
) -> None:
    """Reconcile daily gold counts against silver and fail on any mismatch."""
    days = day_range(first, last)
    silver_df = loads.read_events_in_range(warehouse, first, last)
    gold_df = warehouse[GOLD_USER_ACTIVITY].read(days)
    with cached(reconciliation.reconcile(silver_df, gold_df, days)) as comparison_df:
        show(comparison_df.orderBy("target_date"), output)
        if mismatch_count := comparison_df.filter("NOT counts_match").count():
            raise CheckFailed(f"Gold differs from silver on {mismatch_count} days")


@commands.add()
def freshness(warehouse: Warehouse) -> None:
    """Show each table's data freshness relative to the current time."""
    show(monitoring.freshness(Layers.stored_in(warehouse), datetime.now(UTC)))


@commands.add()
def sizes(warehouse: Warehouse) -> None:
    """List each layer's row count and size in bytes, largest first."""
    show(monitoring.table_sizes(warehouse[spec] for spec in LAYER_TABLES))


@commands.add(
    FEED_ARG,
    TOPIC_ARG,
    argument(
        "--max-lag", "allowed waiting messages", type=int, default=MAX_LAG_MESSAGES
    ),
)
def lag(warehouse: Warehouse, feed: str, topic: str, max_lag: int) -> None:
    """Measure consumer lag on a topic and fail if it exceeds the threshold."""
    metrics = LagMonitor(open_topic(topic), FEEDS[feed], warehouse, max_lag).measure()
    print(
        f"{metrics.lag_messages} messages waiting in {metrics.lagging_partitions} partitions"
    )
    if metrics.is_alert:
        raise CheckFailed(f"More than {max_lag} messages are waiting")
