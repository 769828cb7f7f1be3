"""Commands for table maintenance, schema evolution, backups and data erasure."""

from __future__ import annotations

from datetime import date, timedelta

from changewake.cli.commands import (
    AS_OF_ARG,
    FEED_TOPIC_ARGS,
    MONTH_ARG,
    OUTPUT_ARG,
    TOPIC_ARG,
    CheckFailed,
    CommandGroup,
    argument,
    show,
)
from changewake.cli.refreshing import LOOKBACK_ARG, output_run_report
from changewake.plans import backups, erasure, maintenance, schema_changes
from changewake.sources.topics import open_topic
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import ALL_TABLES

commands = CommandGroup()

BACKUP_ARG = argument("location", "the backup's folder")
_TABLES_BY_NAME = {spec.name: spec for spec in ALL_TABLES}


@commands.add(
    argument(
        "table", "the table's name", choices=sorted(_TABLES_BY_NAME), metavar="table"
    ),
    argument("partitions", "default: all", nargs="*"),
)
def compact(warehouse: Warehouse, table: str, partitions: list[str]) -> None:
    """Compact a table's small files and drop superseded versions. Failures only log a warning."""
    maintenance.compact(warehouse[_TABLES_BY_NAME[table]], partitions or None)


@commands.add(MONTH_ARG)
def compact_month(warehouse: Warehouse, month: date) -> None:
    """Compact one month of the activity table."""
    maintenance.compact_gold_months(warehouse, [month])


@commands.add(AS_OF_ARG)
def expire(warehouse: Warehouse, as_of: date) -> None:
    """Delete expired rows from the bronze, silver and staging tables."""
    show(maintenance.expire_layers(warehouse, as_of))


@commands.add(
    argument("--grace-hours", "skip those replaced since then", type=float, default=0)
)
def replaced_folders(warehouse: Warehouse, grace_hours: float) -> None:
    """List data directories that their tables no longer reference, for storage cleanup."""
    for spec in ALL_TABLES:
        for folder in warehouse[spec].replaced_folders(timedelta(hours=grace_hours)):
            print(folder)


@commands.add()
def erase_deleted_users(warehouse: Warehouse) -> None:
    """Erase deleted users from all tables; fail if their rows remain in replaced directories."""
    report_df = erasure.erase_deleted_users(warehouse)
    show(report_df.drop("_version").orderBy("table_name"))
    if not report_df.filter("rows_left_on_disk > 0").isEmpty():
        raise CheckFailed(
            "Remove the folders that replaced-folders lists, then erase again"
        )


@commands.add(
    argument("name", "the key in the event messages"),
    argument("kind", "its type", choices=schema_changes.FIELD_TYPES),
    TOPIC_ARG,
)
def add_event_field(warehouse: Warehouse, name: str, kind: str, topic: str) -> None:
    """Add a field to bronze and silver events and backfill it from retained topic messages."""
    schema_changes.add_event_field(warehouse, open_topic(topic), name, kind)


@commands.add(BACKUP_ARG)
def back_up(warehouse: Warehouse, location: str) -> None:
    """Back up all tables and topic offsets to a new directory."""
    backups.back_up(warehouse, location)


@commands.add(BACKUP_ARG, *FEED_TOPIC_ARGS, AS_OF_ARG, LOOKBACK_ARG, OUTPUT_ARG)
def restore(
    warehouse: Warehouse,
    location: str,
    users: str,
    events: str,
    as_of: date,
    lookback: int,
    output: str | None,
) -> None:
    """Restore a backup into an empty warehouse, catch up and recompute the lookback window."""
    topics = open_topic(users), open_topic(events)
    output_run_report(
        backups.recover_warehouse(warehouse, location, *topics, as_of, lookback), output
    )
