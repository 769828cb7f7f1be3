"""Load decoded changes into bronze and silver, and read or export the results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changewake.capture.messages import extract_optional_field
from changewake.layers import bronze, silver
from changewake.operators.days import day_range
from changewake.schemas import EVENTS, POSITION_SCHEMA, SOURCE_USER_SCHEMA, USERS, Feed
from changewake.session import run_concurrently, sortable_splits
from changewake.sources.export import export_json
from changewake.sources.table import Batch, get_default_value
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import (
    BRONZE_EVENTS,
    BRONZE_USERS,
    SILVER_EVENTS,
    SILVER_USERS,
    SUPERSEDED_USERS,
    UNREADABLE_TIMESTAMPS,
)

USER_EXPORT_SCHEMA = SOURCE_USER_SCHEMA | {
    "is_deleted": "int",
    "last_cdc_operation": "string",
}


def load_bronze_users(
    warehouse: Warehouse,
    changes: DataFrame,
    batch: Batch | None = None,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Append user changes to bronze and return the written rows. Idempotent per ``batch``."""
    bronze_df = bronze.bronze_users(changes, ingested_at)
    return _write_bronze(
        warehouse,
        changes,
        USERS,
        lambda: warehouse[BRONZE_USERS].append(bronze_df, batch),
    )


def load_bronze_events(
    warehouse: Warehouse,
    changes: DataFrame,
    batch: Batch | None = None,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Append event changes to bronze and return the written rows. Idempotent per ``batch``."""
    table = warehouse[BRONZE_EVENTS]
    added_columns = table.added_columns() if "msg_value" in changes.columns else {}
    added_exprs = (
        f"coalesce({extract_optional_field(name, dtype)}, {get_default_value(dtype)}) AS {name}"
        for name, dtype in added_columns.items()
    )
    bronze_df = bronze.bronze_events(
        changes.selectExpr("*", *added_exprs), ingested_at, added_columns
    )
    return _write_bronze(
        warehouse, changes, EVENTS, lambda: table.append(bronze_df, batch)
    )


def load_users(
    warehouse: Warehouse,
    changes: DataFrame,
    batch: Batch | None = None,
    origin: str = "load",
) -> None:
    """Append user changes to bronze, then append the new bronze rows to silver."""
    table = warehouse[SILVER_USERS]
    if not table.latest_commit().has_taken(batch):
        bronze_df = load_bronze_users(warehouse, changes, batch)
        table.append(silver.silver_users(bronze_df, origin), batch)


def load_events(
    warehouse: Warehouse, changes: DataFrame, batch: Batch | None = None
) -> None:
    """Append event changes to bronze, then append the new bronze rows to silver."""
    table = warehouse[SILVER_EVENTS]
    if not table.latest_commit().has_taken(batch):
        bronze_df = load_bronze_events(warehouse, changes, batch)
        with sortable_splits(warehouse.spark):
            table.append(silver.silver_events(bronze_df), batch, gather=False)


def read_events_in_range(
    warehouse: Warehouse,
    first: date,
    last: date,
    event_type: str | None = None,
    user_id: int | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Read silver events in a date range, optionally filtered by event type, user or product.

    The date range prunes partitions, and the other filters are pushed down to the Parquet reader.
    """
    events = warehouse[SILVER_EVENTS].read(day_range(first, last))
    filters = {"event_type": event_type, "user_id": user_id, "product_id": product_id}
    for column, value in filters.items():
        if value is not None:
            events = events.filter(col(column) == value)
    return events


def read_all_user_versions(warehouse: Warehouse) -> DataFrame:
    """Read all user versions, including those archived by compaction. May contain duplicates."""
    return (
        warehouse[SILVER_USERS].read().unionByName(warehouse[SUPERSEDED_USERS].read())
    )


def export_users(versions: DataFrame, path: str) -> str:
    """Export each user's latest state as JSON Lines sorted by key; return the output directory."""
    attributes = [name for name in USER_EXPORT_SCHEMA if name != "user_id"]
    return export_json(
        silver.get_latest_users(versions, attributes),
        path,
        ["user_id"],
        fraction_digits=3,
    )


def _write_bronze(
    warehouse: Warehouse,
    changes: DataFrame,
    feed: Feed,
    append_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Write to bronze and concurrently quarantine out-of-range timestamps."""

    def quarantine_timestamp_overflows() -> None:
        table = warehouse[UNREADABLE_TIMESTAMPS]
        overflows = bronze.find_timestamp_overflows(changes, feed)
        if not overflows.isEmpty():
            join_keys = [*POSITION_SCHEMA, "user_id", "field", "sent_value"]
            table.append(
                overflows.distinct().join(
                    table.read([feed.name]), join_keys, "left_anti"
                )
            )

    return run_concurrently(warehouse.spark, append_fn, quarantine_timestamp_overflows)[
        0
    ]
