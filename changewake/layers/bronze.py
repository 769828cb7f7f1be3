"""Bronze layer: all change records with a user ID, with timestamps parsed and nulls filled."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from changewake.functions.changes import (
    EVENT_ID,
    USER_VERSION,
    is_delete,
    operation_name,
)
from changewake.functions.numbers import plain_decimal
from changewake.functions.times import (
    instant,
    iso_instant,
    coalesce_to_epoch,
    overflows,
    timestamp_literal,
)
from changewake.schemas import (
    DELIVERY_SCHEMA,
    EVENTS,
    PACKED_METADATA_SCHEMA,
    POSITION_SCHEMA,
    USERS,
    Feed,
)

EVENT_TIME = coalesce_to_epoch(instant("event_timestamp"))

# Null numbers are packed as 0. The ``_absent_numbers`` bitmask distinguishes them from real zeros.
NULL_MASK_BITS = {
    name: 1 << index
    for index, (name, data_type) in enumerate(PACKED_METADATA_SCHEMA.items())
    if data_type != "string"
}

EVENT_COLUMNS = (
    *DELIVERY_SCHEMA,
    f"{EVENT_ID} AS event_id",
    "user_id",
    "coalesce(event_type, 'unknown') AS event_type",
    f"{EVENT_TIME} AS event_timestamp",
    f"to_date({EVENT_TIME}) AS event_date",
)


def drop_null_keys(changes_df: DataFrame, key: str = "user_id") -> DataFrame:
    """Drop rows with a null key (tombstones and deletes with no payload). Zero is a valid key."""
    return changes_df.filter(f"{key} IS NOT NULL")


def add_cdc_columns(changes_df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``cdc_operation``, ``cdc_timestamp`` and ``is_deleted`` from the CDC metadata."""
    return changes_df.selectExpr(
        "*",
        f"{operation_name('__op')} AS cdc_operation",
        f"{coalesce_to_epoch(instant('__ts_ms'))} AS cdc_timestamp",
        f"cast({is_delete(feed)} AS int) AS is_deleted",
    )


def add_audit_columns(
    df: DataFrame, run_at: datetime | None = None, column: str = "_computed_at"
) -> DataFrame:
    """Add the run timestamp (default: now) and its epoch milliseconds as ``_version``."""
    timestamp_expr = _run_timestamp_expr(run_at)
    return df.selectExpr(
        "*",
        f"{timestamp_expr} AS {column}",
        f"unix_millis({timestamp_expr}) AS _version",
    )


def pack_metadata(changes_df: DataFrame) -> DataFrame:
    """Pack the retained fields into ``metadata``, a JSON object of strings with fixed key order."""
    formatters = {
        "string": lambda field: f"coalesce({field}, '')",
        "int": lambda field: f"cast(coalesce({field}, 0) AS string)",
        "double": lambda field: f"if({field} IS NULL, '0', {plain_decimal(field)})",
    }
    struct_args = ", ".join(
        f"'{name}', {formatters[data_type](f'metadata_{name}')}"
        for name, data_type in PACKED_METADATA_SCHEMA.items()
    )
    null_mask = " + ".join(
        f"if(metadata_{n} IS NULL, {bit}, 0)" for n, bit in NULL_MASK_BITS.items()
    )
    return changes_df.selectExpr(
        "*",
        f"to_json(named_struct({struct_args})) AS metadata",
        f"{null_mask} AS _absent_numbers",
    )


def find_timestamp_overflows(changes_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw value of each out-of-range timestamp. Bronze stores the epoch instead."""
    return (
        drop_null_keys(changes_df)
        .filter(" OR ".join(map(overflows, feed.clocks)))
        .unpivot([*POSITION_SCHEMA, "user_id"], feed.clocks, "field", "sent_value")
        .filter(overflows("sent_value"))
        .selectExpr("*", f"'{feed.name}' AS feed", "'beyond_timestamp_range' AS reason")
    )


def bronze_users(
    changes_df: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Build the user change history: one row per decoded change, including duplicates."""
    return add_cdc_columns(drop_null_keys(changes_df), USERS).selectExpr(
        *DELIVERY_SCHEMA,
        "user_id",
        "coalesce(full_name, '') AS full_name",
        "coalesce(email, '') AS email",
        f"{coalesce_to_epoch(iso_instant('created_at'))} AS created_at",
        f"{coalesce_to_epoch(iso_instant('updated_at'))} AS updated_at",
        "cdc_operation",
        "cdc_timestamp",
        f"{coalesce_to_epoch(instant(USER_VERSION))} AS source_timestamp",
        "is_deleted",
        f"{_run_timestamp_expr(ingested_at)} AS _ingested_at",
        f"{USER_VERSION} AS _version",
    )


def bronze_events(
    changes_df: DataFrame,
    ingested_at: datetime | None = None,
    added_fields: Iterable[str] = (),
) -> DataFrame:
    """Build the event change history, including deletes, with metadata packed as JSON.

    Fields added through schema evolution (``added_fields``) remain separate columns.
    """
    cdc_df = add_cdc_columns(pack_metadata(drop_null_keys(changes_df)), EVENTS)
    cdc_columns = ["cdc_operation", "cdc_timestamp", "is_deleted"]
    events_df = cdc_df.selectExpr(
        *EVENT_COLUMNS, "metadata", "_absent_numbers", *cdc_columns, *added_fields
    )
    return add_audit_columns(events_df, ingested_at, "_ingested_at")


def _run_timestamp_expr(run_at: datetime | None) -> str:
    return "current_timestamp()" if run_at is None else timestamp_literal(run_at)
