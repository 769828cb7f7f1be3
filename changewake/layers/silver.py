"""Silver layer: user versions, current user state and the event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changewake.functions.changes import USER_VERSION, is_delete, operation_name
from changewake.functions.text import is_in
from changewake.functions.times import DAY_MILLIS, EPOCH, Day, date_literal
from changewake.layers.bronze import (
    NULL_MASK_BITS,
    EVENT_COLUMNS,
    bronze_users,
    drop_null_keys,
)
from changewake.operators.days import filter_days
from changewake.operators.keyed import get_latest_attributes
from changewake.schemas import (
    EVENTS,
    PACKED_METADATA_SCHEMA,
    POSITION_SCHEMA,
    SOURCE_USER_SCHEMA,
    USERS,
    to_ddl,
)
from changewake.warehouse.tables import (
    EXTRACTED_METADATA,
    SILVER_EVENTS,
    SILVER_USERS,
    USER_ORDER,
)

USER_STATE = (
    "full_name",
    "email",
    "created_at",
    "updated_at",
    "is_deleted",
    "last_cdc_operation",
    "last_cdc_timestamp",
    "_version",
)


def silver_users(bronze: DataFrame, origin: str = "load") -> DataFrame:
    """Return one version per change, including deletes so stale redeliveries cannot undo them.

    ``origin`` records how the version was ingested: ``load``, ``snapshot`` or ``stream``.
    """
    return bronze.selectExpr(
        *POSITION_SCHEMA,
        *SOURCE_USER_SCHEMA,
        "is_deleted",
        "cdc_operation AS last_cdc_operation",
        "cdc_timestamp AS last_cdc_timestamp",
        "_version",
        "_ingested_at AS _updated_at",
        f"'{origin}' AS _origin",
    )


def user_versions(changes: DataFrame) -> DataFrame:
    """Build silver user versions directly from decoded changes."""
    return silver_users(bronze_users(changes))


def get_latest_users(
    versions: DataFrame, attributes: Sequence[str] = USER_STATE
) -> DataFrame:
    """Return each user's latest state, including deleted users. Only ``attributes`` are read."""
    return get_latest_attributes(
        versions, ["user_id"], attributes, SILVER_USERS.version
    )


def get_current_users(versions: DataFrame) -> DataFrame:
    """Return non-deleted users. Filtering before deduplicating would resurrect deleted users."""
    return get_latest_users(versions).filter("is_deleted = 0")


def get_latest_user_changes(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each user's latest raw ``fields``, including nulls, and ``is_deleted``."""
    versioned = drop_null_keys(changes).selectExpr(
        "*",
        f"{USER_VERSION} AS _version",
        f"cast({is_delete(USERS)} AS int) AS is_deleted",
    )
    return get_latest_attributes(
        versioned, ["user_id"], [*fields, "is_deleted"], USER_ORDER
    )


def silver_events(bronze: DataFrame) -> DataFrame:
    """Build the event log, dropping delete messages and extracting common metadata into columns.

    The log is append-only: updates and redeliveries add rows, and deletes remove none.
    """
    metadata_ddl = to_ddl(dict.fromkeys(EXTRACTED_METADATA, "string"))
    parsed = bronze.filter("is_deleted = 0").selectExpr(
        "*", f"from_json(metadata, '{metadata_ddl}') AS extracted"
    )
    return parsed.selectExpr(
        *(
            (
                f"coalesce(extracted.{name}, '') AS {name}"
                if name in EXTRACTED_METADATA
                else name
            )
            for name in SILVER_EVENTS.columns
        ),
        *(
            f"{name} AS {to_silver_column_name(name)}"
            for name in bronze.columns
            if name != to_silver_column_name(name)
        ),
    )


def to_silver_column_name(field: str) -> str:
    """Map an event feed field to its silver column name."""
    return field.removeprefix("metadata_")


def filter_live_event_changes(changes: DataFrame) -> DataFrame:
    """Filter decoded changes to those that become silver events, leaving their values unchanged."""
    return drop_null_keys(changes).filter(f"NOT {is_delete(EVENTS)}")


def event_facts(changes: DataFrame) -> DataFrame:
    """Build silver events directly from decoded changes, with a column per retained metadata field.

    Reports use this schema. Metadata is never serialised, so unused columns can be pruned.
    """
    return filter_live_event_changes(changes).selectExpr(
        *EVENT_COLUMNS,
        f"{operation_name('__op')} AS cdc_operation",
        *(
            (
                f"coalesce(metadata_{name}, '') AS {name}"
                if data_type == "string"
                else f"metadata_{name} AS {name}"
            )
            for name, data_type in PACKED_METADATA_SCHEMA.items()
        ),
    )


def event_facts_for_types(changes: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Return `event_facts` for ``event_types``, filtering the raw column for predicate pushdown."""
    return event_facts(changes.filter(is_in("event_type", event_types)))


def event_facts_on(changes: DataFrame, days: Sequence[Day] | None) -> DataFrame:
    """Return `event_facts` for the given days, or for all days if ``days`` is None.

    A range filter on the raw timestamp enables data skipping. It would drop events without a valid
    timestamp, which default to the epoch date, so it is omitted when that date is requested.
    """
    if days is None:
        return event_facts(changes)
    if days and str(EPOCH.date()) not in map(str, days):
        days_expr = f"array({', '.join(map(date_literal, days))})"
        start = f"unix_date(array_min({days_expr})) * {DAY_MILLIS}L"
        end = f"(unix_date(array_max({days_expr})) + 1) * {DAY_MILLIS}L"
        changes = changes.filter(
            f"event_timestamp >= {start} AND event_timestamp < {end}"
        )
    return filter_days(event_facts(changes), "event_date", days)


def stored_event_facts(silver: DataFrame) -> DataFrame:
    """Convert the stored table to the `event_facts` schema, restoring nulls for missing numbers."""
    packed_fields = {
        n: data_type
        for n, data_type in PACKED_METADATA_SCHEMA.items()
        if n not in EXTRACTED_METADATA
    }
    parsed = silver.selectExpr(
        "*",
        f"from_json(metadata, '{to_ddl(dict.fromkeys(packed_fields, 'string'))}') AS unpacked",
    )
    return parsed.selectExpr(
        *silver.columns,
        *(
            f"if(_absent_numbers & {NULL_MASK_BITS.get(name, 0)} > 0,"
            f" NULL, try_cast(unpacked.{name} AS {data_type})) AS {name}"
            for name, data_type in packed_fields.items()
        ),
    )
