"""Table definitions: schema, partitioning, sort order, key and retention policy."""

from __future__ import annotations

from dataclasses import replace

from changewake import schemas
from changewake.schemas import (
    ACTIVITY_SCHEMA,
    COMPUTATION_METADATA_SCHEMA,
    DELIVERY_SCHEMA,
    POSITION_SCHEMA,
)
from changewake.sources.table import RetentionPolicy, TableSpec

ANALYTICS = "analytics"
STAGING = "staging"
OPERATIONS = "operations"
SOURCE = "source"

# A user's latest change is chosen by source commit time, with topic position as the tiebreaker.
USER_ORDER = ("_version", "log_offset", "partition_id")

# Commit note key identifying the stream that produced all of a table's running totals.
KEPT_BY = "kept_by"

# Metadata fields extracted into top-level columns in silver.
EXTRACTED_METADATA = ("device", "os", "browser", "page", "product_id", "order_id")

# Lifetime totals are hash-partitioned by user, so a batch reads only its users' buckets.
USER_BUCKET = "pmod(hash(user_id), 16)"

_METADATA = {"metadata": "string", "_absent_numbers": "int"}
_EVENT = schemas.EVENT_BODY_SCHEMA | {
    "event_timestamp": "timestamp",
    "event_date": "date",
}
_CHANGE = {"cdc_operation": "string", "cdc_timestamp": "timestamp"}
_INGESTION = {"_ingested_at": "timestamp", "_version": "bigint"}


def _year_month_expr(timestamp_column: str) -> str:
    return f"year({timestamp_column}) * 100 + month({timestamp_column})"


def _count_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


BRONZE_USERS = TableSpec(
    ANALYTICS,
    "bronze_users",
    DELIVERY_SCHEMA
    | schemas.SOURCE_USER_SCHEMA
    | _CHANGE
    | {"source_timestamp": "timestamp", "is_deleted": "int"}
    | _INGESTION
    | {"source_month": "int"},
    partition="source_month",
    partition_from=_year_month_expr("source_timestamp"),
    sort=("user_id", "_version"),
    retention=RetentionPolicy("to_date(source_timestamp)", "90 DAYS"),
)

BRONZE_EVENTS = TableSpec(
    ANALYTICS,
    "bronze_events",
    DELIVERY_SCHEMA | _EVENT | _METADATA | _CHANGE | {"is_deleted": "int"} | _INGESTION,
    partition="event_date",
    sort=("event_timestamp", "user_id", "event_id"),
    retention=RetentionPolicy("event_date", "365 DAYS"),
)

# Archive of the versions removed from silver by compaction. History reports read both tables.
SUPERSEDED_USERS = TableSpec(
    ANALYTICS,
    "superseded_users",
    POSITION_SCHEMA
    | schemas.SOURCE_USER_SCHEMA
    | {
        "is_deleted": "int",
        "last_cdc_operation": "string",
        "last_cdc_timestamp": "timestamp",
        "_version": "bigint",
        "_updated_at": "timestamp",
        "_origin": "string",
        "created_month": "int",
    },
    partition="created_month",
    partition_from=_year_month_expr("created_at"),
    sort=("user_id",),
)

SILVER_USERS = replace(
    SUPERSEDED_USERS,
    name="silver_users",
    archive=SUPERSEDED_USERS,
    key=("user_id",),
    # Origin is the final tiebreaker, in alphabetical order: load < snapshot < stream.
    version=(*USER_ORDER, "_origin"),
)

SILVER_EVENTS = TableSpec(
    ANALYTICS,
    "silver_events",
    DELIVERY_SCHEMA
    | _EVENT
    | _METADATA
    | dict.fromkeys(EXTRACTED_METADATA, "string")
    | _CHANGE
    | {"_ingested_at": "timestamp"},
    partition="event_date",
    sort=("user_id", "event_timestamp", "event_id"),
    retention=RetentionPolicy("event_date", "2 YEARS"),
    # Row group pruning uses the sort order for users, dictionaries for event types, and a
    # Bloom filter for products.
    write_options={
        "parquet.bloom.filter.enabled#product_id": "true",
        "parquet.bloom.filter.expected.ndv#product_id": "100000",
        "parquet.bloom.filter.fpp#product_id": "0.01",
    },
)

# Partitioned by day so the nightly run can overwrite one day without rewriting the whole month.
GOLD_USER_ACTIVITY = TableSpec(
    ANALYTICS,
    "gold_user_activity",
    ACTIVITY_SCHEMA | COMPUTATION_METADATA_SCHEMA,
    partition="activity_date",
    sort=("user_id",),
    key=("user_id", "activity_date"),
)

GOLD_DAILY_METRICS = TableSpec(
    ANALYTICS,
    "gold_daily_metrics",
    {"metric_date": "date"}
    | _count_columns(
        "total_active_users",
        "new_users",
        "total_events",
        "total_page_views",
        "total_purchases",
    )
    | {
        "total_revenue": "double",
        "avg_events_per_user": "double",
        "avg_session_duration_minutes": "double",
    }
    | COMPUTATION_METADATA_SCHEMA,
    sort=("metric_date",),
    key=("metric_date",),
)

GOLD_USER_LIFETIME = TableSpec(
    ANALYTICS,
    "gold_user_lifetime",
    {
        "user_id": "bigint",
        "first_seen_date": "date",
        "last_seen_date": "date",
        "total_lifetime_events": "bigint",
        "total_purchases": "bigint",
        "total_revenue": "double",
        "days_active": "bigint",
        "is_active": "int",
    }
    | COMPUTATION_METADATA_SCHEMA
    | {"user_bucket": "int"},
    partition="user_bucket",
    partition_from=USER_BUCKET,
    sort=("user_id",),
    key=("user_id", "user_bucket"),
)

# Pre-aggregated input for the summaries. It has no retention policy, so they survive event expiry.
HALF_HOUR_TOTALS = TableSpec(
    ANALYTICS,
    "half_hour_totals",
    {"user_id": "bigint", "first_event": "timestamp", "last_event": "timestamp"}
    | _count_columns("events", "page_views", "purchases")
    | {"revenue": "decimal(37,2)", "outsized_revenue": "double"}
    | {"_ingested_at": "timestamp", "event_date": "date"},
    partition="event_date",
    sort=("user_id", "first_event"),
)

GOLD_SESSION_METRICS = TableSpec(
    ANALYTICS,
    "gold_session_metrics",
    {"session_date": "date"}
    | _count_columns("session_count", "event_count")
    | {"avg_duration_minutes": "double", "max_duration_minutes": "double"},
    sort=("session_date",),
)

ENRICHED_EVENTS = TableSpec(
    ANALYTICS,
    "enriched_events",
    POSITION_SCHEMA
    | _EVENT
    | {"user_full_name": "string", "user_email": "string", "user_is_active": "int"},
    partition="event_date",
    sort=("user_id", "event_timestamp"),
)

# A session merged into another is soft-deleted by writing a version with event_count = 0.
SESSIONS = TableSpec(
    ANALYTICS,
    "sessions",
    {
        "user_id": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "event_count": "bigint",
        "_version": "bigint",
        "shelf": "string",
    },
    partition="shelf",
    sort=("user_id", "session_start"),
    key=("user_id", "session_start", "shelf"),
)

# Monthly bitmap with one bit per day the user was active. Bits are never cleared.
USER_ACTIVE_DAYS = TableSpec(
    ANALYTICS,
    "user_active_days",
    {"user_id": "bigint", "day_bits": "int", "month_start": "date"},
    partition="month_start",
    sort=("user_id",),
    key=("user_id", "month_start"),
    version=("day_bits",),
)

DAILY_USER_SKETCHES = TableSpec(
    ANALYTICS,
    "daily_user_sketches",
    {"event_date": "date", "event_count": "bigint", "users": "binary"}
    | COMPUTATION_METADATA_SCHEMA,
    sort=("event_date",),
    key=("event_date",),
)

ACTIVITY_STAGING = TableSpec(
    STAGING,
    "activity_staging",
    ACTIVITY_SCHEMA | COMPUTATION_METADATA_SCHEMA | {"computed_date": "date"},
    partition="computed_date",
    partition_from="to_date(_computed_at)",
    sort=("activity_date", "user_id"),
    retention=RetentionPolicy("computed_date", "7 DAYS"),
)

EVENT_SNAPSHOT = TableSpec(STAGING, "event_snapshot", schemas.EVENT_FIELDS)

SOURCE_USERS = TableSpec(
    SOURCE,
    "users",
    schemas.SOURCE_USER_SCHEMA | {"outcome": "string"},
    sort=("user_id",),
)

DEAD_LETTERS = {
    feed.name: TableSpec(
        OPERATIONS,
        f"dead_letters_{feed.name}",
        {"dead_letter_topic": "string"} | schemas.MESSAGE_SCHEMA | {"reason": "string"},
        sort=tuple(POSITION_SCHEMA),
    )
    for feed in schemas.FEEDS.values()
}

REPAIRED_DEAD_LETTERS = TableSpec(
    OPERATIONS,
    "repaired_letters",
    {"feed": "string"} | schemas.MESSAGE_SCHEMA | {"broken_value": "string"},
    partition="feed",
)

UNREADABLE_ENVELOPES = TableSpec(
    OPERATIONS,
    "unreadable_envelopes",
    schemas.ENVELOPE_SCHEMA | {"topic": "string", "reason": "string"},
)

UNREADABLE_DOCUMENTS = TableSpec(
    OPERATIONS,
    "unreadable_documents",
    schemas.EVENT_DOCUMENT_SCHEMA | {"reason": "string"},
)

UNREADABLE_TIMESTAMPS = TableSpec(
    OPERATIONS,
    "unreadable_clocks",
    POSITION_SCHEMA
    | {"user_id": "bigint", "field": "string", "sent_value": "bigint"}
    | {"reason": "string", "feed": "string"},
    partition="feed",
)

REJECTED_EDITS = TableSpec(
    OPERATIONS,
    "rejected_edits",
    schemas.USER_EDIT_SCHEMA | {"reason": "string"} | COMPUTATION_METADATA_SCHEMA,
    key=("edit_id",),
)

GOLD_RUN_REPORTS = TableSpec(
    OPERATIONS,
    "gold_run_reports",
    {"target_date": "date", "run_id": "string"}
    | _count_columns("event_count", "unique_users")
    | {"min_timestamp": "timestamp", "max_timestamp": "timestamp"}
    | _count_columns("rows_deleted", "rows_inserted", "total_events_aggregated")
    | {"validation_passed": "boolean", "counts_match": "boolean"}
    | COMPUTATION_METADATA_SCHEMA,
    sort=("target_date",),
    key=("run_id", "target_date"),
)

INGEST_LOG = TableSpec(
    OPERATIONS,
    "ingest_log",
    {"feed": "string", "stream_id": "string"}
    | _count_columns("batch_number", "message_count", "broken_count")
    | {"over_budget": "boolean"}
    | dict.fromkeys(
        ("last_offsets", "message_counts", "last_arrivals"), "map<bigint, bigint>"
    ),
    partition="feed",
)

CONSUMER_LAG = TableSpec(
    OPERATIONS,
    "consumer_lag",
    {"feed": "string", "measured_at": "timestamp"}
    | _count_columns("lag_messages", "lagging_partitions", "worst_partition_lag")
    | {"oldest_waiting": "timestamp", "is_alert": "boolean"},
    partition="feed",
)

TOPIC_TRAFFIC = TableSpec(
    OPERATIONS,
    "topic_traffic",
    {"feed": "string", "hour_start": "timestamp"}
    | _count_columns(
        "message_count",
        "tombstone_count",
        "broken_count",
        "keyless_count",
        "delete_count",
        "change_count",
    )
    | COMPUTATION_METADATA_SCHEMA,
    sort=("feed", "hour_start"),
    key=("feed", "hour_start"),
)

MODEL_REPORTS = TableSpec(
    OPERATIONS,
    "model_reports",
    {"model": "string", "metric": "string", "value": "double"}
    | COMPUTATION_METADATA_SCHEMA,
)

ERASURE_REPORTS = TableSpec(
    OPERATIONS,
    "erasure_reports",
    {"table_name": "string"}
    | _count_columns("rows_erased", "rows_left", "rows_left_on_disk")
    | COMPUTATION_METADATA_SCHEMA,
)

LAYER_TABLES = (
    BRONZE_USERS,
    BRONZE_EVENTS,
    SILVER_USERS,
    SILVER_EVENTS,
    GOLD_USER_ACTIVITY,
)
"""The main bronze, silver and gold pipeline tables, monitored by health checks."""

CORE_TABLES = (*LAYER_TABLES, GOLD_DAILY_METRICS, GOLD_USER_LIFETIME, ACTIVITY_STAGING)
"""Tables present in every warehouse. The rest are created by the jobs that populate them."""

ALL_TABLES = (
    *CORE_TABLES,
    SUPERSEDED_USERS,
    HALF_HOUR_TOTALS,
    GOLD_SESSION_METRICS,
    ENRICHED_EVENTS,
    SESSIONS,
    USER_ACTIVE_DAYS,
    DAILY_USER_SKETCHES,
    EVENT_SNAPSHOT,
    SOURCE_USERS,
    *DEAD_LETTERS.values(),
    REPAIRED_DEAD_LETTERS,
    UNREADABLE_ENVELOPES,
    UNREADABLE_DOCUMENTS,
    UNREADABLE_TIMESTAMPS,
    REJECTED_EDITS,
    GOLD_RUN_REPORTS,
    INGEST_LOG,
    CONSUMER_LAG,
    TOPIC_TRAFFIC,
    MODEL_REPORTS,
    ERASURE_REPORTS,
)
