"""Explicit schemas for all warehouse inputs. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Column names mapped to Spark SQL types, in column order."""


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


POSITION_SCHEMA = {"partition_id": "bigint", "log_offset": "bigint"}
DELIVERY_SCHEMA = POSITION_SCHEMA | {"appended_at": "timestamp"}
MESSAGE_SCHEMA = DELIVERY_SCHEMA | {
    "topic": "string",
    "msg_key": "string",
    "msg_value": "string",
}

ENVELOPE_SCHEMA = {
    "capture_seq": "bigint",
    "record_key": "string",
    "before_image": "string",
    "after_image": "string",
    "op": "string",
    "ts_ms": "bigint",
    "source_info": (
        "struct<db: string, db_schema: string, db_table: string, db_collection: string,"
        " ts_ms: bigint>"
    ),
    "txn": "struct<id: string>",
}

SOURCE_USER_SCHEMA = {
    "user_id": "bigint",
    "full_name": "string",
    "email": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}
USER_IMAGE_SCHEMA = SOURCE_USER_SCHEMA | {
    "created_at": "string",
    "updated_at": "string",
}
USER_FIELDS = USER_IMAGE_SCHEMA | {
    "__op": "string",
    "__ts_ms": "bigint",
    "__source_ts_ms": "bigint",
    "__deleted": "string",
}
USER_EDIT_SCHEMA = {
    "edit_id": "bigint",
    "edit_kind": "string",
    "user_id": "bigint",
    "email": "string",
    "full_name": "string",
}

# Maximum length of a name or email in the user table, in code points.
MAX_TEXT_LENGTH = 255

EVENT_DOCUMENT_SCHEMA = {"doc_id": "string", "doc_json": "string"}
EVENT_BODY_SCHEMA = {
    "event_id": "string",
    "user_id": "bigint",
    "event_type": "string",
    "event_timestamp": "bigint",
}

# Metadata keys stored in the warehouse, in serialization order.
PACKED_METADATA_SCHEMA = {
    "device": "string",
    "os": "string",
    "browser": "string",
    "page": "string",
    "category": "string",
    "query": "string",
    "results_count": "int",
    "element": "string",
    "product_id": "string",
    "quantity": "int",
    "price": "double",
    "order_id": "string",
    "total": "double",
    "items": "int",
    "payment_method": "string",
    "referrer": "string",
    "campaign": "string",
}
EVENT_METADATA_SCHEMA = PACKED_METADATA_SCHEMA | {
    "session_duration_minutes": "int",
    "first_visit": "string",
}
EVENT_FIELDS = (
    {"_id": "string"}
    | EVENT_BODY_SCHEMA
    | {f"metadata_{name}": dtype for name, dtype in EVENT_METADATA_SCHEMA.items()}
    | {"__op": "string", "__ts_ms": "bigint", "__deleted": "string"}
)

# Event types allowed by the source collection, and the subset with a count column in gold.
EVENT_TYPES = (
    "page_view",
    "click",
    "purchase",
    "add_to_cart",
    "remove_from_cart",
    "search",
    "login",
    "logout",
    "signup",
)
COUNTED_EVENT_TYPES = (
    "page_view",
    "click",
    "purchase",
    "search",
    "add_to_cart",
    "login",
)

ACTIVITY_SCHEMA = (
    {
        "activity_date": "date",
        "user_id": "bigint",
        "event_count": "bigint",
        "last_event_timestamp": "timestamp",
    }
    | {f"{event_type}_count": "bigint" for event_type in COUNTED_EVENT_TYPES}
    | {"user_full_name": "string", "user_email": "string", "user_is_active": "int"}
)
COMPUTATION_METADATA_SCHEMA = {"_computed_at": "timestamp", "_version": "bigint"}


@dataclass(frozen=True)
class Feed:
    """A CDC feed definition: topic names, message schema and delete markers."""

    name: str
    topic: str
    dead_letter_topic: str
    fields: Columns
    delete_marks: tuple[str, ...]

    @property
    def numeric_fields(self) -> Columns:
        """The numeric fields, which are the only ones that can fail to decode from valid JSON."""
        return {name: dtype for name, dtype in self.fields.items() if dtype != "string"}

    @property
    def clocks(self) -> list[str]:
        """The names of the timestamp fields, which hold epoch milliseconds."""
        return [name for name in self.fields if name.endswith(("timestamp", "ts_ms"))]


USERS = Feed(
    "users", "postgres.public.users", "dlq.postgres.users", USER_FIELDS, ("true",)
)
EVENTS = Feed(
    "events", "mongo.commerce.events", "dlq.mongo.events", EVENT_FIELDS, ("true", "1")
)
FEEDS = {feed.name: feed for feed in (USERS, EVENTS)}

# Maximum number of malformed messages a consumer tolerates per block of BLOCK_SIZE offsets.
MALFORMED_MESSAGE_BUDGET = 100
BLOCK_SIZE = 65_536
