"""Commands that publish CDC records to topics and load them into the warehouse."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from changewake.cli.commands import (
    FEED_TOPIC_ARGS,
    FEED_ARG,
    TOPIC_ARG,
    CommandGroup,
    argument,
)
from changewake.plans import dead_letters, end_to_end, loads, replication, user_edits
from changewake.schemas import ENVELOPE_SCHEMA, FEEDS
from changewake.sources import jdbc
from changewake.sources.inputs import read_files, stream_files
from changewake.sources.table import Batch
from changewake.sources.topics import open_topic
from changewake.streaming import enrichment, sessions, totals, traffic
from changewake.streaming.ingest import read_event_stream, stream_events, stream_users
from changewake.streaming.lag import LagMonitor
from changewake.streaming.publish import publish_event_changes, publish_user_changes
from changewake.streaming.runner import await_all
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import SILVER_USERS

commands = CommandGroup()

STREAMING_ARGS = (
    argument(
        "--checkpoint",
        "where the stream keeps its progress (default: in the warehouse)",
    ),
    argument(
        "--interval", "keep running, with a batch every so often, such as '30 seconds'"
    ),
)
TAKEN_AT_ARG = argument(
    "taken_at", "when the source was read", type=datetime.fromisoformat
)
USER_DUMP_ARG = argument("source", "a Parquet dump of the user table")


@commands.add()
def setup(warehouse: Warehouse) -> None:
    """Create any missing namespaces, tables and views."""
    warehouse.setup()


@commands.add(*FEED_TOPIC_ARGS)
def run_all(warehouse: Warehouse, users: str, events: str) -> None:
    """Ingest all available messages from both topics into silver, then refresh gold."""
    end_to_end.topics_to_gold(warehouse, open_topic(users), open_topic(events))


@commands.add(
    FEED_ARG,
    argument("envelopes", "a folder of captured envelopes"),
    TOPIC_ARG,
    argument(
        "--include", "the captured tables or collections, as namespace.name", nargs="+"
    ),
    *STREAMING_ARGS,
)
def publish(
    warehouse: Warehouse,
    feed: str,
    envelopes: str,
    topic: str,
    include: list[str] | None,
    **how,
) -> None:
    """Publish CDC envelopes as topic messages."""
    start_stream = publish_user_changes if feed == "users" else publish_event_changes
    envelopes_df = stream_files(warehouse.spark, envelopes, ENVELOPE_SCHEMA)
    filter_options = {"include": include} if include else {}
    await_all(
        start_stream(
            envelopes_df, open_topic(topic), warehouse, **filter_options, **how
        )
    )


@commands.add(
    FEED_ARG,
    TOPIC_ARG,
    argument("--max-lag", "alert above this many waiting messages", type=int),
    *STREAMING_ARGS,
)
def ingest(
    warehouse: Warehouse, feed: str, topic: str, max_lag: int | None, **how
) -> None:
    """Ingest a topic into bronze and silver."""
    source = open_topic(topic)
    monitor = (
        None if max_lag is None else LagMonitor(source, FEEDS[feed], warehouse, max_lag)
    )
    start_stream = stream_users if feed == "users" else stream_events
    await_all(start_stream(source, warehouse, monitor=monitor, **how))


@commands.add(FEED_ARG, argument("path", "a Parquet file or folder of decoded changes"))
def load(warehouse: Warehouse, feed: str, path: str) -> None:
    """Load decoded changes into bronze and silver. Each path is loaded only once."""
    batch = Batch(f"load-{path}", 0)
    if feed == "users":
        loads.load_users(
            warehouse, read_files(warehouse.spark, path, "user_changes"), batch
        )
    else:
        loads.load_events(
            warehouse, read_files(warehouse.spark, path, "event_changes"), batch
        )


@commands.add(FEED_ARG)
def replay(warehouse: Warehouse, feed: str) -> None:
    """Repair and replay dead-letter messages whose only error is a misformatted number."""
    print(f"{dead_letters.replay(warehouse, FEEDS[feed]).count()} messages replayed")


@commands.add(USER_DUMP_ARG, TAKEN_AT_ARG, TOPIC_ARG)
def snapshot_users(
    warehouse: Warehouse, source: str, taken_at: datetime, topic: str
) -> None:
    """Publish an initial snapshot of all users, unless one has already been published."""
    users_df = read_files(warehouse.spark, source, "source_users")
    checkpoint = warehouse.checkpoint_of("user_snapshot")
    replication.publish_user_snapshot(users_df, taken_at, open_topic(topic), checkpoint)


@commands.add(
    argument("source", "a Parquet dump of the event collection"),
    TAKEN_AT_ARG,
    argument(
        "--where", "a SQL condition on the event fields or event_date", default="true"
    ),
)
def snapshot_events(
    warehouse: Warehouse, source: str, taken_at: datetime, where: str
) -> None:
    """Load the snapshot's event documents that are missing from bronze and silver."""
    documents_df = read_files(warehouse.spark, source, "event_documents")
    replication.load_event_snapshot(warehouse, documents_df, taken_at, where)


@commands.add(
    argument("url", "JDBC address of the running database"),
    TOPIC_ARG,
    argument("--table", "the user table", default="users"),
    *STREAMING_ARGS,
)
def bootstrap_users(
    warehouse: Warehouse, url: str, topic: str, table: str, **how
) -> None:
    """Snapshot the live user table without locks, then stream from its topic without a gap."""
    read_source = partial(jdbc.read_table, warehouse.spark, url, table, key="user_id")
    await_all(
        replication.bootstrap_users(warehouse, read_source, open_topic(topic), **how)
    )


@commands.add(
    USER_DUMP_ARG,
    TAKEN_AT_ARG,
    argument("--where", "a SQL condition on the source rows"),
)
def resnapshot_users(
    warehouse: Warehouse, source: str, taken_at: datetime, where: str | None
) -> None:
    """Resync the replicated users from a fresh dump of the source."""
    users_df = read_files(warehouse.spark, source, "source_users")
    replication.resnapshot_users(warehouse, users_df, where, taken_at)


@commands.add(
    argument(
        "table", "which one", choices=["activity", "lifetime", "enriched", "sessions"]
    ),
    TOPIC_ARG,
    *STREAMING_ARGS,
)
def keep_current(warehouse: Warehouse, table: str, topic: str, **how) -> None:
    """Incrementally update a gold table directly from the event topic."""
    events_df = read_event_stream(open_topic(topic), warehouse.spark)
    if table == "sessions":
        await_all(sessions.stream_session_metrics(events_df, warehouse, **how))
        return
    start_stream = {
        "activity": totals.stream_daily_activity,
        "lifetime": totals.stream_user_lifetime,
        "enriched": enrichment.stream_event_enrichment,
    }[table]
    await_all(start_stream(events_df, warehouse[SILVER_USERS].read, warehouse, **how))


@commands.add(*FEED_TOPIC_ARGS, *STREAMING_ARGS)
def monitor_topics(warehouse: Warehouse, users: str, events: str, **how) -> None:
    """Track hourly message counts for both topics."""
    await_all(
        traffic.stream_topic_monitor(
            open_topic(users), open_topic(events), warehouse, **how
        )
    )


@commands.add(USER_DUMP_ARG)
def import_users(warehouse: Warehouse, source: str) -> None:
    """Import a user table for bulk edits."""
    user_edits.import_users(
        warehouse, read_files(warehouse.spark, source, "source_users")
    )


@commands.add(
    argument("kind", "which requests to apply", choices=["upsert", "update", "delete"]),
    argument("path", "a Parquet file or folder of requests"),
    argument("--email-containing", "also delete every user whose email has this text"),
)
def edit_users(
    warehouse: Warehouse, kind: str, path: str, email_containing: str | None
) -> None:
    """Apply a batch of upserts, updates or deletes to the stored user table."""
    edits_df = read_files(warehouse.spark, path, "user_edits")
    if kind == "upsert":
        user_edits.upsert_by_email(warehouse, edits_df, datetime.now(UTC))
    elif kind == "update":
        user_edits.update_users(warehouse, edits_df, datetime.now(UTC))
    else:
        user_edits.delete_users(warehouse, edits_df, email_containing)
