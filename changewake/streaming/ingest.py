"""Streaming ingestion from the CDC topics into bronze and silver."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from changewake.capture.messages import (
    IS_MALFORMED,
    IS_DECODED,
    decode_changes,
    split_dead_letters,
)
from changewake.functions.changes import USER_VERSION
from changewake.functions.times import epoch_millis
from changewake.layers.bronze import bronze_users
from changewake.layers.silver import event_facts, silver_users
from changewake.operators.keyed import latest_by_key
from changewake.plans.loads import load_events, load_users
from changewake.plans.maintenance import merge_small_loads
from changewake.schemas import MALFORMED_MESSAGE_BUDGET, EVENTS, USERS, Feed
from changewake.session import cached, run_concurrently
from changewake.sources.table import Batch
from changewake.sources.topics import Offsets, Topic, filter_after_offsets
from changewake.streaming import runner
from changewake.streaming.lag import LagMonitor
from changewake.warehouse import Warehouse, tables
from changewake.warehouse.tables import SILVER_USERS

log = logging.getLogger(__name__)


def stream_users(
    topic: Topic,
    warehouse: Warehouse,
    checkpoint: str | None = None,
    interval: str | None = None,
    after: Offsets | None = None,
    monitor: LagMonitor | None = None,
    since: datetime | None = None,
) -> StreamingQuery:
    """Append every user change to bronze, and to silver as a new version.

    Optionally keep only changes past the ``after`` offsets and committed at or after ``since``.
    """

    def write_batch(changes: DataFrame, batch: Batch) -> None:
        if since is not None:
            changes = changes.filter(f"{USER_VERSION} >= {epoch_millis(since)}")
        load_users(warehouse, changes, batch, origin="stream")
        merge_small_loads(warehouse[tables.BRONZE_USERS], warehouse[SILVER_USERS])

    return runner.start(
        filter_after_offsets(_read_unconsumed_messages(topic, warehouse, USERS), after),
        partial(_ingest_batch, warehouse, USERS, write_batch, monitor),
        checkpoint or warehouse.checkpoint_of("ingest_users"),
        interval,
    )


def stream_events(
    topic: Topic,
    warehouse: Warehouse,
    checkpoint: str | None = None,
    interval: str | None = None,
    monitor: LagMonitor | None = None,
) -> StreamingQuery:
    """Append every event change to bronze, and all except deletes to silver."""

    def write_batch(changes: DataFrame, batch: Batch) -> None:
        load_events(warehouse, changes, batch)
        merge_small_loads(
            warehouse[tables.BRONZE_EVENTS], warehouse[tables.SILVER_EVENTS]
        )

    return runner.start(
        _read_unconsumed_messages(topic, warehouse, EVENTS),
        partial(_ingest_batch, warehouse, EVENTS, write_batch, monitor),
        checkpoint or warehouse.checkpoint_of("ingest_events"),
        interval,
    )


def merge_users(
    topic: Topic,
    warehouse: Warehouse,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch's latest change per user into silver, without keeping bronze history.

    The target table is not read: a change older than the stored state is filtered out on read and
    dropped by the next compaction. Cost therefore scales with batch size, not table size.
    """
    table = warehouse[SILVER_USERS]

    def upsert_batch(changes: DataFrame, batch: Batch) -> None:
        versions = silver_users(bronze_users(changes), origin="stream")
        table.append(
            latest_by_key(versions, SILVER_USERS.key, SILVER_USERS.version), batch
        )
        merge_small_loads(table)

    return runner.start(
        _read_unconsumed_messages(topic, warehouse, USERS),
        partial(_ingest_batch, warehouse, USERS, upsert_batch, None),
        checkpoint or warehouse.checkpoint_of("merge_users"),
        interval,
    )


def read_event_stream(topic: Topic, spark: SparkSession) -> DataFrame:
    """Stream the event topic with the `event_facts` schema, as input for the gold jobs.

    Malformed messages are skipped here; `stream_events` quarantines them.
    """
    return event_facts(
        decode_changes(topic.stream(spark), EVENTS.fields).filter(IS_DECODED)
    )


def _read_unconsumed_messages(
    topic: Topic, warehouse: Warehouse, feed: Feed
) -> DataFrame:
    return filter_after_offsets(
        topic.stream(warehouse.spark), warehouse.start_position(feed)
    )


def _ingest_batch(
    warehouse: Warehouse,
    feed: Feed,
    store: Callable[[DataFrame, Batch], None],
    monitor: LagMonitor | None,
    messages: DataFrame,
    batch: Batch,
) -> None:
    """Decode a batch once, then write its changes, dead letters and ingest log entry."""
    if monitor is not None:
        monitor.measure()
    ingest_log = warehouse[tables.INGEST_LOG]
    quarantine = warehouse[tables.DEAD_LETTERS[feed.name]]
    with cached(decode_changes(messages, feed.fields)) as decoded_df:
        changes, dead_letters = split_dead_letters(decoded_df, feed)
        # Write the log entry first, so a partially written batch can always be detected.
        entry = ingest_log.append(
            _build_ingest_log_entry(decoded_df, feed, batch), batch, gather=False
        ).first()

        def handle_dead_letters() -> None:
            if entry.broken_count:
                quarantine.append(dead_letters, batch)
            if entry.over_budget:
                log.warning(
                    "%s: %d broken messages in %s",
                    feed.topic,
                    entry.broken_count,
                    batch,
                )
            merge_small_loads(ingest_log, quarantine)

        run_concurrently(
            warehouse.spark, partial(store, changes, batch), handle_dead_letters
        )


def _build_ingest_log_entry(
    decoded_df: DataFrame, feed: Feed, batch: Batch
) -> DataFrame:
    partition_stats = decoded_df.groupBy("partition_id").agg(
        expr("count(*) AS messages"),
        expr(f"count_if({IS_MALFORMED}) AS broken"),
        expr("max(log_offset) AS log_offset"),
        expr("unix_micros(max(appended_at)) AS arrival"),
    )
    return partition_stats.selectExpr(
        f"'{feed.name}' AS feed",
        f"'{batch.stream_id}' AS stream_id",
        f"{batch.number} AS batch_number",
        "coalesce(sum(messages), 0) AS message_count",
        "coalesce(sum(broken), 0) AS broken_count",
        f"coalesce(sum(broken), 0) > {MALFORMED_MESSAGE_BUDGET} AS over_budget",
        "map_from_entries(collect_list(struct(partition_id, log_offset))) AS last_offsets",
        "map_from_entries(collect_list(struct(partition_id, messages))) AS message_counts",
        "map_from_entries(collect_list(struct(partition_id, arrival))) AS last_arrivals",
    )
