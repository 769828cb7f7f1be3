"""Snapshot jobs that bootstrap a replica from existing rows and repair it after an outage."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from changewake.capture import snapshots
from changewake.layers.bronze import EVENT_TIME, bronze_users, drop_null_keys
from changewake.layers.silver import silver_users
from changewake.operators.days import collect_distinct_days
from changewake.plans.loads import load_events, load_users
from changewake.session import cached, run_concurrently
from changewake.sources.files import Folder
from changewake.sources.table import Batch
from changewake.sources.topics import Offsets, Topic, last_offsets
from changewake.streaming.ingest import stream_users
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import (
    EVENT_SNAPSHOT,
    SILVER_EVENTS,
    SILVER_USERS,
    UNREADABLE_DOCUMENTS,
)

_FINISHED_MARKER = "finished"
_HANDOVER_FILE = "handover.json"
_EVENT_SNAPSHOTS = "event-snapshots"


def publish_user_snapshot(
    users: DataFrame, taken_at: datetime, topic: Topic, checkpoint: str
) -> bool:
    """Publish every row of the user table so that a new consumer starts with the full state.

    Run this before the live publisher starts. A completed snapshot is recorded under ``checkpoint``
    and not repeated. Returns whether this call published the snapshot.
    """
    checkpoint_dir = Folder(users.sparkSession, checkpoint)
    if checkpoint_dir.exists(_FINISHED_MARKER):
        return False
    topic.publish(
        snapshots.snapshot_messages(users, taken_at), segment="initial-snapshot"
    )
    return checkpoint_dir.publish_text(_FINISHED_MARKER, taken_at.isoformat())


def load_event_snapshot(
    warehouse: Warehouse,
    documents: DataFrame,
    taken_at: datetime,
    where: Column | str = "true",
) -> None:
    """Snapshot the documents that match ``where`` into bronze and silver, each at most once.

    ``where`` can reference the event fields and ``event_date``. A document is skipped if an earlier
    snapshot loaded its key, or if an event with the same id, user and timestamp was ingested from
    the topic. Later snapshots therefore fill gaps without modifying existing rows. Invalid
    documents are quarantined once.
    """
    staging = warehouse[EVENT_SNAPSHOT]
    quarantine = warehouse[UNREADABLE_DOCUMENTS]
    silver = warehouse[SILVER_EVENTS]

    def load_staged() -> Batch:
        """Load any staged batch not yet committed to silver, and return the next batch."""
        batch = silver.latest_commit().next_batch(_EVENT_SNAPSHOTS)
        if staging.latest_commit().has_taken(batch):
            pending = snapshots.with_snapshot_position(
                staging.read_batch(batch), wins_ties=False
            )
            load_events(warehouse, pending, batch)
        return silver.latest_commit().next_batch(_EVENT_SNAPSHOTS)

    batch = load_staged()
    dated_changes = snapshots.documents_to_changes(documents, taken_at).selectExpr(
        "*", f"{EVENT_TIME} AS _time", f"to_date({EVENT_TIME}) AS event_date"
    )
    with cached(dated_changes) as changes:
        valid_changes = changes.filter("reason IS NULL").filter(where)
        new_changes = valid_changes.join(staging.read(), "_id", "left_anti")
        if silver.partitions():
            streamed = (
                silver.read(
                    collect_distinct_days(drop_null_keys(valid_changes), "event_date")
                )
                .filter(f"partition_id != {snapshots.NO_PARTITION}")
                .selectExpr("event_id AS _name", "user_id", "event_timestamp AS _time")
            )
            keyed_changes = new_changes.selectExpr(
                "*", "coalesce(event_id, _id) AS _name"
            )
            new_changes = keyed_changes.join(streamed, streamed.columns, "left_anti")
        invalid_changes = changes.filter("reason IS NOT NULL")
        run_concurrently(
            warehouse.spark,
            lambda: staging.append(new_changes, batch, gather=False),
            lambda: quarantine.append(
                invalid_changes.join(quarantine.read(), "doc_id", "left_anti")
            ),
        )
    load_staged()


def resnapshot_users(
    warehouse: Warehouse,
    users: DataFrame,
    where: Column | str | None,
    taken_at: datetime,
) -> None:
    """Merge the source rows that match ``where`` into silver, versioned at ``taken_at``.

    Snapshot rows supersede any version that is not newer, so a snapshot can restore a deleted user
    but never deletes one. The operation is idempotent.
    """
    changes = snapshots.with_snapshot_position(
        snapshots.snapshot_to_changes(users, taken_at, where), wins_ties=True
    )
    table = warehouse[SILVER_USERS]
    versions = silver_users(bronze_users(changes), origin="snapshot")
    join_keys = [*SILVER_USERS.key, *SILVER_USERS.version]
    already_merged = table.read().filter("_origin = 'snapshot'")
    table.append(versions.join(already_merged, join_keys, "left_anti"))


def bootstrap_users(
    warehouse: Warehouse,
    read_source: Callable[[], DataFrame],
    topic: Topic,
    checkpoint: str | None = None,
    interval: str | None = None,
    now: datetime | None = None,
    log_end: Offsets | None = None,
) -> StreamingQuery:
    """Snapshot a live user table, then stream its change log without a gap.

    The log end offsets are recorded before the table is read, and the stream starts from them.
    Snapshot rows are timestamped at that point, so any change made during the read supersedes them,
    whether or not the read saw it. No lock is therefore needed. A restart reuses the recorded
    offsets and does not reload a completed snapshot.

    For a table that was read earlier, pass the read time as ``now`` and the log offsets at or
    before that time as ``log_end``. Changes committed before that time are skipped: the snapshot
    already reflects them, and a redelivered change must not restore a deleted account.
    """
    checkpoint = checkpoint or warehouse.checkpoint_of("bootstrap_users")
    checkpoint_dir = Folder(warehouse.spark, checkpoint)
    if not checkpoint_dir.exists(_HANDOVER_FILE):
        offsets = (
            last_offsets(topic.read(warehouse.spark)) if log_end is None else log_end
        )
        start_position = {
            "offsets": list(offsets.items()),
            "at": (now or datetime.now(UTC)).isoformat(),
        }
        checkpoint_dir.publish_text(_HANDOVER_FILE, json.dumps(start_position))
    handover = json.loads(checkpoint_dir.read_text(_HANDOVER_FILE))

    taken_at = datetime.fromisoformat(handover["at"])
    batch = Batch(f"snapshot-{taken_at.isoformat()}", 0)
    if not warehouse[SILVER_USERS].latest_commit().has_taken(batch):
        changes = snapshots.with_snapshot_position(
            snapshots.snapshot_to_changes(read_source(), taken_at), wins_ties=False
        )
        load_users(warehouse, changes, batch, origin="snapshot")
    handover_offsets = dict(handover["offsets"])
    return stream_users(
        topic,
        warehouse,
        f"{checkpoint}/stream",
        interval,
        handover_offsets,
        since=taken_at,
    )
