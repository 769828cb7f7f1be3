"""Streaming jobs that unwrap CDC envelopes and publish the changes to topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from changewake.capture import envelopes
from changewake.capture.messages import encode_changes
from changewake.plans.maintenance import merge_small_loads
from changewake.schemas import EVENTS, USERS
from changewake.session import cached, run_concurrently
from changewake.sources.table import Batch
from changewake.sources.topics import Topic
from changewake.streaming import runner
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import UNREADABLE_ENVELOPES


def publish_user_changes(
    captured: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    include: Sequence[str] = envelopes.CAPTURED_TABLES,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the row changes of the tables in ``include`` as flat messages keyed by user."""
    return runner.start(
        envelopes.filter_captured_tables(captured, include),
        partial(_publish_batch, envelopes.unwrap_rows, USERS.topic, topic, warehouse),
        checkpoint or warehouse.checkpoint_of("publish_users"),
        interval,
    )


def publish_event_changes(
    captured: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    include: Sequence[str] = envelopes.CAPTURED_COLLECTIONS,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the changes of the collections in ``include`` as flat messages keyed by document."""
    return runner.start(
        envelopes.filter_captured_collections(captured, include),
        partial(
            _publish_batch, envelopes.unwrap_documents, EVENTS.topic, topic, warehouse
        ),
        checkpoint or warehouse.checkpoint_of("publish_events"),
        interval,
    )


def _publish_batch(
    unwrap: Callable[[DataFrame], DataFrame],
    topic_name: str,
    topic: Topic,
    warehouse: Warehouse,
    captured: DataFrame,
    batch: Batch,
) -> None:
    """Publish valid changes, and quarantine unreadable envelopes so they never fail the stream."""
    with cached(unwrap(captured)) as changes:
        messages = encode_changes(
            changes.filter("reason IS NULL"),
            topic_name,
            key="msg_key",
            value="msg_value",
        )
        dead_letters = changes.filter("reason IS NOT NULL").withColumn(
            "topic", lit(topic_name)
        )
        run_concurrently(
            warehouse.spark,
            lambda: topic.publish(
                messages, f"live-{batch.stream_id}-{batch.number:012d}"
            ),
            lambda: warehouse[UNREADABLE_ENVELOPES].append(dead_letters, batch),
        )
    merge_small_loads(warehouse[UNREADABLE_ENVELOPES])
