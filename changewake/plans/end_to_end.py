"""Entry points that run the full pipeline, from ingestion to gold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from changewake.plans.gold_refresh import GoldRefresh, refresh_changed_users
from changewake.quality.monitoring import Layers, count_layer_rows
from changewake.schemas import EVENTS, USERS
from changewake.sources.topics import Topic
from changewake.streaming.ingest import stream_events, stream_users
from changewake.streaming.publish import publish_event_changes, publish_user_changes
from changewake.streaming.runner import await_all
from changewake.warehouse import Warehouse

log = logging.getLogger(__name__)


def envelopes_to_gold(warehouse: Warehouse, envelopes: DataFrame) -> dict[str, int]:
    """Run `topics_to_gold` on a stream of CDC envelopes, without a broker."""
    users_topic = warehouse.topic_for(USERS)
    events_topic = warehouse.topic_for(EVENTS)
    await_all(
        publish_user_changes(envelopes, users_topic, warehouse),
        publish_event_changes(envelopes, events_topic, warehouse),
    )
    return topics_to_gold(warehouse, users_topic, events_topic)


def topics_to_gold(
    warehouse: Warehouse, users_topic: Topic, events_topic: Topic
) -> dict[str, int]:
    """Set up the warehouse, drain both topics into silver, and refresh gold.

    Every step is incremental, so this is safe to run on a schedule: later runs ingest only new
    messages, then recompute and validate only the affected days and users. Returns the logical
    row count of each layer.
    """
    warehouse.setup()
    await_all(
        stream_users(users_topic, warehouse), stream_events(events_topic, warehouse)
    )
    GoldRefresh.from_silver(warehouse).refresh_late_days()
    refresh_changed_users(warehouse)
    counts = count_layer_rows(Layers.stored_in(warehouse)).collect()
    rows_by_layer = {layer.table_name: layer.row_count for layer in counts}
    log.info("Rows per layer: %s", rows_by_layer)
    return rows_by_layer
