"""Hourly message counts for the user and event topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from changewake.capture.messages import IS_MALFORMED, decode_changes
from changewake.functions.changes import is_delete
from changewake.layers.bronze import add_audit_columns
from changewake.plans.maintenance import compact_if_fragmented
from changewake.schemas import EVENTS, USERS, Feed
from changewake.sources.table import Batch
from changewake.sources.topics import Topic
from changewake.streaming import runner
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import TOPIC_TRAFFIC

MESSAGE_KINDS = ("tombstone", "broken", "keyless", "delete", "change")

# State grows by only two rows per hour, so a few partitions suffice at any cluster size.
_STATE_PARTITIONS = 4


def aggregate_hourly_traffic(
    user_messages: DataFrame, event_messages: DataFrame
) -> DataFrame:
    """Count messages by feed, arrival hour and kind. Accepts batch or streaming DataFrames."""
    classified = _classify_messages(user_messages, USERS).union(
        _classify_messages(event_messages, EVENTS)
    )
    return classified.groupBy("feed", "hour_start").agg(
        expr("count(*) AS message_count"),
        *(expr(f"count_if(kind = '{kind}') AS {kind}_count") for kind in MESSAGE_KINDS),
    )


def stream_topic_monitor(
    users: Topic,
    events: Topic,
    warehouse: Warehouse,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stateful aggregation that writes changed hourly counts to the traffic table."""
    # Use a separate session so the low shuffle partition count does not affect other jobs.
    spark = warehouse.spark.newSession()
    table = warehouse[TOPIC_TRAFFIC]
    spark.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)

    def write_batch(updated_counts: DataFrame, batch: Batch) -> None:
        if table.latest_commit().has_taken(batch):
            # Evaluate the batch to advance the state store, although its output is committed.
            updated_counts.write.format("noop").mode("append").save()
            return
        table.append(add_audit_columns(updated_counts), batch)
        compact_if_fragmented(table)

    counts = aggregate_hourly_traffic(users.stream(spark), events.stream(spark))
    checkpoint_location = checkpoint or warehouse.checkpoint_of("topic_monitor")
    return runner.start(
        counts, write_batch, checkpoint_location, interval, output_mode="update"
    )


def _classify_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    kind_expr = f"""
        CASE WHEN verdict = 'tombstone' THEN 'tombstone'
            WHEN {IS_MALFORMED} THEN 'broken'
            WHEN user_id IS NULL THEN 'keyless'
            WHEN {is_delete(feed)} THEN 'delete'
            ELSE 'change' END AS kind"""
    return decode_changes(messages, feed.fields).selectExpr(
        f"'{feed.name}' AS feed",
        "date_trunc('HOUR', appended_at) AS hour_start",
        kind_expr,
    )
