"""Predefined capture and decoding jobs that read from a landing directory.

Jobs that write data use a new scratch warehouse and return the results read back from it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changewake.capture import envelopes
from changewake.capture.messages import (
    CAPTURE_SEQ_OF_OFFSET,
    IS_DECODED,
    decode_changes,
)
from changewake.landing import EVENT_DOCUMENTS_AS_OF, SOURCE_USERS_AS_OF, get_feed_topic
from changewake.operators.shaping import union_by_name
from changewake.plans import dead_letters, replication
from changewake.schemas import EVENTS, POSITION_SCHEMA, USERS, Feed
from changewake.session import run_concurrently
from changewake.sources.inputs import read_input, stream_input
from changewake.streaming import publish
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import DEAD_LETTERS, EVENT_SNAPSHOT

_PUBLISHED_COLUMNS = (
    f"{CAPTURE_SEQ_OF_OFFSET} AS capture_seq",
    "msg_value IS NULL AS is_tombstone",
    "topic",
    "msg_key",
    "msg_value",
)


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the event topic into typed columns, including fields the bronze layer drops."""
    return _decode_messages(read_input(spark, data_dir, "event_messages"), EVENTS)


def decode_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the user topic into typed columns, without applying bronze layer defaults."""
    return _decode_messages(read_input(spark, data_dir, "user_messages"), USERS)


def dead_letter_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broken messages of both topics, as stored in their dead-letter tables."""
    warehouse = Warehouse.scratch(spark)
    users = read_input(spark, data_dir, "user_messages")
    events = read_input(spark, data_dir, "event_messages")
    run_concurrently(
        spark,
        lambda: dead_letters.quarantine(warehouse, users, USERS),
        lambda: dead_letters.quarantine(warehouse, events, EVENTS),
    )
    quarantined = union_by_name(
        warehouse[spec].read() for spec in DEAD_LETTERS.values()
    )
    return quarantined.selectExpr(
        "dead_letter_topic", *POSITION_SCHEMA, "msg_key", "msg_value", "reason"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages from both topics and replay the repairable ones.

    Return the original and repaired payload of each replayed message.
    """
    warehouse = Warehouse.scratch(spark)

    def quarantine_and_replay(feed: Feed) -> DataFrame:
        dead_letters.quarantine(
            warehouse, get_feed_topic(data_dir, feed).read(spark), feed
        )
        return dead_letters.replay(warehouse, feed)

    repaired = run_concurrently(
        spark,
        partial(quarantine_and_replay, USERS),
        partial(quarantine_and_replay, EVENTS),
    )
    return union_by_name(repaired).selectExpr(
        "feed", *POSITION_SCHEMA, "broken_value", "msg_value"
    )


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize captured changes per table and collection, and flag whether they are published."""
    return envelopes.capture_coverage(read_input(spark, data_dir, "change_envelopes"))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize captured changes by source transaction and table."""
    return envelopes.transaction_summary(
        read_input(spark, data_dir, "change_envelopes")
    )


def user_capture_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish captured user changes and return the topic's messages with their decoded fields."""
    warehouse = Warehouse.scratch(spark)
    topic = warehouse.topic_for(USERS)
    change_stream = stream_input(spark, data_dir, "change_envelopes")
    publish.publish_user_changes(change_stream, topic, warehouse).awaitTermination()
    return decode_changes(topic.read(spark), USERS.fields).selectExpr(
        *_PUBLISHED_COLUMNS, *USERS.fields
    )


def event_capture_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish captured document changes and return the topic's messages with their field names."""
    warehouse = Warehouse.scratch(spark)
    topic = warehouse.topic_for(EVENTS)
    change_stream = stream_input(spark, data_dir, "change_envelopes")
    publish.publish_event_changes(change_stream, topic, warehouse).awaitTermination()
    return topic.read(spark).selectExpr(
        *_PUBLISHED_COLUMNS,
        "array_join(sort_array(json_object_keys(msg_value)), ',') AS field_names",
    )


def user_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full user table snapshot and return the messages with their decoded fields."""
    warehouse = Warehouse.scratch(spark)
    topic = warehouse.topic_for(USERS)
    replication.publish_user_snapshot(
        read_input(spark, data_dir, "source_users"),
        SOURCE_USERS_AS_OF,
        topic,
        warehouse.checkpoint_of("user_snapshot"),
    )
    published = decode_changes(topic.read(spark), USERS.fields)
    return published.selectExpr("topic", "msg_key", "msg_value", *USERS.fields)


def event_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event snapshot, quarantine invalid documents and return the stored changes."""
    warehouse = Warehouse.scratch(spark)
    documents = read_input(spark, data_dir, "event_documents")
    replication.load_event_snapshot(warehouse, documents, EVENT_DOCUMENTS_AS_OF)
    return warehouse[EVENT_SNAPSHOT].read()


def _decode_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    decoded = decode_changes(messages, feed.fields).filter(IS_DECODED)
    return decoded.selectExpr(*POSITION_SCHEMA, *feed.fields)
