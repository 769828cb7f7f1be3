"""Entry points that run the streaming jobs over a landing folder.

Each processes all available input into a new scratch warehouse and returns the resulting table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from changewake.landing import (
    EVENT_INTERNAL_COLUMNS,
    read_user_versions,
    get_feed_topic,
)
from changewake.layers.gold import USER_ATTRIBUTES
from changewake.layers.silver import event_facts, get_latest_users
from changewake.schemas import COMPUTATION_METADATA_SCHEMA, EVENTS, USERS
from changewake.session import run_concurrently
from changewake.sources.inputs import stream_input
from changewake.streaming import enrichment, ingest, sessions, totals, traffic
from changewake.streaming.lag import LagMonitor
from changewake.streaming.runner import await_all
from changewake.streaming.user_lookup import VersionReader
from changewake.warehouse import Warehouse, tables


def stream_user_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user topic into bronze and silver; return each user's latest state."""
    warehouse = Warehouse.scratch(spark)
    await_all(ingest.stream_users(get_feed_topic(data_dir, USERS), warehouse))
    return get_latest_users(warehouse[tables.SILVER_USERS].read())


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event topic into bronze and silver; return the silver event log."""
    warehouse = Warehouse.scratch(spark)
    await_all(ingest.stream_events(get_feed_topic(data_dir, EVENTS), warehouse))
    return (
        warehouse[tables.SILVER_EVENTS].read().drop(*EVENT_INTERNAL_COLUMNS, "metadata")
    )


def stream_user_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user topic into the existing user state; return the merged state."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse[tables.SILVER_USERS]
    table.append(read_user_versions(spark, data_dir))
    await_all(ingest.merge_users(get_feed_topic(data_dir, USERS), warehouse))
    return get_latest_users(
        table.read(), [*USER_ATTRIBUTES, "_version", "_origin"]
    ).selectExpr(
        "user_id", *USER_ATTRIBUTES, "_version", "_origin = 'stream' AS from_stream"
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily activity from the event stream; return the final table."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        totals.stream_daily_activity(
            *_read_events_and_users(spark, data_dir), warehouse
        )
    )
    return (
        warehouse[tables.GOLD_USER_ACTIVITY]
        .current()
        .drop(*COMPUTATION_METADATA_SCHEMA)
    )


def stream_user_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update lifetime totals from the event stream; return the final table."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        totals.stream_user_lifetime(*_read_events_and_users(spark, data_dir), warehouse)
    )
    return (
        warehouse[tables.GOLD_USER_LIFETIME]
        .current()
        .drop(*COMPUTATION_METADATA_SCHEMA, "user_bucket")
    )


def stream_event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming event with the user's name, email and active flag."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        enrichment.stream_event_enrichment(
            *_read_events_and_users(spark, data_dir), warehouse
        )
    )
    return warehouse[tables.ENRICHED_EVENTS].read().drop("event_id", "event_date")


def stream_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream; return the daily session metrics."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        sessions.stream_session_metrics(
            _read_event_facts_stream(spark, data_dir), warehouse
        )
    )
    return warehouse[tables.GOLD_SESSION_METRICS].read()


def stream_topic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes, deletes, tombstones, keyless and broken messages of each hour."""
    warehouse = Warehouse.scratch(spark)
    topics = get_feed_topic(data_dir, USERS), get_feed_topic(data_dir, EVENTS)
    await_all(traffic.stream_topic_monitor(*topics, warehouse))
    return warehouse[tables.TOPIC_TRAFFIC].current().drop(*COMPUTATION_METADATA_SCHEMA)


def consumer_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics; return each stream's consumer lag before every batch and at the end.

    ``is_alert`` flags the readings where the lag exceeded 10,000 messages.
    """
    warehouse = Warehouse.scratch(spark)
    user_monitor, event_monitor = (
        LagMonitor(get_feed_topic(data_dir, f), f, warehouse) for f in (USERS, EVENTS)
    )
    await_all(
        ingest.stream_users(user_monitor.topic, warehouse, monitor=user_monitor),
        ingest.stream_events(event_monitor.topic, warehouse, monitor=event_monitor),
    )
    run_concurrently(spark, user_monitor.measure, event_monitor.measure)
    reading_number = row_number().over(
        Window.partitionBy("feed").orderBy("measured_at")
    )
    lag_df = warehouse[tables.CONSUMER_LAG].read()
    return lag_df.select(reading_number.alias("reading_number"), "*").drop(
        "measured_at"
    )


def _read_event_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_facts(stream_input(spark, data_dir, "event_changes"))


def _read_events_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, VersionReader]:
    return _read_event_facts_stream(spark, data_dir), partial(
        read_user_versions, spark, data_dir
    )
