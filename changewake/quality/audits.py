"""Audits for issues the layers accept silently: duplicates, orphans, late events and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from changewake.layers.gold import USER_ATTRIBUTES
from changewake.layers.silver import filter_live_event_changes, get_latest_users
from changewake.operators.skew import find_hot_keys, is_hot_key_expr, salted_join
from changewake.schemas import POSITION_SCHEMA
from changewake.session import run_concurrently

# Start hour (UTC) of the nightly run, and lookback window of a recovery run.
NIGHTLY_RUN_HOUR = 2
RECOVERY_LOOKBACK_DAYS = 7

# Nearly all event ids are unique, and a task uses about 1 KB of memory per id.
EVENTS_PER_TASK = 200_000


def find_duplicate_events(changes: DataFrame) -> DataFrame:
    """Return the event ids duplicated in silver, with counts that identify the cause.

    ``copies > messages`` means rows were read twice, and ``documents > 1`` means the id was reused.
    The remaining duplicates are updates or redeliveries.
    """
    events = filter_live_event_changes(changes).filter("event_id IS NOT NULL")
    spark = events.sparkSession
    hot_keys, event_count = run_concurrently(
        spark, lambda: find_hot_keys(events, "event_id"), events.count
    )
    # Spark would size partitions by compressed bytes, which is a poor proxy for memory use.
    num_partitions = max(
        event_count // EVENTS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    # One shuffle by id serves all distinct counts. Hot keys use multi-stage aggregation instead.
    is_hot_key = is_hot_key_expr("event_id", hot_keys)
    non_skewed = events.filter(f"NOT {is_hot_key}").repartition(
        num_partitions, "event_id"
    )
    return _count_duplicates_per_id(non_skewed).union(
        _count_duplicates_per_id(events.filter(is_hot_key))
    )


def orphan_events(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Summarize, per user, events with no matching account or that occurred after its deletion."""
    latest_users = get_latest_users(versions, ["is_deleted", "_version"])
    event_times = events.selectExpr("user_id", "event_timestamp")
    reason = """
        CASE WHEN is_deleted IS NULL THEN 'unknown_user'
            WHEN is_deleted = 1 AND unix_millis(event_timestamp) > _version THEN 'after_delete'
        END AS reason"""
    return (
        salted_join(event_times, latest_users, ["user_id"], ["event_timestamp"], "left")
        .selectExpr("user_id", "event_timestamp", reason)
        .filter("reason IS NOT NULL")
        .groupBy("user_id", "reason")
        .agg(
            expr("count(*) AS orphan_events"),
            expr("min(event_timestamp) AS first_orphan"),
            expr("max(event_timestamp) AS last_orphan"),
        )
    )


def late_event_impact(
    events: DataFrame,
    run_hour: int = NIGHTLY_RUN_HOUR,
    lookback_days: int = RECOVERY_LOOKBACK_DAYS,
) -> DataFrame:
    """Count, per day, events that arrived after the nightly run or beyond the recovery lookback."""
    run_start = f"cast(event_date AS timestamp) + INTERVAL {24 + run_hour} HOURS"
    per_user = events.groupBy("event_date", "user_id").agg(
        expr("count(*) AS events"),
        expr(f"count_if(appended_at >= {run_start}) AS late"),
        expr(f"count_if(datediff(appended_at, event_date) > {lookback_days}) AS lost"),
    )
    return per_user.groupBy("event_date").agg(
        expr("sum(events) AS event_count"),
        expr("sum(late) AS late_events"),
        expr("count_if(late > 0) AS affected_users"),
        expr("count_if(late = events) AS missed_users"),
        expr("sum(lost) AS beyond_lookback"),
    )


def find_replica_drift(source_users: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the users whose state differs between the source table and the replica."""
    source = source_users.selectExpr(
        "user_id",
        "full_name AS source_name",
        "email AS source_email",
        "true AS in_source",
    )
    replica = get_latest_users(versions, USER_ATTRIBUTES).selectExpr(
        "user_id", "full_name AS replica_name", "email AS replica_email", "is_deleted"
    )
    drift_kind = """
        CASE WHEN in_source IS NULL THEN if(is_deleted = 0, 'ghost', NULL)
            WHEN is_deleted IS NULL THEN 'missing'
            WHEN is_deleted = 1 THEN 'wrongly_deleted'
            WHEN NOT (source_name <=> replica_name AND source_email <=> replica_email)
                THEN 'differs'
        END AS drift_kind"""
    return (
        source.join(replica, "user_id", "full")
        .selectExpr(
            "user_id",
            drift_kind,
            "source_name",
            "source_email",
            "replica_name",
            "replica_email",
        )
        .filter("drift_kind IS NOT NULL")
    )


def _count_duplicates_per_id(events: DataFrame) -> DataFrame:
    # Rows at the same log position are duplicates, so each group is one message.
    messages = events.groupBy(
        "event_id", "_id", *POSITION_SCHEMA, "appended_at", "__op"
    ).agg(expr("count(*) AS copies"))
    return (
        messages.groupBy("event_id")
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS messages"),
            expr("count(DISTINCT _id) AS documents"),
            expr("count_if(__op = 'u') AS update_messages"),
            expr("min(appended_at) AS first_arrival"),
            expr("max(appended_at) AS last_arrival"),
        )
        .filter("copies > 1")
    )
