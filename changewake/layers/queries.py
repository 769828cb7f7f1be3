"""Predefined queries on user state, history and activity that read from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changewake.landing import (
    QUARTER_END,
    QUARTER_START,
    read_events,
    read_user_versions,
)
from changewake.layers import bronze, gold, history, silver
from changewake.operators.ranking import list_rows, get_most_recent
from changewake.schemas import DELIVERY_SCHEMA, POSITION_SCHEMA, SOURCE_USER_SCHEMA
from changewake.sources.inputs import read_input

_POSITION_ORDER = ("log_offset", "partition_id")


def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily activity, with their current name, email and active flag."""
    return gold.daily_user_activity(
        read_events(spark, data_dir), read_user_versions(spark, data_dir)
    )


def users_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every user, including soft-deleted users."""
    return silver.get_latest_users(read_user_versions(spark, data_dir))


def users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every non-deleted user."""
    return silver.get_current_users(read_user_versions(spark, data_dir))


def gold_activity_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored activity, deduplicated to the latest row per day and user."""
    return gold.get_latest_activity(read_input(spark, data_dir, "stored_activity"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, split on more than 30 minutes of inactivity."""
    return gold.session_durations(read_events(spark, data_dir))


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's name, email and status."""
    return history.user_version_history(read_user_versions(spark, data_dir))


def events_with_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the user's email and status as of the event time."""
    events = read_events(spark, data_dir).selectExpr(
        *POSITION_SCHEMA, "user_id", "event_timestamp"
    )
    return history.events_with_user_as_of(events, read_user_versions(spark, data_dir))


def daily_user_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active and deleted users at the end of each day of the quarter."""
    return history.daily_user_base(
        read_user_versions(spark, data_dir), QUARTER_START, QUARTER_END
    )


def events_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event collection with all captured updates and deletes applied."""
    return history.events_current_state(read_input(spark, data_dir, "event_changes"))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent events by event time."""
    events = read_events(spark, data_dir).selectExpr(
        *POSITION_SCHEMA, "user_id", "event_type", "event_timestamp"
    )
    return get_most_recent(events, "event_timestamp", 10, _POSITION_ORDER)


def recent_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent user changes by arrival time, as a quick CDC health check."""
    changes = bronze.bronze_users(
        read_input(spark, data_dir, "user_changes")
    ).selectExpr(*DELIVERY_SCHEMA, "user_id", "full_name", "email", "cdc_operation")
    return get_most_recent(changes, "appended_at", 10, _POSITION_ORDER)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest current gold rows, most active first, to check gold is populated."""
    latest_activity = gold.get_latest_activity(
        read_input(spark, data_dir, "stored_activity")
    )
    return get_most_recent(
        latest_activity, "activity_date", 10, ["event_count", "user_id"]
    )


def source_user_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full source user table in key order, for manual comparison with the replica."""
    return list_rows(
        read_input(spark, data_dir, "source_users"),
        list(SOURCE_USER_SCHEMA),
        ["user_id"],
    )
