"""Predefined data quality checks and audits over a landing directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changewake.landing import QUARTER_DAYS, read_events, read_user_versions
from changewake.operators.shaping import union_by_name
from changewake.plans import summaries
from changewake.quality import (
    audits,
    estimates,
    feeds,
    monitoring,
    reconciliation,
    rules,
)
from changewake.quality.monitoring import Layers
from changewake.schemas import EVENTS, POSITION_SCHEMA, USERS
from changewake.sources.inputs import read_input
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import DAILY_USER_SKETCHES

_TOPICS = (("user_messages", USERS), ("event_messages", EVENTS))
_CHANGES = (("user_changes", USERS), ("event_changes", EVENTS))


def validate_event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source document and list its schema violations."""
    return rules.validate_events(read_input(spark, data_dir, "event_documents"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails and event IDs, and names or emails that are null or too long."""
    return rules.find_constraint_violations(
        read_input(spark, data_dir, "user_changes"),
        read_input(spark, data_dir, "event_changes"),
    )


def broken_message_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block of both topics against the allowance of broken messages."""
    return union_by_name(
        feeds.check_error_budget(read_input(spark, data_dir, name), feed)
        for name, feed in _TOPICS
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types seen on both topics, and whether each field is declared."""
    return union_by_name(
        feeds.detect_schema_drift(read_input(spark, data_dir, name), feed)
        for name, feed in _TOPICS
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate offsets in each partition of both feeds."""
    deliveries = union_by_name(
        read_input(spark, data_dir, name).selectExpr(
            f"'{feed.name}' AS feed", *POSITION_SCHEMA
        )
        for name, feed in _CHANGES
    )
    return feeds.find_offset_gaps(deliveries)


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs and report their cause."""
    return audits.find_duplicate_events(read_input(spark, data_dir, "event_changes"))


def orphan_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown or already deleted users that have events."""
    return audits.orphan_events(
        read_events(spark, data_dir), read_user_versions(spark, data_dir)
    )


def late_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users per day that arrived too late for the nightly or recovery run."""
    return audits.late_event_impact(read_events(spark, data_dir))


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose changes were lost or are not yet applied to the replica."""
    return audits.find_replica_drift(
        read_input(spark, data_dir, "source_users"), read_user_versions(spark, data_dir)
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source events by day, flagging days with no data."""
    return reconciliation.profile_source(
        read_events(spark, data_dir), read_user_versions(spark, data_dir), QUARTER_DAYS
    )


def gold_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the physical rows, events, users and versions in the gold table per day."""
    return reconciliation.summarize_activity(
        read_input(spark, data_dir, "stored_activity")
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gold table with source events to find missing, stale and overcounted days."""
    return reconciliation.reconcile(
        read_events(spark, data_dir),
        read_input(spark, data_dir, "stored_activity"),
        QUARTER_DAYS,
    )


def layer_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logical rows in each layer table and flag empty tables."""
    return monitoring.count_layer_rows(_load_layers(spark, data_dir))


def layer_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze volumes, user states, event cardinality and gold coverage in one row."""
    return monitoring.build_expected_verification_report(_load_layers(spark, data_dir))


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's lag as of the start of the first nightly run after the quarter."""
    return monitoring.freshness(
        _load_layers(spark, data_dir), datetime(2024, 4, 1, 2, tzinfo=UTC)
    )


def user_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active and deleted users."""
    return monitoring.user_state_summary(read_user_versions(spark, data_dir))


def activity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, event total and date range of the current gold rows."""
    return monitoring.compute_activity_coverage(
        read_input(spark, data_dir, "stored_activity")
    )


def event_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of events, distinct users and event types."""
    return monitoring.compute_event_cardinality(read_events(spark, data_dir))


def event_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count with approximate distinct counts of users and event types."""
    return monitoring.compute_event_cardinality(
        read_events(spark, data_dir), approximate=True
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day, then estimate daily, weekly and monthly active users from them."""
    warehouse = Warehouse.scratch(spark)
    summaries.refresh_user_sketches(warehouse, read_events(spark, data_dir))
    return estimates.active_users(warehouse[DAILY_USER_SKETCHES].current())


def capture_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail percentiles of capture lag per feed and day."""
    return estimates.capture_lag_percentiles(
        read_input(spark, data_dir, "user_changes"),
        read_input(spark, data_dir, "event_changes"),
    )


def frequent_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent users, products and pages, to detect bots and plan sharding."""
    return estimates.frequent_keys(read_events(spark, data_dir))


def _load_layers(spark: SparkSession, data_dir: str) -> Layers:
    input_names = ("user_changes", "event_changes", "stored_activity")
    return Layers.derived_from(
        *(read_input(spark, data_dir, name) for name in input_names)
    )
