"""Gold layer: daily user activity, shop-wide daily metrics, lifetime totals and sessions.

Events are always aggregated before being joined to users, and users are first deduplicated to their
latest state. A hot user thus contributes one row per day, and versions never fan out the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from changewake.functions.numbers import to_money, overflow_amount, sum_money_parts
from changewake.functions.text import quoted
from changewake.layers.silver import get_latest_users
from changewake.operators.days import filter_date_range
from changewake.operators.keyed import latest_by_key
from changewake.operators.sessions import (
    DURATION_MILLIS,
    SESSION_GAP,
    merge_partial_sessions,
    build_partial_sessions,
)
from changewake.operators.shaping import union_by_name
from changewake.schemas import COUNTED_EVENT_TYPES
from changewake.warehouse.tables import GOLD_USER_ACTIVITY

USER_ATTRIBUTES = ("full_name", "email", "is_deleted")

# Events can arrive before their user record, so an unknown user counts as active.
IS_ACTIVE = "1 - coalesce(is_deleted, 0)"
USER_CONTEXT = (
    "coalesce(full_name, '') AS user_full_name",
    "coalesce(email, '') AS user_email",
    f"{IS_ACTIVE} AS user_is_active",
)

PURCHASE_AMOUNT = "if(event_type = 'purchase', total, NULL)"
_TOTAL_AGGREGATES = {
    "events": "count(*)",
    "page_views": "count_if(event_type = 'page_view')",
    "purchases": "count_if(event_type = 'purchase')",
    "revenue": f"sum({to_money(PURCHASE_AMOUNT)})",
    "outsized_revenue": f"sum({overflow_amount(PURCHASE_AMOUNT)})",
}
_SESSION_GAP_MILLIS = SESSION_GAP // timedelta(milliseconds=1)

TOTAL_REVENUE = sum_money_parts("revenue", "outsized_revenue")
"""Aggregate expression that sums the revenue of `user_day_totals` or `half_hour_totals`."""


def count_by_type(
    events: DataFrame,
    keys: Sequence[str],
    event_types: Sequence[str] = COUNTED_EVENT_TYPES,
) -> DataFrame:
    """Return the event count, latest timestamp and a count for each of ``event_types`` per key."""
    return events.groupBy(*keys).agg(
        expr("count(*) AS event_count"),
        expr("max(event_timestamp) AS last_event_timestamp"),
        *(
            expr(f"count_if(event_type = {quoted(name)}) AS `{name}_count`")
            for name in event_types
        ),
    )


def activity_counts(events: DataFrame) -> DataFrame:
    """Count events by type for each day and user."""
    dated_events = events.withColumnRenamed("event_date", "activity_date")
    return count_by_type(dated_events, ["activity_date", "user_id"])


def join_user_state(facts: DataFrame, user_states: DataFrame) -> DataFrame:
    """Add name, email and active flag from ``user_states``, which has one row per user."""
    user_attributes = user_states.selectExpr("user_id", *USER_ATTRIBUTES)
    return facts.join(user_attributes, "user_id", "left").selectExpr(
        *facts.columns, *USER_CONTEXT
    )


def join_latest_user(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Add name, email and active flag from each user's latest version."""
    return join_user_state(facts, get_latest_users(versions, USER_ATTRIBUTES))


def daily_user_activity(
    events: DataFrame,
    versions: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return one row per UTC day and user with events, enriched with current user attributes."""
    counts = activity_counts(filter_date_range(events, "event_date", first, last))
    return join_latest_user(counts, versions)


def get_latest_activity(stored_activity: DataFrame) -> DataFrame:
    """Return the most recently computed row per day and user, keeping all input columns."""
    return latest_by_key(
        stored_activity, GOLD_USER_ACTIVITY.key, GOLD_USER_ACTIVITY.version
    )


def session_durations(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize events per user, splitting on inactivity longer than ``gap``, not at midnight."""
    partial_sessions = build_partial_sessions(events, "user_id", "event_timestamp", gap)
    return merge_partial_sessions(partial_sessions, "user_id", gap).selectExpr(
        "*", f"{DURATION_MILLIS} / 60000 AS duration_minutes"
    )


def daily_session_metrics(sessions: DataFrame) -> DataFrame:
    """Aggregate session count, event count and duration by session start date."""
    return sessions.groupBy(expr("to_date(session_start) AS session_date")).agg(
        expr("count(*) AS session_count"),
        expr("sum(event_count) AS event_count"),
        expr(f"sum({DURATION_MILLIS}) / count(*) / 60000 AS avg_duration_minutes"),
        expr(f"max({DURATION_MILLIS}) / 60000 AS max_duration_minutes"),
    )


def user_day_totals(events: DataFrame) -> DataFrame:
    """Aggregate events, page views, purchases and exact revenue per day and user.

    Counting the resulting rows gives distinct users per day, or distinct days per user.
    """
    return events.groupBy("event_date", "user_id").agg(*_build_total_aggregates())


def half_hour_totals(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `user_day_totals` per half hour, adding first and last event time and ``extra_aggs``.

    A half-hour bucket cannot span two sessions, so all sessions can be derived from these rows.
    """
    millis = "unix_millis(event_timestamp)"
    bucket = expr(f"{millis} - pmod({millis}, {_SESSION_GAP_MILLIS}) AS slot")
    time_aggs = [
        "min(event_timestamp) AS first_event",
        "max(event_timestamp) AS last_event",
    ]
    totals = events.groupBy("user_id", bucket).agg(
        *map(expr, time_aggs), *_build_total_aggregates(), *extra_aggs
    )
    return totals.selectExpr("* EXCEPT (slot)", "to_date(first_event) AS event_date")


def daily_metrics(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute shop-wide metrics for every day with events or new users."""
    return daily_metrics_from_half_hours(half_hour_totals(events), versions)


def daily_metrics_from_half_hours(
    half_hours: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute `daily_metrics` in a single pass over `half_hour_totals`.

    Each row's traffic is attributed to its event date, and its share of session duration to the
    date on which the session started.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_event")
    is_same_session = (
        f"unix_millis(first_event) - unix_millis(before) <= {_SESSION_GAP_MILLIS}"
    )
    interval_start = f"if({is_same_session}, before, first_event)"
    totals_by_date_pair = (
        half_hours.withColumn("before", lag("last_event").over(user_window))
        .withColumn(
            "began",
            F.max(expr(f"if({is_same_session}, NULL, event_date)")).over(user_window),
        )
        .groupBy("event_date", "began")
        .agg(
            expr("count_if(NOT to_date(before) <=> event_date) AS users"),
            *(F.sum(name).alias(name) for name in _TOTAL_AGGREGATES),
            expr(f"sum(if({is_same_session}, 0, 1)) AS sessions"),
            expr(
                f"sum(unix_millis(last_event) - unix_millis({interval_start})) AS millis"
            ),
        )
    )
    unpivoted = totals_by_date_pair.selectExpr(
        "stack(2, event_date, struct(*), 0L, began, NULL, millis) AS (metric_date, own, lasted)"
    ).select("metric_date", "own.*", "lasted")
    signups = get_latest_users(versions, ["created_at"]).selectExpr(
        "to_date(created_at) AS metric_date", "1 AS signups"
    )
    return (
        union_by_name([unpivoted, signups])
        .groupBy("metric_date")
        .agg(
            expr("sum(users) AS total_active_users"),
            expr("sum(signups) AS new_users"),
            expr("sum(events) AS total_events"),
            expr("sum(page_views) AS total_page_views"),
            expr("sum(purchases) AS total_purchases"),
            expr(f"{TOTAL_REVENUE} AS total_revenue"),
            expr("sum(events) / sum(users) AS avg_events_per_user"),
            expr(
                "try_divide(sum(lasted), sum(sessions)) / 60000 AS avg_session_duration_minutes"
            ),
        )
        .fillna(0)
    )


def user_lifetime(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute lifetime totals for every user with events."""
    return user_lifetime_from_totals(user_day_totals(events), versions)


def user_lifetime_from_totals(totals: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute `user_lifetime` from `user_day_totals` or `half_hour_totals`."""
    lifetime_totals = totals.groupBy("user_id").agg(
        expr("min(event_date) AS first_seen_date"),
        expr("max(event_date) AS last_seen_date"),
        expr("sum(events) AS total_lifetime_events"),
        expr("sum(purchases) AS total_purchases"),
        expr(f"{TOTAL_REVENUE} AS total_revenue"),
        expr("count(DISTINCT event_date) AS days_active"),
    )
    return with_active_flag(lifetime_totals, get_latest_users(versions, ["is_deleted"]))


def with_active_flag(totals: DataFrame, user_states: DataFrame) -> DataFrame:
    """Add ``is_active`` to a DataFrame with one row per user."""
    flags = user_states.selectExpr("user_id", "is_deleted")
    return totals.join(flags, "user_id", "left").selectExpr(
        *totals.columns, f"{IS_ACTIVE} AS is_active"
    )


def _build_total_aggregates() -> list[Column]:
    return [expr(agg_expr).alias(name) for name, agg_expr in _TOTAL_AGGREGATES.items()]
