"""Reports on active users, cohort retention and linked accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import datediff, expr, lead, least, lit

from changewake.functions.text import normalize_email
from changewake.functions.times import iso_instant
from changewake.layers.silver import get_latest_user_changes
from changewake.operators.days import build_date_spine
from changewake.operators.graph import connected_components
from changewake.operators.shaping import union_by_name
from changewake.operators.skew import salted_join
from changewake.session import materialize


def daily_event_variety(events: DataFrame) -> DataFrame:
    """Count events and distinct event types per user and day."""
    return events.groupBy(expr("event_date AS activity_date"), "user_id").agg(
        expr("count(*) AS total_events"),
        expr("count(DISTINCT event_type) AS distinct_event_types"),
    )


def rolling_active_users(
    events: DataFrame, days: Sequence[date], window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users in trailing windows, for ``days`` and any other day with events.

    Each user is counted once, by their latest active date, which is valid until their next one.
    Rows are pre-aggregated by date and validity period, so the size of the explode depends on the
    number of dates rather than the number of users.
    """
    max_window = max(window_sizes)
    next_visit = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    active_counts = (
        events.select("user_id", "event_date")
        .distinct()
        .withColumn("reach", least(datediff(next_visit, "event_date"), lit(max_window)))
        .groupBy("event_date", "reach")
        .agg(expr("count(*) AS users"))
        .selectExpr("event_date", "users", "explode(sequence(0, reach - 1)) AS age")
        .selectExpr("date_add(event_date, age) AS metric_date", "users", "age")
    )
    date_spine = build_date_spine(events.sparkSession, days, "metric_date").selectExpr(
        "*", "0L AS users", "0 AS age"
    )
    return (
        union_by_name([active_counts, date_spine])
        .groupBy("metric_date")
        .agg(
            *(
                expr(f"sum(if(age < {size}, users, 0)) AS users_{size}d")
                for size in window_sizes
            ),
            expr("min(age) = 0 AS is_reported"),
        )
        .filter("is_reported")
        .drop("is_reported")
    )


def signup_dates(user_changes: DataFrame) -> DataFrame:
    """Return the ``signup_date`` of each user whose latest change has a parseable creation time."""
    return (
        get_latest_user_changes(user_changes, ["created_at"])
        .selectExpr("user_id", f"to_date({iso_instant('created_at')}) AS signup_date")
        .filter("signup_date IS NOT NULL")
    )


def signup_cohort_retention(events: DataFrame, signups: DataFrame) -> DataFrame:
    """Compute weekly retention for each weekly signup cohort, starting with its signup week."""
    cohorts = signups.selectExpr("user_id", "trunc(signup_date, 'WEEK') AS cohort_week")
    cohort_sizes = cohorts.groupBy("cohort_week").agg(expr("count(*) AS cohort_size"))
    active_weeks = events.selectExpr(
        "user_id", "trunc(event_date, 'WEEK') AS week"
    ).distinct()
    return (
        active_weeks.join(cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_number")
        )
        .agg(expr("count(*) AS active_users"))
        .join(cohort_sizes, "cohort_week")
        .selectExpr(
            "cohort_week",
            "week_number",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )


def linked_accounts(versions: DataFrame) -> DataFrame:
    """Group accounts that have ever shared an email address, directly or transitively.

    Each account is linked only to the lowest user ID with the same address, so the number of edges
    per address grows linearly rather than quadratically.
    """
    emails = versions.selectExpr("user_id", f"{normalize_email('email')} AS address")
    user_emails = emails.filter("address != ''").distinct()
    shared_emails = (
        user_emails.groupBy("address")
        .agg(expr("min(user_id) AS first_holder"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    edges = (
        salted_join(user_emails, shared_emails, ["address"], ["user_id"])
        .filter("user_id != first_holder")
        .selectExpr("first_holder AS source", "user_id AS target")
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "user_id")
    )
    groups = components.groupBy("component").agg(
        expr("min(user_id) AS group_id"), expr("count(*) AS group_size")
    )
    user_groups = salted_join(components, groups, ["component"], ["user_id"])
    return (
        versions.select("user_id")
        .distinct()
        .join(user_groups, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
