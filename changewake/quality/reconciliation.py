"""Daily reconciliation of the gold activity table against its source events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from changewake.functions.text import quoted
from changewake.functions.times import Day
from changewake.layers.gold import get_latest_activity
from changewake.operators.days import build_date_spine
from changewake.operators.shaping import full_outer_join_summaries


def profile_days(events: DataFrame) -> DataFrame:
    """Return the event count, distinct user count and time range for each day with events."""
    return events.groupBy(expr("event_date AS target_date")).agg(
        expr("count(*) AS event_count"),
        expr("count(DISTINCT user_id) AS unique_users"),
        expr("min(event_timestamp) AS min_timestamp"),
        expr("max(event_timestamp) AS max_timestamp"),
    )


def profile_source(
    events: DataFrame, versions: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Profile the gold table's source data for all ``days`` and any other day with events.

    A day without events is not an error. It gets a row with ``has_data`` set to false.
    """
    user_count = versions.selectExpr("count(DISTINCT user_id)").scalar()
    return _join_daily_summaries(days, profile_days(events)).withColumns(
        {"total_users_in_system": user_count, "has_data": expr("event_count > 0")}
    )


def summarize_activity(activity: DataFrame) -> DataFrame:
    """Summarize the physical gold rows per day. More rows than users means compaction is due."""
    return activity.groupBy("activity_date").agg(
        expr("count(*) AS row_count"),
        expr("sum(event_count) AS total_events"),
        expr("count(DISTINCT user_id) AS unique_users"),
        expr("count(DISTINCT _version) AS version_count"),
    )


def reconcile(
    events: DataFrame, activity: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compare events with current gold rows for all ``days`` and any other day found in either.

    ``validation_passed`` only checks that both sides are empty or both are non-empty.
    ``counts_match`` also detects stale or overcounted days.
    """
    source = profile_days(events).selectExpr(
        "target_date",
        "unique_users AS source_unique_users",
        "event_count AS source_events",
    )
    current = get_latest_activity(
        activity.select("activity_date", "user_id", "event_count", "_version")
    )
    destination = _aggregate_gold_totals(
        current, "destination_rows", "destination_total_events"
    )
    return _join_daily_summaries(days, source, destination).selectExpr(
        "*",
        *_validation_exprs(
            "source_unique_users",
            "source_events",
            "destination_rows",
            "destination_total_events",
        ),
    )


def build_run_report(
    profile: DataFrame,
    before: DataFrame,
    after: DataFrame,
    days: Sequence[Day],
    run_id: str,
) -> DataFrame:
    """Report a gold run's source metrics, deleted and inserted rows, and validation result per day.

    ``profile`` is the output of `profile_days` for the run's events. ``before`` and ``after`` are
    the rows stored for those days before and after the run; neither is deduplicated.
    """
    deleted = before.groupBy(expr("activity_date AS target_date")).agg(
        expr("count(*) AS rows_deleted")
    )
    inserted = _aggregate_gold_totals(after, "rows_inserted", "total_events_aggregated")
    return _join_daily_summaries(days, profile, deleted, inserted).selectExpr(
        "*",
        f"{quoted(run_id)} AS run_id",
        *_validation_exprs(
            "unique_users", "event_count", "rows_inserted", "total_events_aggregated"
        ),
    )


def _join_daily_summaries(days: Sequence[date], *summaries: DataFrame) -> DataFrame:
    date_spine = build_date_spine(summaries[0].sparkSession, days, "target_date")
    return full_outer_join_summaries([date_spine, *summaries], ["target_date"]).fillna(
        0
    )


def _aggregate_gold_totals(
    activity: DataFrame, rows_alias: str, events_alias: str
) -> DataFrame:
    return activity.groupBy(expr("activity_date AS target_date")).agg(
        expr(f"count(*) AS {rows_alias}"), expr(f"sum(event_count) AS {events_alias}")
    )


def _validation_exprs(
    source_users: str, source_events: str, gold_rows: str, gold_events: str
) -> tuple[str, str]:
    return (
        f"({source_users} > 0) = ({gold_rows} > 0) AS validation_passed",
        f"{source_users} = {gold_rows} AND {source_events} = {gold_events} AS counts_match",
    )
