"""Sessionisation of events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

SESSION_GAP = timedelta(minutes=30)
DURATION_MILLIS = "(unix_millis(session_end) - unix_millis(session_start))"


def build_partial_sessions(
    events: DataFrame, key: str, time_col: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate events into one partial session per key and time bucket of length ``gap``.

    Events in the same bucket are never more than ``gap`` apart, so a plain aggregation is enough.
    At the default gap, even a hot key produces at most 48 rows per day.
    """
    millis_expr = f"unix_millis({time_col})"
    time_bucket = expr(
        f"{millis_expr} - pmod({millis_expr}, {_to_millis(gap)}) AS slot"
    )
    return (
        events.groupBy(key, time_bucket)
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("event_count"),
        )
        .drop("slot")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, key: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial or previously built sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        f"unix_millis(session_start) - unix_millis(reached) <= {_to_millis(gap)}"
    )
    merged_start = F.max(expr(f"if({is_same_session}, NULL, session_start)")).over(
        window
    )
    return (
        partial_sessions.withColumn("reached", max_previous_end)
        .withColumn("session_start", merged_start)
        .groupBy(key, "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
    )


def _to_millis(gap: timedelta) -> int:
    return gap // timedelta(milliseconds=1)
