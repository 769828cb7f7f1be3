"""Approximate monitoring metrics from single-pass, fixed-size sketches that avoid full shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from changewake.operators.shaping import union_by_name
from changewake.operators.skew import find_frequent_values

# 2^14 registers give a standard error of about 0.8% in at most 16 KiB.
_HLL_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def distinct_sketch_expr(column: str) -> str:
    """Return a SQL aggregate that builds a mergeable HyperLogLog sketch of the column."""
    return f"hll_sketch_agg(xxhash64({column}), {_HLL_BITS})"


def distinct_estimate(column: str) -> str:
    """Return a SQL aggregate for the approximate distinct count of a column without nulls."""
    return f"hll_sketch_estimate({distinct_sketch_expr(column)})"


def daily_user_sketches(events: DataFrame, weight: str = "1") -> DataFrame:
    """Return each day's event count and user sketch. Each input row counts as ``weight`` events."""
    return events.groupBy("event_date").agg(
        expr(f"sum({weight}) AS event_count"),
        expr(f"{distinct_sketch_expr('user_id')} AS users"),
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users by merging the daily sketches."""
    periods = """
        stack(3, 'day', event_date, 'week', trunc(event_date, 'WEEK'),
            'month', trunc(event_date, 'MONTH')) AS (grain, period_start)"""
    return (
        sketches.selectExpr(periods, "event_count", "users")
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(event_count) AS event_count"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS active_users"),
        )
    )


def capture_lag_percentiles(
    user_changes: DataFrame, event_changes: DataFrame
) -> DataFrame:
    """Estimate source-to-capture lag percentiles per feed and arrival date."""
    lags = union_by_name(
        changes.selectExpr(
            f"'{feed}' AS feed",
            "to_date(appended_at) AS arrival_date",
            f"try_subtract(__ts_ms, {source_time_column}) AS lag_ms",
        )
        for feed, changes, source_time_column in (
            ("users", user_changes, "__source_ts_ms"),
            ("events", event_changes, "event_timestamp"),
        )
    )
    percentiles = (
        f"percentile_approx(lag_ms, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY})"
    )
    return (
        lags.filter("lag_ms IS NOT NULL")
        .groupBy("feed", "arrival_date")
        .agg(
            expr("count(*) AS change_count"),
            expr(f"{percentiles}[0] AS p50_ms"),
            expr(f"{percentiles}[1] AS p95_ms"),
            expr(f"{percentiles}[2] AS p99_ms"),
            expr("max(lag_ms) AS max_lag_ms"),
        )
    )


def frequent_keys(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find users, products and pages that occur in at least ``share`` of events with that field.

    There are no false negatives, and keys below half the threshold are never returned.
    """
    unpivot_expr = """
        stack(3, 'user', cast(user_id AS string), 'product', product_id, 'page', page)
            AS (key_kind, key_value)"""
    non_empty_keys = events.selectExpr(unpivot_expr).filter("key_value != ''")
    return find_frequent_values(
        non_empty_keys, "key_value", 0.75 * share, by=["key_kind"]
    ).toDF("key_kind", "key_value", "estimated_events", "total_events")
