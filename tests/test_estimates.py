"""Tests that approximate aggregations stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from changewake.landing import read_events
from changewake.plans import summaries
from changewake.quality import estimates, monitoring, queries
from changewake.warehouse.tables import DAILY_USER_SKETCHES
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def crowd(spark):
    """Return events with cardinality far above any sketch's capacity and a few heavy hitters."""
    return spark.range(0, 300_000, numPartitions=40).selectExpr(
        "date_add(DATE '2024-01-25', int(id % 13)) AS event_date",
        "if(id % 3 = 0, 7, id % 99991) AS user_id",
        "if(id % 2 = 0, '', string(id % 7)) AS event_type",
        "CASE WHEN id % 499 = 0 THEN 'listed' WHEN id % 1009 = 0 THEN 'too rare' ELSE string(id)"
        " END AS product_id",
        "if(id % 5 = 0, '', string(int(1e5 / (pmod(hash(id), 100000) + 1)))) AS page",
    )


def near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_active_users(estimates_df, events_df) -> None:
    users_by_period = defaultdict(set)
    event_counts = Counter()
    for day, user_id in collect_sorted_rows(events_df, "event_date", "user_id"):
        week_start = day - timedelta(days=day.weekday())
        for period in (
            ("day", day),
            ("week", week_start),
            ("month", day.replace(day=1)),
        ):
            users_by_period[period].add(user_id)
            event_counts[period] += 1
    rows = collect_sorted_rows(estimates_df)
    assert {row[:2]: row[2] for row in rows} == event_counts
    assert all(near(row[3], len(users_by_period[row[:2]])) for row in rows)


def assert_frequent_keys(estimates_df, events_df) -> None:
    rows = collect_sorted_rows(estimates_df)
    columns = {"user": "string(user_id)", "product": "product_id", "page": "page"}
    for kind, column in columns.items():
        exact_counts = Counter(
            value for (value,) in collect_sorted_rows(events_df, column) if value
        )
        total = exact_counts.total()
        reported = {
            value: (n, reported_total)
            for key_kind, value, n, reported_total in rows
            if key_kind == kind
        }
        assert {
            value for value, n in exact_counts.items() if n >= 0.002 * total
        } <= reported.keys()
        for value, (estimate, reported_total) in reported.items():
            assert exact_counts[value] >= 0.001 * total
            assert abs(estimate - exact_counts[value]) <= 0.001 * total
            assert reported_total == total


def test_approximate_cardinality_is_within_tolerance(spark, crowd, medium_data):
    for events_df in (crowd, read_events(spark, medium_data)):
        exact = monitoring.compute_event_cardinality(events_df).first()
        estimate = monitoring.compute_event_cardinality(
            events_df, approximate=True
        ).first()
        assert estimate.total_events == exact.total_events
        assert all(map(near, estimate, exact))


def test_active_users_from_stored_sketches(spark, warehouse, crowd, medium_data):
    for _ in range(2):
        summaries.refresh_user_sketches(warehouse, crowd)
    sketches_df = warehouse[DAILY_USER_SKETCHES].current()
    assert sketches_df.selectExpr("max(length(users))").first()[0] < 17 * 1024
    assert_active_users(estimates.active_users(sketches_df), crowd)
    assert_active_users(
        queries.active_users_approx(spark, medium_data), read_events(spark, medium_data)
    )


def test_frequent_key_counts_are_within_tolerance(spark, crowd, medium_data):
    assert_frequent_keys(estimates.frequent_keys(crowd), crowd)
    assert_frequent_keys(
        queries.frequent_keys_approx(spark, medium_data),
        read_events(spark, medium_data),
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark):
    changes_df = spark.range(0, 200_001, numPartitions=40).selectExpr(
        "timestamp_millis(if(id = 1, 86400000, 0)) AS appended_at",
        "if(id % 10 = 0, NULL, pmod(hash(id), 1000) * id - 500) AS __ts_ms",
        "0L AS __source_ts_ms",
        "cast(NULL AS bigint) AS event_timestamp",
    )
    high_volume_day, single_row_day = collect_sorted_rows(
        estimates.capture_lag_percentiles(changes_df, changes_df)
    )
    timestamped_df = changes_df.filter(
        "__ts_ms IS NOT NULL AND unix_millis(appended_at) = 0"
    )
    lags = [lag for (lag,) in collect_sorted_rows(timestamped_df, "__ts_ms")]
    feed, _, count, *percentiles, max_lag = high_volume_day
    assert (feed, count, max_lag) == ("users", len(lags), lags[-1])
    for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
        min_rank = bisect_left(lags, lag) + 1
        max_rank = bisect_right(lags, lag)
        tolerance = 0.005 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * count <= max_rank + tolerance
        )
    assert single_row_day[2] == 1 and len(set(single_row_day[3:])) == 1
