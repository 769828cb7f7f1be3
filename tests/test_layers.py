"""Bronze, silver and gold layer tests on a small e-commerce dataset with hand-computed results."""

from __future__ import annotations

import json
from datetime import date

import pytest

from changewake.layers import bronze, gold, silver
from changewake.quality.monitoring import user_state_summary
from changewake.schemas import PACKED_METADATA_SCHEMA
from tests.building import (
    make_event,
    make_events_df,
    make_input_df,
    user,
    parse_utc,
    make_user_versions_df,
)
from tests.comparing import collect_sorted_rows

# User n signs up and has one session on January 14 + n. Purchases include the order total.
USER_SESSIONS = {
    1: "10:30 login, 10:31 page_view, 10:32 search, 10:33 click, 10:35 add_to_cart,"
    " 10:40 purchase 87.99",
    2: "14:45 login, 14:46 page_view, 14:50 add_to_cart, 14:52 remove_from_cart,"
    " 15:00 purchase 32.99, 15:05 logout",
    3: "09:15 signup, 09:16 page_view, 09:20 search",
    4: "16:20 login, 16:21 page_view, 16:22 click",
    5: "11:00 login, 11:01 page_view, 11:10 add_to_cart, 11:12 add_to_cart, 11:20 purchase 119.96",
    6: "08:30 login, 08:31 page_view",
    7: "13:45 login, 13:46 search",
    8: "15:10 login, 15:30 purchase 249.99",
    9: "10:00 signup",
}


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for user_id, session in USER_SESSIONS.items():
        for time_of_day, event_type, *total in map(str.split, session.split(",")):
            timestamp = f"2024-01-{14 + user_id}T{time_of_day}"
            rows.append(make_event(user_id, event_type, timestamp, total=float(*total)))
    return make_events_df(spark, rows)


@pytest.fixture(scope="module")
def versions(spark):
    operations = [
        ("r", range(1, 11)),
        ("u", range(1, 6)),
        ("c", range(11, 14)),
        ("d", [10, 1]),
    ]
    operations += [("c", [14]), ("u", [14]), ("d", [14])]
    rows = [
        user(user_id, "2024-02-01", op, created_at=f"2024-01-{14 + user_id}")
        for op, user_ids in operations
        for user_id in user_ids
    ]
    return make_user_versions_df(spark, rows)


def test_changes_in_same_millisecond_apply_in_log_order(versions):
    assert versions.count() == 23
    assert collect_sorted_rows(user_state_summary(versions)) == [(14, 11, 3)]
    assert {row.user_id for row in silver.get_current_users(versions).collect()} == {
        *range(2, 10),
        *range(11, 14),
    }


def test_user_version_join_does_not_fan_out_activity(events, versions):
    activity_df = gold.daily_user_activity(events, versions)
    columns = [
        "user_id",
        "day(activity_date)",
        "date_format(last_event_timestamp, 'HH:mm')",
    ]
    columns += [name for name in activity_df.columns if name.endswith("_count")]
    assert collect_sorted_rows(activity_df, *columns, "user_is_active") == [
        (1, 15, "10:40", 6, 1, 1, 1, 1, 1, 1, 0),
        (2, 16, "15:05", 6, 1, 0, 1, 0, 1, 1, 1),
        (3, 17, "09:20", 3, 1, 0, 0, 1, 0, 0, 1),
        (4, 18, "16:22", 3, 1, 1, 0, 0, 0, 1, 1),
        (5, 19, "11:20", 5, 1, 0, 1, 0, 2, 1, 1),
        (6, 20, "08:31", 2, 1, 0, 0, 0, 0, 1, 1),
        (7, 21, "13:46", 2, 0, 0, 0, 1, 0, 1, 1),
        (8, 22, "15:30", 2, 0, 0, 1, 0, 0, 1, 1),
        (9, 23, "10:00", 1, 0, 0, 0, 0, 0, 0, 1),
    ]


def test_join_latest_user_matches_join_user_state(events, versions):
    counts_df = gold.activity_counts(events)
    expected_df = gold.join_user_state(counts_df, silver.get_latest_users(versions))
    assert collect_sorted_rows(
        gold.join_latest_user(counts_df, versions)
    ) == collect_sorted_rows(expected_df)


def test_activity_can_be_filtered_by_date_range(events, versions):
    activity_df = gold.daily_user_activity(
        events, versions, date(2024, 1, 16), date(2024, 1, 17)
    )
    assert collect_sorted_rows(activity_df, "user_id") == [(2,), (3,)]


def test_unknown_user_defaults_to_active(spark, versions):
    activity_df = gold.daily_user_activity(
        make_events_df(spark, [make_event(0, None, None)]), versions
    )
    columns = ("activity_date", "user_full_name", "user_email", "user_is_active")
    assert collect_sorted_rows(activity_df, *columns) == [(date(1970, 1, 1), "", "", 1)]


def test_daily_and_lifetime_metrics_reconcile(events, versions):
    daily_df = gold.daily_metrics(events, versions)
    lifetime_df = gold.user_lifetime(events, versions)
    revenue_expr = "round(sum(total_revenue), 2)"
    assert collect_sorted_rows(
        daily_df, revenue_expr, "sum(total_events)", "sum(new_users)"
    ) == [(490.93, 30, 14)]
    assert collect_sorted_rows(
        lifetime_df, revenue_expr, "sum(total_lifetime_events)"
    ) == [(490.93, 30)]
    active_days_df = daily_df.filter("total_events > 0")
    durations = collect_sorted_rows(
        active_days_df, "metric_date", "avg_session_duration_minutes"
    )
    assert [minutes for _, minutes in durations] == [10, 20, 5, 2, 20, 1, 1, 20, 0]


def test_session_ends_only_when_inactivity_gap_exceeds_30_minutes(spark):
    timestamps = [
        "2024-01-01T23:45",
        "2024-01-02T00:15",
        "2024-01-02T00:15",
        "2024-01-02T00:45:00.001",
    ]
    sessions_df = gold.session_durations(
        make_events_df(spark, [make_event(1, "click", ts) for ts in timestamps])
    )
    assert collect_sorted_rows(
        sessions_df, "session_start", "event_count", "duration_minutes"
    ) == [
        (parse_utc(timestamps[0]), 3, 30.0),
        (parse_utc(timestamps[3]), 1, 0.0),
    ]


def test_metadata_serializes_in_schema_order_and_round_trips(spark):
    page = 'a/"b"\\\t 😀'
    changes_df = make_input_df(
        spark, "event_changes", [make_event(1, "click", 5, page=page, price=100.0)]
    )
    bronze_df = bronze.bronze_events(changes_df, ingested_at=parse_utc("2024-03-02"))
    defaults = {
        name: "" if data_type == "string" else "0"
        for name, data_type in PACKED_METADATA_SCHEMA.items()
    }
    expected_json = json.dumps(
        defaults | {"page": page, "price": "100"},
        ensure_ascii=False,
        separators=(",", ":"),
    )
    assert collect_sorted_rows(bronze_df, "metadata", "_ingested_at") == [
        (expected_json, parse_utc("2024-03-02"))
    ]
    facts_df = silver.stored_event_facts(silver.silver_events(bronze_df))
    assert set(silver.event_facts(changes_df).columns) <= set(facts_df.columns)
    assert collect_sorted_rows(facts_df, "page", "price", "quantity", "query") == [
        (page, 100.0, None, "")
    ]


def test_silver_keeps_duplicate_events_and_ignores_deletes(spark):
    event = make_event(1, "click", "2024-01-01")
    rows = [
        event,
        event,
        event | {"__op": "d"},
        event | {"__deleted": "1"},
        {"_id": "bodyless"},
    ]
    bronze_df = bronze.bronze_events(make_input_df(spark, "event_changes", rows))
    assert collect_sorted_rows(bronze_df, "log_offset", "is_deleted") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(silver.silver_events(bronze_df), "event_id") == [
        ("position-0-0",),
        ("position-0-1",),
    ]
