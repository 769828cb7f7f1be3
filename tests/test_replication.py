"""Tests for bootstrapping and repairing replicas of the user table and event collection."""

from __future__ import annotations

import json

import pytest

from changewake.layers.silver import get_latest_users
from changewake.plain_sql import load_statement
from changewake.plans import loads, queries, replication
from changewake.sources.topics import FolderTopic
from changewake.streaming.runner import await_all
from changewake.warehouse.tables import (
    BRONZE_EVENTS,
    BRONZE_USERS,
    SILVER_EVENTS,
    SILVER_USERS,
)
from tests.building import (
    add_input_file,
    make_event,
    make_input_df,
    create_landing_folder,
    message,
    millis,
    user,
    parse_utc,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.stopping import INJECTED_FAILURE_MESSAGE, stopping_at

NOON = "2024-04-11T12:00"


def read_user_states(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        get_latest_users(warehouse[SILVER_USERS].read(), ["full_name", "is_deleted"])
    )


def make_source_users_df(spark, *user_ids: int):
    rows = [
        {"user_id": user_id, "full_name": "source", "email": ""} for user_id in user_ids
    ]
    return make_input_df(spark, "source_users", rows)


def test_resnapshot_replaces_states_unless_newer_and_deletes_no_users(spark, warehouse):
    replica_rows = [
        user(1, 5, "d"),
        user(2, NOON),
        user(3, millis(NOON) + 1),
        user(4, 5),
        user(5, 5),
    ]
    loads.load_users(
        warehouse, make_input_df(spark, "user_changes", replica_rows), origin="stream"
    )
    source_df = make_source_users_df(spark, 1, 2, 3, 5, 6)
    for _ in range(2):
        replication.resnapshot_users(
            warehouse, source_df, "user_id != 5", parse_utc(NOON)
        )
        assert warehouse[SILVER_USERS].read().count() == 9
    assert read_user_states(warehouse) == [
        (1, "source", 0),
        (2, "source", 0),
        (3, "User 3", 0),
        (4, "User 4", 0),
        (5, "User 5", 0),
        (6, "source", 0),
    ]


def test_concurrent_writes_during_lock_free_snapshot_are_not_lost(
    spark, warehouse, tmp_path
):
    topic_dir, snapshot_reads = tmp_path / "topic", []
    add_input_file(topic_dir, "user_messages", [message(user(9, "2024-04-01", "c"))])

    def read_with_concurrent_writes():
        if not snapshot_reads:
            writes = [
                user(2, NOON, full_name="renamed"),
                user(3, NOON, "d"),
                user(4, NOON, "c"),
            ]
            add_input_file(topic_dir, "user_messages", map(message, writes))
        snapshot_reads.append(NOON)
        return make_source_users_df(spark, 1, 2, 3)

    def bootstrap(now: str) -> None:
        topic = FolderTopic(str(topic_dir))
        await_all(
            replication.bootstrap_users(
                warehouse, read_with_concurrent_writes, topic, now=parse_utc(now)
            )
        )

    with stopping_at(SILVER_USERS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        bootstrap(NOON)
    bootstrap("2024-04-12")
    add_input_file(
        topic_dir, "user_messages", [message(user(5, "2024-04-12T08:00", "c"))]
    )
    bootstrap("2024-04-13")

    assert len(snapshot_reads) == 2
    assert warehouse[BRONZE_USERS].read().count() == 7
    assert read_user_states(warehouse) == [
        (1, "source", 0),
        (2, "renamed", 0),
        (3, "User 3", 1),
        (4, "User 4", 0),
        (5, "User 5", 0),
    ]


def test_snapshot_to_cdc_handover_ignores_pre_snapshot_changes(spark, tmp_path):
    snapshot_ms = millis("2024-04-11")
    change_log = [
        user(1, snapshot_ms - 1),
        user(2, snapshot_ms),
        user(8, snapshot_ms - 1),
        user(9, snapshot_ms + 1, "c"),
    ]
    snapshot_rows = [{"user_id": user_id, "full_name": "source"} for user_id in (1, 2)]
    data_dir = create_landing_folder(
        tmp_path, source_users=snapshot_rows, handover_messages=map(message, change_log)
    )
    replica_df = queries.live_source_snapshot(spark, data_dir)
    assert collect_sorted_rows(replica_df, "user_id", "from_snapshot") == [
        (1, True),
        (2, False),
        (9, False),
    ]


def test_later_snapshot_completes_interrupted_load_without_duplicates(spark, warehouse):
    events_by_doc_id = {
        "a": ("same", 1),
        "b": ("same", 1),
        "c": ("streamed", 2),
        "d": ("later", 3),
    }
    rows = [
        {
            "doc_id": doc_id,
            "doc_json": json.dumps({"event_id": event_id, "user_id": user_id}),
        }
        for doc_id, (event_id, user_id) in events_by_doc_id.items()
    ]
    documents_df = make_input_df(spark, "event_documents", rows)
    streamed_event = make_event(2, None, None, event_id="streamed")
    loads.load_events(
        warehouse, make_input_df(spark, "event_changes", [streamed_event])
    )
    with stopping_at(SILVER_EVENTS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        replication.load_event_snapshot(
            warehouse, documents_df, parse_utc("2024-01-05"), "user_id < 3"
        )
    for day in ("2024-01-06", "2024-01-07"):
        replication.load_event_snapshot(warehouse, documents_df, parse_utc(day))
    for spec in (BRONZE_EVENTS, SILVER_EVENTS):
        stored_rows = collect_sorted_rows(
            warehouse[spec].read(), "event_id", "day(cdc_timestamp)"
        )
        assert stored_rows == [("later", 6), ("same", 5), ("same", 5), ("streamed", 1)]


def test_event_resnapshot_repair_matches_sql(spark, small_data):
    string_columns = ("device", "page", "product_id", "order_id")
    expected_sql = f"""
        SELECT coalesce(event_id, _id) AS event_id, user_id,
            coalesce(event_type, 'unknown') AS event_type,
            happened_at AS event_timestamp, CAST(happened_at AS DATE) AS event_date,
            {", ".join(f"coalesce(metadata_{name}, '') AS {name}" for name in string_columns)},
            'SNAPSHOT' AS cdc_operation,
            TIMESTAMPTZ '2024-01-01' + to_days(CAST(event_date >= '2023-12-25' AS INTEGER))
                AS cdc_timestamp
        FROM (
            SELECT *, CAST(epoch_ms(coalesce(event_timestamp, 0)) AS TIMESTAMPTZ) AS happened_at
            FROM ({load_statement("capture", "event_snapshot_load")})
        )
        WHERE user_id IS NOT NULL AND event_date <= '2023-12-28'"""
    repaired_df = queries.event_resnapshot_repair(spark, small_data)
    assert_matches_sql(repaired_df.toArrow(), expected_sql, small_data)
