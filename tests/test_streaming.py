"""Streaming results match batch results regardless of micro-batch boundaries or failure points."""

from __future__ import annotations

import os
import random
from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from changewake.capture.messages import decode_changes, split_dead_letters
from changewake.layers import bronze, gold, silver
from changewake.plans import summaries
from changewake.schemas import COMPUTATION_METADATA_SCHEMA, EVENTS, USERS
from changewake.sources.inputs import INPUT_SCHEMAS, read_files, stream_files
from changewake.sources.table import Batch, Table, TableSpec
from changewake.sources.topics import FolderTopic
from changewake.streaming import enrichment, ingest, queries, sessions, totals, traffic
from changewake.streaming.lag import LagMonitor
from changewake.streaming.runner import await_all
from changewake.warehouse import tables
from tests.building import (
    MINUTE_MS,
    activity,
    add_input_file,
    make_event,
    make_events_df,
    make_input_df,
    message,
    millis,
    user,
    make_user_versions_df,
)
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.odd_rows import generate_edge_case_inputs
from tests.stopping import INJECTED_FAILURE_MESSAGE, stopping_at

EDGE_CASE_INPUTS = generate_edge_case_inputs(random.Random(11))


def run_with_failure_and_replay(
    start_stream: Callable, stop_at: TableSpec, folder: Path, input_name: str
) -> None:
    """Stream the edge-case rows in three micro-batches, failing and replaying the second."""
    add_input_file(folder, input_name, EDGE_CASE_INPUTS[input_name][0::3])
    await_all(start_stream())
    add_input_file(folder, input_name, EDGE_CASE_INPUTS[input_name][1::3])
    add_input_file(folder, input_name, EDGE_CASE_INPUTS[input_name][2::3])
    with stopping_at(stop_at), pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        await_all(start_stream())
    await_all(start_stream())
    await_all(start_stream())


def assert_df_equal(actual_df, expected_df) -> None:
    columns = [
        name
        for name in expected_df.columns
        if name not in ("_ingested_at", *COMPUTATION_METADATA_SCHEMA)
    ]
    assert_same_rows(
        collect_sorted_rows(actual_df, *columns),
        collect_sorted_rows(expected_df, *columns),
    )


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "arriving"


@pytest.fixture
def topic(folder) -> FolderTopic:
    return FolderTopic(str(folder), files_per_batch=1)


@pytest.fixture
def arriving(spark, folder):
    return lambda: silver.event_facts(
        stream_files(spark, str(folder), INPUT_SCHEMAS["event_changes"], 1)
    )


@pytest.fixture
def arrived(spark, folder):
    return lambda: silver.event_facts(read_files(spark, str(folder), "event_changes"))


@pytest.fixture(scope="module")
def versions(spark):
    return make_user_versions_df(spark, EDGE_CASE_INPUTS["user_changes"])


@pytest.mark.parametrize(
    "stop_at",
    [
        tables.BRONZE_EVENTS,
        tables.SILVER_EVENTS,
        tables.DEAD_LETTERS["events"],
        tables.INGEST_LOG,
    ],
    ids=lambda spec: spec.name,
)
def test_event_ingest(spark, warehouse, folder, topic, stop_at):
    run_with_failure_and_replay(
        lambda: ingest.stream_events(topic, warehouse),
        stop_at,
        folder,
        "event_messages",
    )
    changes_df, dead_letters_df = split_dead_letters(
        decode_changes(topic.read(spark), EVENTS.fields), EVENTS
    )
    bronze_df = bronze.bronze_events(changes_df)
    assert_df_equal(warehouse[tables.BRONZE_EVENTS].read(), bronze_df)
    assert_df_equal(
        warehouse[tables.SILVER_EVENTS].read(), silver.silver_events(bronze_df)
    )
    assert_df_equal(warehouse[tables.DEAD_LETTERS["events"]].read(), dead_letters_df)
    log_counts = collect_sorted_rows(
        warehouse[tables.INGEST_LOG].read(), "count(*)", "sum(message_count)"
    )
    assert log_counts == [(3, len(EDGE_CASE_INPUTS["event_messages"]))]


@pytest.mark.parametrize("start", [ingest.stream_users, ingest.merge_users])
def test_user_ingest(spark, warehouse, folder, topic, start):
    run_with_failure_and_replay(
        lambda: start(topic, warehouse), tables.SILVER_USERS, folder, "user_messages"
    )
    changes_df, dead_letters_df = split_dead_letters(
        decode_changes(topic.read(spark), USERS.fields), USERS
    )
    expected_df = silver.get_latest_users(silver.user_versions(changes_df))
    assert collect_sorted_rows(
        silver.get_latest_users(warehouse[tables.SILVER_USERS].read())
    ) == collect_sorted_rows(expected_df)
    assert_df_equal(warehouse[tables.DEAD_LETTERS["users"]].read(), dead_letters_df)
    if start is ingest.stream_users:
        assert_df_equal(
            warehouse[tables.BRONZE_USERS].read(), bronze.bronze_users(changes_df)
        )


def test_exceeding_error_budget_is_logged_without_stopping_stream(
    warehouse, folder, topic, caplog
):
    for malformed_count in (100, 101):
        add_input_file(
            folder,
            "user_messages",
            [*[message("{")] * malformed_count, message(user(malformed_count, 1))],
        )
    add_input_file(folder, "user_messages", [message(None)])
    await_all(ingest.stream_users(topic, warehouse))
    log_entries = collect_sorted_rows(
        warehouse[tables.INGEST_LOG].read(), "broken_count", "over_budget"
    )
    assert log_entries == [(0, False), (100, False), (101, True)]
    assert caplog.text.count("broken messages") == 1
    assert collect_sorted_rows(warehouse[tables.SILVER_USERS].read(), "user_id") == [
        (100,),
        (101,),
    ]


def test_stream_with_trigger_interval_keeps_running(warehouse, folder, topic):
    add_input_file(folder, "user_messages", [message(user(1, 1))])
    query = ingest.stream_users(topic, warehouse, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        add_input_file(folder, "user_messages", [message(user(1, 2, "d"))])
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse[tables.SILVER_USERS].current(), "is_deleted"
    ) == [(1,)]


def test_daily_activity(warehouse, folder, arriving, arrived, versions):
    run_with_failure_and_replay(
        lambda: totals.stream_daily_activity(arriving(), lambda: versions, warehouse),
        tables.GOLD_USER_ACTIVITY,
        folder,
        "event_changes",
    )
    expected_df = gold.daily_user_activity(arrived(), versions)
    assert_df_equal(warehouse[tables.GOLD_USER_ACTIVITY].current(), expected_df)


@pytest.mark.parametrize(
    "stop_at",
    [tables.GOLD_USER_LIFETIME, tables.USER_ACTIVE_DAYS],
    ids=lambda spec: spec.name,
)
def test_user_lifetime(warehouse, folder, arriving, arrived, versions, stop_at):
    run_with_failure_and_replay(
        lambda: totals.stream_user_lifetime(arriving(), lambda: versions, warehouse),
        stop_at,
        folder,
        "event_changes",
    )
    expected_df = gold.user_lifetime(arrived(), versions)
    assert_df_equal(warehouse[tables.GOLD_USER_LIFETIME].current(), expected_df)


def test_event_enrichment(warehouse, folder, arriving, arrived, versions):
    run_with_failure_and_replay(
        lambda: enrichment.stream_event_enrichment(
            arriving(), lambda: versions, warehouse
        ),
        tables.ENRICHED_EVENTS,
        folder,
        "event_changes",
    )
    expected_df = gold.join_latest_user(arrived(), versions).select(
        *tables.ENRICHED_EVENTS.columns
    )
    assert_df_equal(warehouse[tables.ENRICHED_EVENTS].read(), expected_df)


@pytest.mark.parametrize(
    "stop_at",
    [tables.SESSIONS, tables.GOLD_SESSION_METRICS],
    ids=lambda spec: spec.name,
)
def test_session_metrics(warehouse, folder, arriving, arrived, stop_at):
    run_with_failure_and_replay(
        lambda: sessions.stream_session_metrics(arriving(), warehouse),
        stop_at,
        folder,
        "event_changes",
    )
    expected_df = gold.daily_session_metrics(gold.session_durations(arrived()))
    assert_df_equal(warehouse[tables.GOLD_SESSION_METRICS].read(), expected_df)


def test_late_events_merge_into_sessions_of_any_length(warehouse, folder, arriving):
    def ingest_and_collect_metrics(*half_hour_offsets: int) -> list[tuple]:
        timestamps = (
            millis("2024-01-01") + 30 * MINUTE_MS * offset
            for offset in half_hour_offsets
        )
        add_input_file(
            folder, "event_changes", [make_event(1, "click", ts) for ts in timestamps]
        )
        await_all(sessions.stream_session_metrics(arriving(), warehouse))
        metrics_df = warehouse[tables.GOLD_SESSION_METRICS].read()
        return collect_sorted_rows(
            metrics_df, "day(session_date)", "event_count", "max_duration_minutes / 30"
        )

    assert ingest_and_collect_metrics(*range(300), 301) == [(1, 300, 299), (7, 1, 0)]
    assert ingest_and_collect_metrics(300) == [(1, 302, 301)]
    assert ingest_and_collect_metrics(-1) == [(31, 303, 302)]


def test_topic_monitor(spark, warehouse, folder, topic, tmp_path):
    add_input_file(
        tmp_path / "users", "user_messages", EDGE_CASE_INPUTS["user_messages"]
    )
    users_topic = FolderTopic(str(tmp_path / "users"))
    run_with_failure_and_replay(
        lambda: traffic.stream_topic_monitor(users_topic, topic, warehouse),
        tables.TOPIC_TRAFFIC,
        folder,
        "event_messages",
    )
    expected_df = traffic.aggregate_hourly_traffic(
        users_topic.read(spark), topic.read(spark)
    )
    assert_df_equal(warehouse[tables.TOPIC_TRAFFIC].current(), expected_df)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_topic_monitor_recovers_from_failure_after_write(
    warehouse, folder, topic, monkeypatch
):
    add_input_file(folder, "event_messages", [message(None)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(traffic, "compact_if_fragmented", None)
        await_all(traffic.stream_topic_monitor(topic, topic, warehouse))
    add_input_file(folder, "event_messages", [message(None)])
    await_all(traffic.stream_topic_monitor(topic, topic, warehouse))
    assert collect_sorted_rows(
        warehouse[tables.TOPIC_TRAFFIC].current(), "tombstone_count"
    ) == [(2,), (2,)]


def test_alerts_fire_while_lag_exceeds_threshold(warehouse, folder, topic):
    for _ in range(3):
        add_input_file(
            folder,
            "user_messages",
            [message(None, partition_id=n % 2) for n in range(5)],
        )
    alerts = []
    monitor = LagMonitor(topic, USERS, warehouse, max_lag=5, on_alert=alerts.append)
    await_all(ingest.stream_users(topic, warehouse, monitor=monitor))
    assert [alert.lag_messages for alert in alerts] == [15, 10]
    assert [alert.worst_partition_lag for alert in alerts] == [9, 6]
    assert monitor.measure().lag_messages == 0

    add_input_file(folder, "user_messages", [message(None, partition_id=9)] * 6)
    assert monitor.measure().is_alert


def test_lag_starts_at_topic_size_and_ends_at_zero(spark, small_data):
    count_sql = "SELECT (SELECT count(*) FROM event_messages), (SELECT count(*) FROM user_messages)"
    event_message_count, user_message_count = (
        connect_duckdb(small_data).sql(count_sql).fetchall()[0]
    )
    lag_df = queries.consumer_lag_alerts(spark, small_data)
    assert collect_sorted_rows(lag_df, "feed", "reading_number", "lag_messages") == [
        ("events", 1, event_message_count),
        ("events", 2, 0),
        ("users", 1, user_message_count),
        ("users", 2, 0),
    ]


def test_restored_file_with_old_mtime_is_ingested_once(warehouse, folder, topic):
    for user_id in (1, 2):
        add_input_file(folder, "user_messages", [message(user(user_id, 1))])
        if user_id == 2:
            os.utime(folder / "part-001.parquet", (86_400, 86_400))
        await_all(ingest.merge_users(topic, warehouse))
    await_all(ingest.merge_users(topic, warehouse))
    assert collect_sorted_rows(warehouse[tables.SILVER_USERS].read(), "user_id") == [
        (1,),
        (2,),
    ]


def test_lag_monitor_counts_each_pending_message_once(warehouse, folder, topic):
    topic_spy = mock.Mock(wraps=topic)
    monitor = LagMonitor(topic_spy, USERS, warehouse)
    for expected_lag in (3, 6):
        add_input_file(folder, "user_messages", [message(None)] * 3)
        assert monitor.measure().lag_messages == expected_lag
    assert [call.kwargs["after"] for call in topic_spy.read.call_args_list] == [
        {},
        {0: 2},
    ]


def test_running_totals_reject_tables_written_by_other_jobs(spark, warehouse, versions):
    events_df = make_events_df(spark, [make_event(1, "click", "2024-01-01")])
    batch = Batch("stream", 0)
    existing_df = make_input_df(spark, "stored_activity", [activity("2024-01-01", 1)])
    warehouse[tables.GOLD_USER_ACTIVITY].append(existing_df)
    with pytest.raises(totals.TableOwnershipError):
        totals.add_to_activity(warehouse, lambda: versions, events_df, batch)

    totals.add_to_lifetime(warehouse, lambda: versions, events_df, batch)
    summaries.refresh_user_lifetime(warehouse, events_df, versions)
    with pytest.raises(totals.TableOwnershipError):
        totals.add_to_lifetime(
            warehouse, lambda: versions, events_df, Batch("stream", 1)
        )


def test_single_user_batch_reads_one_file_and_updates_only_that_user(
    spark, warehouse, versions
):
    all_users_df = make_events_df(
        spark, [make_event(user_id, "click", "2024-01-01") for user_id in range(200)]
    )
    single_user_df = make_events_df(spark, [make_event(5, "click", "2023-12-31T23:50")])
    batch = Batch("stream", 1)
    totals.add_to_lifetime(
        warehouse, lambda: versions, all_users_df, Batch("stream", 0)
    )
    sessions.add_to_sessions(warehouse, all_users_df, Batch("stream", 0))

    lifetime_table = warehouse[tables.GOLD_USER_LIFETIME]
    scanned_files = []

    def read_and_track_files(*partitions):
        scanned_files.extend(
            (df := Table.read(lifetime_table, *partitions)).inputFiles()
        )
        return df

    with mock.patch.object(lifetime_table, "read", read_and_track_files):
        totals.add_to_lifetime(warehouse, lambda: versions, single_user_df, batch)
    sessions.add_to_sessions(warehouse, single_user_df, batch)
    assert (len(scanned_files), len(lifetime_table.read().inputFiles())) == (1, 17)
    assert collect_sorted_rows(
        lifetime_table.read_batch(batch), "user_id", "days_active"
    ) == [(5, 2)]
    session_updates_df = warehouse[tables.SESSIONS].read_batch(batch)
    assert collect_sorted_rows(session_updates_df, "user_id", "event_count") == [
        (5, 0),
        (5, 2),
    ]
