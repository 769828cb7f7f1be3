"""Tests for the SQL catalog, summary tables and end-to-end pipeline."""

from __future__ import annotations

from datetime import date

import pytest

from changewake.analytics.traffic import search_terms
from changewake.layers.history import user_version_history
from changewake.layers.silver import stored_event_facts
from changewake.plans import end_to_end, loads, maintenance, summaries
from changewake.plans.gold_refresh import GoldRefresh
from changewake.sources.topics import FolderTopic
from changewake.warehouse import Warehouse, tables
from tests.building import (
    add_input_file,
    make_event,
    make_events_df,
    make_input_df,
    message,
    user,
    make_user_versions_df,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import INJECTED_FAILURE_MESSAGE, stopping_at


def load_users(warehouse: Warehouse, *rows: dict) -> None:
    loads.load_users(warehouse, make_input_df(warehouse.spark, "user_changes", rows))


def load_events(warehouse: Warehouse, *rows: dict) -> None:
    loads.load_events(warehouse, make_input_df(warehouse.spark, "event_changes", rows))


def test_setup_creates_empty_tables_with_declared_schema(spark, warehouse):
    warehouse.setup()
    for spec in tables.CORE_TABLES:
        table_df = spark.table(
            f"{warehouse.catalog_prefix}{spec.namespace}.{spec.name}"
        )
        assert dict(table_df.drop("load_id").dtypes) == spec.columns
        assert table_df.count() == 0


def test_views_reflect_later_writes_and_compactions(spark, warehouse):
    def read_catalog_user_ids(table_name: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.table(f"{warehouse.catalog_prefix}analytics.{table_name}"), "user_id"
        )

    warehouse.setup()
    load_users(warehouse, user(1, 1), user(2, 1))
    assert read_catalog_user_ids("v_silver_users_current") == [(1,), (2,)]
    load_users(warehouse, user(1, 2, "d"))
    assert read_catalog_user_ids("v_silver_users_current") == [(2,)]
    assert read_catalog_user_ids("v_silver_users_all") == [(1,), (2,)]
    warehouse.setup()
    assert read_catalog_user_ids("silver_users") == [(1,), (1,), (2,)]
    maintenance.compact(warehouse[tables.SILVER_USERS])
    assert read_catalog_user_ids("silver_users") == [(1,), (2,)]


def test_sql_reads_only_committed_data_from_other_writers(spark, warehouse):
    warehouse.setup()
    other_writer = Warehouse(spark, warehouse.root)
    load_users(other_writer, user(1, 1), user(2, 1))
    with stopping_at(tables.SILVER_USERS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        load_users(other_writer, user(3, 1))
    result_df = warehouse.sql(
        "SELECT user_id FROM v_silver_users_all WHERE user_id > :n", {"n": 1}
    )
    assert collect_sorted_rows(result_df) == [(2,)]
    assert spark.catalog.currentDatabase() == "default"


def test_setup_rejects_catalog_names_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.setup()
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.catalog_prefix).setup()


def test_summaries_keep_one_current_row_per_key(spark, warehouse):
    versions_df = make_user_versions_df(spark, [user(1, 1)])
    for user_ids in ([1, 2], [1, 1, 1]):
        events_df = make_events_df(
            spark, [make_event(user_id, "click", "2024-01-01") for user_id in user_ids]
        )
        summaries.refresh_daily_metrics(warehouse, events_df, versions_df)
        summaries.refresh_user_lifetime(warehouse, events_df, versions_df)
    lifetime_df = warehouse[tables.GOLD_USER_LIFETIME].current()
    assert collect_sorted_rows(
        warehouse[tables.GOLD_DAILY_METRICS].current(), "total_events"
    ) == [(3,)]
    assert collect_sorted_rows(lifetime_df, "user_id", "total_lifetime_events") == [
        (1, 3),
        (2, 1),
    ]


def test_pipeline_resumes_after_failure_and_is_idempotent(warehouse, tmp_path):
    users_dir = tmp_path / "users"
    events_dir = tmp_path / "events"
    gold_table = warehouse[tables.GOLD_USER_ACTIVITY]

    def run_pipeline() -> dict[str, int]:
        topics = FolderTopic(str(users_dir)), FolderTopic(str(events_dir))
        return end_to_end.topics_to_gold(warehouse, *topics)

    add_input_file(
        users_dir, "user_messages", [message(user(1, 1)), message(user(1, 2))]
    )
    add_input_file(
        events_dir,
        "event_messages",
        [message(make_event(1, "click", "2024-04-01")), message("{")],
    )
    with stopping_at(tables.GOLD_USER_ACTIVITY, 2), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        run_pipeline()
    run_pipeline()
    new_events = [
        make_event(1, "click", "2024-04-01"),
        make_event(2, "click", "2024-04-02", __op="d"),
    ]
    add_input_file(events_dir, "event_messages", map(message, new_events))
    row_counts = run_pipeline()
    gold_rows = collect_sorted_rows(gold_table.read())

    assert collect_sorted_rows(gold_table.read(), "user_full_name", "event_count") == [
        ("User 1", 2)
    ]
    assert row_counts == {
        "bronze_users": 2,
        "bronze_events": 3,
        "silver_users": 1,
        "silver_events": 2,
        "gold_user_activity": 1,
    }
    assert (run_pipeline(), collect_sorted_rows(gold_table.read())) == (
        row_counts,
        gold_rows,
    )


def test_user_change_propagates_to_gold_without_new_events(warehouse, tmp_path):
    users_dir = tmp_path / "users"
    events_dir = tmp_path / "events"
    add_input_file(
        events_dir,
        "event_messages",
        [message(make_event(n, "click", "2024-04-01")) for n in (1, 2, 3)],
    )
    for changes in (
        [user(1, 1), user(2, 1)],
        [user(1, 2, "d", email="new@shop.example"), user(3, 2)],
    ):
        add_input_file(users_dir, "user_messages", map(message, changes))
        end_to_end.topics_to_gold(
            warehouse, FolderTopic(str(users_dir)), FolderTopic(str(events_dir))
        )
    gold_table = warehouse[tables.GOLD_USER_ACTIVITY]
    assert collect_sorted_rows(
        gold_table.current(), "user_email", "user_is_active", "event_count"
    ) == [
        ("new@shop.example", 0, 1),
        ("user2@shop.example", 1, 1),
        ("user3@shop.example", 1, 1),
    ]
    assert gold_table.read().count() == 5


def test_catalog_reflects_commit_from_writer_that_never_ran_setup(spark, warehouse):
    warehouse.setup()
    load_users(Warehouse(spark, warehouse.root), user(1, 1))
    assert (
        spark.table(f"{warehouse.catalog_prefix}analytics.v_silver_users_all").count()
        == 1
    )


def test_summaries_retain_totals_after_source_events_expire(warehouse):
    load_events(
        warehouse,
        make_event(1, "purchase", "2020-01-01", total=2.5),
        make_event(1, "click", "2024-01-01"),
    )
    summaries.summarize(warehouse)
    maintenance.expire(warehouse[tables.SILVER_EVENTS], date(2024, 6, 1))
    load_events(
        warehouse,
        make_event(1, "click", "2020-01-01"),
        make_event(1, "click", "2024-01-01T00:10"),
    )
    for _ in range(2):
        summaries.summarize(warehouse)
    lifetime_df = warehouse[tables.GOLD_USER_LIFETIME].current()
    lifetime_columns = ("total_lifetime_events", "total_revenue", "days_active")
    assert collect_sorted_rows(lifetime_df, *lifetime_columns) == [(4, 2.5, 2)]
    metrics_df = warehouse[tables.GOLD_DAILY_METRICS].current()
    metric_columns = (
        "total_events",
        "total_active_users",
        "avg_session_duration_minutes",
    )
    assert collect_sorted_rows(metrics_df, *metric_columns) == [(2, 1, 0), (2, 1, 10)]
    assert collect_sorted_rows(
        warehouse[tables.DAILY_USER_SKETCHES].current(), "event_count"
    ) == [(2,), (2,)]


def test_stored_events_distinguish_null_from_zero(warehouse):
    search_events = [
        make_event(1, "search", 0, query="hat", results_count=hits)
        for hits in (None, 0, 4)
    ]
    load_events(warehouse, *search_events)
    report_df = search_terms(stored_event_facts(warehouse[tables.SILVER_EVENTS].read()))
    assert collect_sorted_rows(report_df) == [("hat", 3, 1, 1, 2.0)]


def test_compaction_preserves_user_history(warehouse):
    for version in (1, 2, 3):
        load_users(warehouse, user(1, version, email=f"{version}@shop.example"))
        assert maintenance.compact(warehouse[tables.SILVER_USERS])
    assert warehouse[tables.SILVER_USERS].read().count() == 1
    assert user_version_history(loads.read_all_user_versions(warehouse)).count() == 3


def test_timestamps_in_wrong_unit_are_preserved_or_quarantined(warehouse):
    micros = 1_705_312_800_000_000
    nanos = 1_705_312_800_000_000_000
    for _ in range(2):
        load_events(
            warehouse, *(make_event(1, "click", ts) for ts in (-micros, nanos, micros))
        )
    GoldRefresh.from_silver(warehouse).refresh_late_days()
    gold_df = warehouse[tables.GOLD_USER_ACTIVITY].current()
    assert collect_sorted_rows(gold_df, "unix_millis(last_event_timestamp)") == [
        (-micros,),
        (0,),
        (micros,),
    ]
    quarantined_df = warehouse[tables.UNREADABLE_TIMESTAMPS].read()
    assert collect_sorted_rows(quarantined_df, "field", "sent_value") == [
        ("event_timestamp", nanos)
    ]

    assert maintenance.compact(warehouse[tables.SILVER_EVENTS])
    expiry_report_df = maintenance.expire(
        warehouse[tables.SILVER_EVENTS], date(2024, 1, 1)
    )
    assert collect_sorted_rows(
        expiry_report_df, "rows_expired", "year(oldest_kept)"
    ) == [(4, 56009)]
    assert warehouse.sql("SELECT * FROM silver_events").count() == 2
