"""Tests for compaction, retention and table size reporting."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from changewake.plans import loads, maintenance, queries
from changewake.quality.monitoring import table_sizes
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import (
    BRONZE_EVENTS,
    BRONZE_USERS,
    GOLD_USER_ACTIVITY,
    SILVER_EVENTS,
    SILVER_USERS,
)
from tests.building import activity, make_event, make_input_df, user
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.stopping import INJECTED_FAILURE_MESSAGE, stopping_at


def list_data_files(table, partitions=None) -> list[Path]:
    return sorted(
        Path(unquote(urlparse(uri).path)) for uri in table.read(partitions).inputFiles()
    )


def load_events(warehouse, *rows) -> None:
    loads.load_events(warehouse, make_input_df(warehouse.spark, "event_changes", rows))


def load_users(warehouse, *rows) -> None:
    loads.load_users(warehouse, make_input_df(warehouse.spark, "user_changes", rows))


def test_event_compaction_writes_sorted_file_and_keeps_duplicates(warehouse):
    for user_id in (3, 1, 3):
        load_events(warehouse, make_event(user_id, "click", "2024-01-01"))
    load_events(warehouse, make_event(1, "click", "2024-01-02"))
    table = warehouse[SILVER_EVENTS]
    rows_before = collect_sorted_rows(table.read())
    unaffected_files = list_data_files(table, ["2024-01-02"])

    report_df = maintenance.compact_silver_events(warehouse)
    columns = (
        "day(event_date)",
        "row_count",
        "user_count",
        "files_before",
        "files_after",
    )
    assert collect_sorted_rows(report_df, *columns) == [
        (1, 3, 2, 3, 1),
        (2, 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(table.read()) == rows_before
    assert list_data_files(table, ["2024-01-02"]) == unaffected_files
    (compacted_file,) = list_data_files(table, ["2024-01-01"])
    assert pq.ParquetFile(compacted_file).read()["user_id"].to_pylist() == [1, 3, 3]


def test_user_compaction_deduplicates_across_months_and_keeps_tombstones(warehouse):
    table = warehouse[SILVER_USERS]
    load_users(warehouse, user(1, 1), user(2, 1))
    assert maintenance.compact(table)
    load_users(warehouse, user(1, 2, "d", created_at=None))
    assert maintenance.compact(table)
    assert collect_sorted_rows(table.read(), "user_id", "is_deleted") == [
        (1, 1),
        (2, 0),
    ]

    compacted_files = list_data_files(table)
    assert maintenance.compact(table)
    assert list_data_files(table) == compacted_files
    load_users(warehouse, user(1, 1))
    assert collect_sorted_rows(table.current(), "user_id", "is_deleted") == [
        (1, 1),
        (2, 0),
    ]


def test_month_compaction_does_not_rewrite_other_months(spark, warehouse):
    table = warehouse[GOLD_USER_ACTIVITY]
    for version in (2, 1):
        rows = [
            activity(day, 1, version=version) for day in ("2024-01-31", "2024-02-01")
        ]
        table.append(make_input_df(spark, "stored_activity", rows))
    february_files = list_data_files(table, ["2024-02-01"])
    assert maintenance.compact_gold_months(warehouse, [date(2024, 1, 15)])
    assert collect_sorted_rows(table.read(), "month(activity_date)", "_version") == [
        (1, 2),
        (2, 1),
        (2, 2),
    ]
    assert len(list_data_files(table, ["2024-01-31"])) == 1
    assert list_data_files(table, ["2024-02-01"]) == february_files


def test_failed_compaction_logs_warning_without_data_loss(warehouse, caplog):
    load_users(warehouse, user(1, 1), user(1, 2))
    with stopping_at(SILVER_USERS):
        assert not maintenance.compact(warehouse[SILVER_USERS])
    assert "Could not compact silver_users" in caplog.text
    assert collect_sorted_rows(warehouse[SILVER_USERS].read(), "_version") == [
        (1,),
        (2,),
    ]


def test_table_is_compacted_when_max_loads_is_exceeded(warehouse):
    row_counts = []
    for version in range(3):
        load_users(warehouse, user(1, version))
        maintenance.compact_if_fragmented(warehouse[SILVER_USERS], max_loads=2)
        row_counts.append(warehouse[SILVER_USERS].read().count())
    assert row_counts == [1, 2, 1]


def test_retention_rewrites_only_partially_expired_partition(warehouse):
    days = ["2023-12-31", "2024-01-02T23:59", "2024-01-03", "2024-02-01"]
    load_users(warehouse, *(user(1, day) for day in days))
    table = warehouse[BRONZE_USERS]
    february_files = list_data_files(table, [202402])

    with stopping_at(BRONZE_USERS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        maintenance.expire(table, date(2024, 4, 1))
    columns = ("rows_expired", "rows_kept", "oldest_kept")
    assert collect_sorted_rows(
        maintenance.expire(table, date(2024, 4, 1)), *columns
    ) == [(2, 2, date(2024, 1, 3))]
    assert list_data_files(table, [202402]) == february_files

    remaining_files = list_data_files(table)
    assert maintenance.expire(table, date(2024, 4, 1)).first().rows_expired == 0
    assert list_data_files(table) == remaining_files


def test_two_year_retention_expires_leap_day_on_february_28(warehouse):
    load_events(warehouse, make_event(1, "click", "2024-02-29"))
    table = warehouse[SILVER_EVENTS]
    assert maintenance.expire(table, date(2026, 2, 27)).first().rows_kept == 1
    report_df = maintenance.expire(table, date(2026, 2, 28))
    assert collect_sorted_rows(
        report_df, "rows_expired", "rows_kept", "oldest_kept"
    ) == [(1, 0, None)]
    assert table.read().count() == 0


def test_table_sizes_count_only_current_files(warehouse):
    load_users(warehouse, user(1, 1), user(1, 2))
    maintenance.compact(warehouse[SILVER_USERS])
    size_bytes = sum(
        file.stat().st_size for file in list_data_files(warehouse[SILVER_USERS])
    )
    assert collect_sorted_rows(
        table_sizes([warehouse[BRONZE_EVENTS], warehouse[SILVER_USERS]])
    ) == [
        ("bronze_events", 0, 0, "0.00 B", 2),
        ("silver_users", 1, size_bytes, f"{size_bytes / 1024:.2f} KiB", 1),
    ]


def test_table_sizes_rank_all_five_tables(spark, small_data):
    ranked_tables = sorted(
        queries.table_sizes(spark, small_data).collect(), key=lambda t: t.size_rank
    )
    sizes = [table.size_bytes for table in ranked_tables]
    assert [table.size_rank for table in ranked_tables] == [1, 2, 3, 4, 5]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    (non_null_key_count,) = (
        connect_duckdb(small_data)
        .sql("SELECT count(user_id) FROM user_changes")
        .fetchall()[0]
    )
    assert {
        table.row_count
        for table in ranked_tables
        if table.table_name.endswith("_users")
    } == {non_null_key_count}


def test_compaction_range_partitions_large_day_by_user_id(warehouse, monkeypatch):
    for start in range(3):
        clicks = [
            make_event(user_id, "click", "2024-01-01")
            for user_id in range(start, 9000, 3)
        ]
        load_events(
            warehouse, *clicks, *[make_event(start, "click", "2024-01-02")] * 20
        )
    table = warehouse[SILVER_EVENTS]
    size_bytes = sum(
        file.stat().st_size for file in list_data_files(table, ["2024-01-01"])
    )
    monkeypatch.setattr(maintenance, "TARGET_FILE_BYTES", int(size_bytes / 2.5))
    assert maintenance.compact(table)
    files = list_data_files(table, ["2024-01-01"])
    user_ids_per_file = sorted(
        pq.ParquetFile(file).read()["user_id"].to_pylist() for file in files
    )
    assert len(user_ids_per_file) == 3 and all(
        prev[-1] < curr[0] for prev, curr in pairwise(user_ids_per_file)
    )
    assert (table.read().count(), len(list_data_files(table, ["2024-01-02"]))) == (
        9060,
        1,
    )


@pytest.mark.parametrize(
    "query", [queries.compact_gold_month, queries.compact_silver_users]
)
def test_compaction_queries_reduce_file_count(
    spark, small_data, warehouse, monkeypatch, query
):
    monkeypatch.setattr(Warehouse, "scratch", lambda spark: warehouse)
    files_after = query(spark, small_data).inputFiles()
    spec = GOLD_USER_ACTIVITY if query is queries.compact_gold_month else SILVER_USERS
    appended_files = Path(warehouse[spec].data_location).glob(
        "load_id=append-*/*/*.parquet"
    )
    assert len(files_after) < len(list(appended_files))


def test_cleanup_deletes_only_current_run_replaced_files_after_grace_period(
    spark, warehouse
):
    load_users(Warehouse(spark, warehouse.root), user(1, 1))
    load_users(warehouse, user(1, 2), user(1, 3))
    table = warehouse[SILVER_USERS]
    maintenance.compact(table)
    with stopping_at(SILVER_USERS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        load_users(warehouse, user(2, 9))
    assert len(table.replaced_folders()) == 2

    def run_cleanup(grace_hours: int) -> list[tuple]:
        report_df = maintenance.reclaim_storage([table], timedelta(hours=grace_hours))
        return collect_sorted_rows(
            report_df, "rows_kept", "rows_on_disk", "bytes_after < bytes_before"
        )

    assert [run_cleanup(1), run_cleanup(0), run_cleanup(0)] == [
        [(1, 5, False)],
        [(1, 3, True)],
        [(1, 3, False)],
    ]
    assert collect_sorted_rows(table.read_disk(), "user_id", "_version") == [
        (1, 1),
        (1, 3),
        (2, 9),
    ]
    assert len(table.replaced_folders()) == 1


def test_retention_and_compaction_reclaim_storage_in_every_layer(spark, small_data):
    report_df = queries.reclaim_storage(spark, small_data)
    invariants = (
        "rows_on_disk = rows_kept",
        "rows_kept < rows_loaded",
        "bytes_after < bytes_before",
    )
    assert collect_sorted_rows(report_df, *invariants) == [(True, True, True)] * 5
