"""Tests for backup and restore, account erasure, and schema evolution of populated tables."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from changewake import session
from changewake.plans import backups, erasure, loads, maintenance
from changewake.plans.schema_changes import add_event_field
from changewake.sources.topics import FolderTopic
from changewake.streaming.ingest import stream_events
from changewake.streaming.runner import await_all
from changewake.warehouse import Warehouse, tables
from tests.building import (
    activity,
    add_input_file,
    make_event,
    make_input_df,
    message,
    user,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import INJECTED_FAILURE_MESSAGE, stopping_at


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "events"))


@pytest.fixture
def send(tmp_path):
    """Return a helper that publishes a click per value of a new field, plus a malformed message."""

    def publish_clicks(day: str, *variants: object) -> None:
        clicks = [
            message(make_event(1, "click", day, variant=variant))
            for variant in variants
        ]
        add_input_file(tmp_path / "events", "event_messages", [*clicks, message("{")])

    return publish_clicks


def test_new_field_is_backfilled_on_retry_and_ingested_afterwards(
    warehouse, topic, send
):
    silver_table = warehouse[tables.SILVER_EVENTS]
    send("2024-04-01", "{b}", 1.5, True, None, [1], {"a": 1})
    send("2024-04-02", None)
    warehouse.setup()
    await_all(stream_events(topic, warehouse))
    unaffected_files = silver_table.read(["2024-04-02"]).inputFiles()

    with stopping_at(tables.SILVER_EVENTS, 2), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        add_event_field(warehouse, topic, "metadata_variant")
    assert collect_sorted_rows(silver_table.read(), "variant") == [("",)] * 7
    add_event_field(warehouse, topic, "metadata_variant")
    send("2024-04-03", "later")
    await_all(stream_events(topic, warehouse))

    expected = [("",)] * 4 + [("1.5",), ("later",), ("true",), ("{b}",)]
    assert collect_sorted_rows(silver_table.read(), "variant") == expected
    assert (
        collect_sorted_rows(warehouse[tables.BRONZE_EVENTS].read(), "metadata_variant")
        == expected
    )
    assert warehouse.sql("SELECT * FROM silver_events WHERE variant != ''").count() == 4
    assert silver_table.read(["2024-04-02"]).inputFiles() == unaffected_files
    commit = silver_table.latest_commit()
    add_event_field(warehouse, topic, "metadata_variant")
    assert silver_table.latest_commit() == commit


@pytest.mark.parametrize(
    ("name", "kind"),
    [("metadata_page", "string"), ("a-b", "string"), ("fine", "binary")],
)
def test_invalid_field_is_rejected(warehouse, topic, name, kind):
    with pytest.raises(ValueError):
        add_event_field(warehouse, topic, name, kind)


def test_restored_warehouse_resumes_ingestion_from_backup(
    spark, warehouse, topic, send, tmp_path
):
    backup_dir = str(tmp_path / "backup")
    users_topic = FolderTopic(str(tmp_path / "users"))
    add_input_file(tmp_path / "users", "user_messages", [message(user(1, 1))])
    send("2024-04-01", 1, 2)
    add_event_field(warehouse, topic, "metadata_variant", "int")
    await_all(stream_events(topic, warehouse))
    backups.back_up(warehouse, backup_dir)
    send("2024-04-01", "three")

    def recover() -> Warehouse:
        restored = Warehouse(
            spark, str(tmp_path / "restored"), warehouse.catalog_prefix
        )
        backups.recover_warehouse(
            restored, backup_dir, users_topic, topic, date(2024, 4, 2), 1
        )
        return restored

    with stopping_at(tables.SILVER_EVENTS, 3), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        recover()
    recover()
    restored = recover()
    assert collect_sorted_rows(restored[tables.SILVER_EVENTS].read(), "variant") == [
        (0,),
        (1,),
        (2,),
    ]
    assert restored[tables.DEAD_LETTERS["events"]].read().count() == 2
    gold_df = restored.sql(
        "SELECT user_full_name, event_count FROM v_gold_user_activity"
    )
    assert collect_sorted_rows(gold_df) == [("User 1", 3)]
    backups.back_up(restored, str(tmp_path / "next-backup"))


@pytest.fixture
def writes(monkeypatch, capsys) -> list[tuple[str, int]]:
    """Record the query plan and task count of each silver events write, using tiny input splits."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        if "/silver_events/data/" in path:
            writer._df.explain()
            recorded_writes.append(
                (capsys.readouterr().out, writer._df.rdd.getNumPartitions())
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    monkeypatch.setattr(session, "SORTABLE_SPLIT_BYTES", 2048, raising=False)
    return recorded_writes


def test_events_are_loaded_and_restored_in_small_tasks_without_shuffle(
    spark, warehouse, tmp_path, settings, writes
):
    settings({"spark.sql.files.minPartitionNum": "1"})
    clicks = [
        make_event(n * 7 % 30, "click", f"2024-01-0{n % 3 + 1}") for n in range(30)
    ]
    backup_dir = tmp_path / "backup"
    restored = Warehouse(spark, str(tmp_path / "restored"), warehouse.catalog_prefix)
    loads.load_events(warehouse, make_input_df(spark, "event_changes", clicks))
    backups.back_up(warehouse, str(backup_dir))
    backups.restore(restored, str(backup_dir))

    assert [("Exchange" in plan, task_count > 1) for plan, task_count in writes] == [
        (False, True)
    ] * 2
    footers = [pq.read_metadata(file) for file in backup_dir.rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    for spec in (tables.BRONZE_EVENTS, tables.SILVER_EVENTS):
        assert collect_sorted_rows(restored[spec].read()) == collect_sorted_rows(
            warehouse[spec].read()
        )
    files = tmp_path.glob("restored/*/silver_events/data/*/*/*.parquet")
    user_ids_per_file = sorted(
        pq.ParquetFile(file).read()["user_id"].to_pylist() for file in files
    )
    assert user_ids_per_file == [list(range(day, 30, 3)) for day in range(3)]


@pytest.mark.parametrize(
    ("own", "inside"), [(None, 24 << 20), ("1GB", 24 << 20), ("64k", 65536)]
)
def test_overlapping_loads_restore_session_split_size(spark, settings, own, inside):
    config_key = "spark.sql.files.maxPartitionBytes"
    settings({config_key: own} if own else {})
    first_context = session.sortable_splits(spark)
    second_context = session.sortable_splits(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == str(inside)
    assert spark.conf.get(config_key, None) == own


def test_invalid_backups_and_restores_are_rejected(
    spark, warehouse, topic, send, tmp_path, monkeypatch
):
    backup_dir = tmp_path / "backup"
    empty_warehouse = Warehouse(spark, str(tmp_path / "restored"))
    monkeypatch.setattr(backups, "_ATTEMPTS", 1)
    send("2024-04-01", 1)
    with stopping_at(tables.DEAD_LETTERS["events"]), pytest.raises(
        StreamingQueryException
    ):
        await_all(stream_events(topic, warehouse))
    with pytest.raises(backups.BackupError, match="halfway"):
        backups.back_up(warehouse, str(backup_dir))
    with pytest.raises(backups.BackupError, match="no finished backup"):
        backups.restore(empty_warehouse, str(backup_dir))

    await_all(stream_events(topic, warehouse))
    backups.back_up(warehouse, str(backup_dir))
    with pytest.raises(backups.BackupError, match="not empty"):
        backups.restore(warehouse, str(backup_dir))
    for file in backup_dir.glob("*/silver_events/*.parquet"):
        file.unlink()
    with pytest.raises(backups.BackupError, match="silver_events is incomplete"):
        backups.restore(empty_warehouse, str(backup_dir))


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_erasure_leaves_redacted_tombstone_and_preserves_other_users(
    spark, warehouse, monkeypatch, most_broadcast
):
    monkeypatch.setattr(erasure, "MAX_BROADCAST_ACCOUNTS", most_broadcast)
    versions = [
        user(1, 1, created_at=None),
        user(1, 2, "d"),
        user(2, 1, "d"),
        user(2, 2),
    ]
    clicks = [
        make_event(1, "click", "2024-01-01"),
        make_event(2, "click", "2024-01-02"),
    ]
    activity_rows = [
        activity("2024-01-01", n, version=version) for n in (1, 2) for version in (1, 2)
    ]
    loads.load_users(warehouse, make_input_df(spark, "user_changes", versions))
    maintenance.compact(warehouse[tables.SILVER_USERS])
    loads.load_events(warehouse, make_input_df(spark, "event_changes", clicks))
    warehouse[tables.GOLD_USER_ACTIVITY].append(
        make_input_df(spark, "stored_activity", activity_rows)
    )
    unaffected_files = warehouse[tables.SILVER_EVENTS].read(["2024-01-02"]).inputFiles()

    with stopping_at(tables.BRONZE_EVENTS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        erasure.erase_deleted_users(warehouse)
    report_df = erasure.erase_deleted_users(warehouse)
    assert collect_sorted_rows(
        report_df, "sum(rows_erased)", "sum(rows_left_on_disk)"
    ) == [(1, 0)]
    assert collect_sorted_rows(
        warehouse[tables.SILVER_USERS].read_disk(), "email", "is_deleted"
    ) == [
        ("", 1),
        ("user2@shop.example", 0),
    ]
    for spec in (tables.BRONZE_USERS, tables.SUPERSEDED_USERS, tables.BRONZE_EVENTS):
        assert set(collect_sorted_rows(warehouse[spec].read_disk(), "user_id")) == {
            (2,)
        }
    assert warehouse[tables.SILVER_EVENTS].read_disk().inputFiles() == unaffected_files
    gold_df = warehouse[tables.GOLD_USER_ACTIVITY].current()
    assert collect_sorted_rows(gold_df, "user_id", "_version") == [(2, 2)]


def test_erasure_reports_rows_remaining_in_files_from_previous_runs(
    spark, warehouse, caplog
):
    loads.load_users(warehouse, make_input_df(spark, "user_changes", [user(1, 1, "d")]))
    report_df = erasure.erase_deleted_users(Warehouse(spark, warehouse.root))
    assert collect_sorted_rows(report_df, "rows_left", "rows_left_on_disk") == [
        (0, 1),
        (0, 1),
    ]
    assert "Replaced files of bronze_users hold 1 erased rows" in caplog.text
