"""Tests for the jobs that recompute the gold user activity table by date."""

from __future__ import annotations

import shutil
from datetime import UTC, date, datetime, timedelta

import pytest

from changewake.layers.silver import silver_events
from changewake.plans import gold_refresh, loads, maintenance
from changewake.plans.gold_refresh import GoldRefresh, ValidationError
from changewake.sources.table import ConcurrentWriteError
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import (
    ACTIVITY_STAGING,
    GOLD_RUN_REPORTS,
    GOLD_USER_ACTIVITY,
    SILVER_EVENTS,
)
from tests.building import activity, make_event, make_input_df, user, parse_utc
from tests.comparing import collect_sorted_rows
from tests.stopping import INJECTED_FAILURE_MESSAGE, stopping_at

# Each row is (day of January, user_id, event_count).
STORED_ROWS = [(1, 9, 4), (2, 9, 5), (4, 9, 7)]
RECOMPUTED_ROWS = [(1, 1, 2), (1, 2, 1), (3, 1, 1)]


def january(day: int) -> date:
    return date(2024, 1, day)


def add_events(warehouse: Warehouse, *day_user_pairs: tuple[int, int]) -> None:
    rows = [
        make_event(user_id, "click", str(january(day)))
        for day, user_id in day_user_pairs
    ]
    loads.load_events(warehouse, make_input_df(warehouse.spark, "event_changes", rows))


def gold_rows(warehouse: Warehouse) -> list[tuple]:
    current_df = warehouse[GOLD_USER_ACTIVITY].current()
    return collect_sorted_rows(
        current_df, "day(activity_date)", "user_id", "event_count"
    )


def restart_gold_refresh(warehouse: Warehouse) -> GoldRefresh:
    return GoldRefresh.from_silver(Warehouse(warehouse.spark, warehouse.root))


@pytest.fixture(scope="module")
def loaded_root(spark, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    add_events(warehouse, (1, 1), (1, 1), (1, 2), (3, 1))
    loads.load_users(
        warehouse, make_input_df(spark, "user_changes", [user(1, 1), user(1, 2)])
    )
    activity_rows = [
        activity(str(january(day)), *rest, version=2) for day, *rest in STORED_ROWS
    ]
    activity_rows += [activity("2024-01-02", 9, 99), activity("2024-01-04", 9, 99)]
    warehouse[GOLD_USER_ACTIVITY].append(
        make_input_df(spark, "stored_activity", activity_rows)
    )
    return warehouse.root


@pytest.fixture
def refresh(loaded_root, warehouse) -> GoldRefresh:
    shutil.copytree(loaded_root, warehouse.root)
    return GoldRefresh.from_silver(warehouse)


def inject_activity_corruption(monkeypatch, corrupt) -> None:
    original = gold_refresh.daily_user_activity
    monkeypatch.setattr(
        gold_refresh, "daily_user_activity", lambda *args: corrupt(original(*args))
    )


def test_backfill_overwrites_date_range_and_clears_days_without_events(
    refresh, warehouse, caplog
):
    report_df = refresh.backfill(january(1), january(3))
    assert gold_rows(warehouse) == [*RECOMPUTED_ROWS, (4, 9, 7)]
    columns = (
        "day(target_date)",
        "event_count",
        "rows_deleted",
        "rows_inserted",
        "counts_match",
    )
    expected = [(1, 3, 1, 2, True), (2, 0, 2, 0, True), (3, 1, 0, 1, True)]
    assert collect_sorted_rows(report_df, *columns) == expected
    assert (
        collect_sorted_rows(warehouse[GOLD_RUN_REPORTS].current(), *columns) == expected
    )
    assert "No events on 2024-01-02" in caplog.text
    assert warehouse[GOLD_USER_ACTIVITY].read().count() == 4


def test_daily_runs_are_idempotent_and_match_backfill(refresh, warehouse):
    for day in (3, 1, 2, 1):
        refresh.daily_run(january(day))
    assert gold_rows(warehouse) == [*RECOMPUTED_ROWS, (4, 9, 7)]
    assert warehouse[GOLD_RUN_REPORTS].current().count() == 3


def test_daily_run_defaults_to_previous_utc_day(refresh):
    earliest = datetime.now(UTC).date() - timedelta(days=1)
    target_date = refresh.daily_run().first().target_date
    assert earliest <= target_date < datetime.now(UTC).date()


@pytest.mark.parametrize(
    ("spec", "commit"),
    [*((GOLD_USER_ACTIVITY, n) for n in (1, 2, 3, 4)), (GOLD_RUN_REPORTS, 1)],
)
def test_backfill_retry_recovers_from_failure_at_any_commit(
    refresh, warehouse, spec, commit
):
    with stopping_at(spec, commit), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        refresh.backfill(january(1), january(3))
    assert gold_rows(warehouse) in (STORED_ROWS, [*RECOMPUTED_ROWS, (4, 9, 7)])
    restart_gold_refresh(warehouse).backfill(january(1), january(3))
    assert gold_rows(warehouse) == [*RECOMPUTED_ROWS, (4, 9, 7)]


def test_compaction_failure_does_not_fail_run(refresh, warehouse, monkeypatch, caplog):
    monkeypatch.setattr(maintenance, "latest_by_key", None)
    assert refresh.daily_run(january(3)).first().validation_passed
    assert "Could not compact" in caplog.text
    assert gold_rows(warehouse) == sorted([*STORED_ROWS, (3, 1, 1)])


def test_empty_output_for_day_with_events_fails_and_is_reported(
    refresh, warehouse, monkeypatch
):
    inject_activity_corruption(monkeypatch, lambda df: df.filter("false"))
    with pytest.raises(ValidationError, match="2024-01-03"):
        refresh.daily_run(january(3))
    assert collect_sorted_rows(
        warehouse[GOLD_RUN_REPORTS].read(), "validation_passed"
    ) == [(False,)]


def test_concurrent_write_is_rejected(refresh, warehouse):
    with warehouse[GOLD_USER_ACTIVITY].exclusive("another"), pytest.raises(
        ConcurrentWriteError
    ):
        restart_gold_refresh(warehouse).daily_run(january(1))
    assert gold_rows(warehouse) == STORED_ROWS


def test_recovery_covers_lookback_window_and_target_date(refresh, warehouse):
    refresh.recover(january(3), lookback_days=1)
    assert gold_rows(warehouse) == [(1, 9, 4), (3, 1, 1), (4, 9, 7)]


def test_catch_up_resumes_after_failure_and_skips_processed_days(refresh, warehouse):
    add_events(warehouse, (5, 1))
    with stopping_at(GOLD_USER_ACTIVITY, commit=5), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        restart_gold_refresh(warehouse).catch_up(
            january(1), january(5), days_per_step=1
        )
    assert gold_rows(warehouse) == sorted([*STORED_ROWS, (3, 1, 1)])
    retry_report_df = restart_gold_refresh(warehouse).catch_up(january(1), january(5))
    assert collect_sorted_rows(retry_report_df, "target_date") == [(january(5),)]
    assert restart_gold_refresh(warehouse).catch_up(january(1), january(5)).isEmpty()
    assert gold_rows(warehouse) == sorted([*STORED_ROWS, (3, 1, 1), (5, 1, 1)])


def test_arrival_watermark_advances_only_after_successful_refresh(refresh, warehouse):
    assert collect_sorted_rows(refresh.refresh_late_days(), "day(target_date)") == [
        (1,),
        (3,),
    ]
    add_events(warehouse, (3, 1))
    with stopping_at(GOLD_RUN_REPORTS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        restart_gold_refresh(warehouse).refresh_late_days()
    assert collect_sorted_rows(
        restart_gold_refresh(warehouse).refresh_late_days(), "day(target_date)"
    ) == [(3,)]
    assert restart_gold_refresh(warehouse).refresh_late_days().isEmpty()
    assert (3, 1, 2) in gold_rows(warehouse)


def test_slow_load_marks_days_stale_but_compaction_does_not(spark, refresh, warehouse):
    changes_df = make_input_df(
        spark, "event_changes", [make_event(1, "click", "2024-01-09")]
    )
    in_flight_df = loads.load_bronze_events(warehouse, changes_df)
    add_events(warehouse, (3, 1))
    restart_gold_refresh(warehouse).refresh_late_days()
    maintenance.compact(warehouse[SILVER_EVENTS])
    warehouse[SILVER_EVENTS].append(silver_events(in_flight_df))
    assert collect_sorted_rows(
        restart_gold_refresh(warehouse).refresh_late_days(), "day(target_date)"
    ) == [(9,)]


@pytest.mark.parametrize(
    "spoil",
    [lambda df: df.union(df), lambda df: df.withColumn("event_count", df.user_id * 5)],
    ids=["repeated", "inflated"],
)
def test_batch_failing_validation_stays_in_staging(
    refresh, warehouse, monkeypatch, spoil
):
    with monkeypatch.context() as patch, pytest.raises(
        ValidationError, match="counts_match"
    ):
        inject_activity_corruption(patch, spoil)
        refresh.stage_and_publish(january(1), january(3))
    assert gold_rows(warehouse) == STORED_ROWS
    assert not warehouse[ACTIVITY_STAGING].read().isEmpty()
    refresh.stage_and_publish(january(1), january(3))
    assert gold_rows(warehouse) == [*RECOMPUTED_ROWS, (4, 9, 7)]


def test_catch_up_retries_days_written_without_run_report(refresh, warehouse):
    with stopping_at(GOLD_RUN_REPORTS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        refresh.catch_up(january(1), january(4))
    retry_report_df = restart_gold_refresh(warehouse).catch_up(january(1), january(4))
    assert collect_sorted_rows(retry_report_df, "day(target_date)") == [(3,)]
    assert restart_gold_refresh(warehouse).catch_up(january(1), january(4)).isEmpty()


def test_empty_day_is_logged_before_it_is_cleared(refresh, warehouse, caplog):
    with stopping_at(GOLD_USER_ACTIVITY), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        refresh.daily_run(january(2))
    assert "No events on 2024-01-02" in caplog.text
    assert gold_rows(warehouse) == STORED_ROWS


def test_explicit_cutoff_selects_days_by_broker_arrival_time(spark, refresh, warehouse):
    late_event = make_event(
        1, "click", "2024-01-09", appended_at=parse_utc("2024-03-05")
    )
    loads.load_events(warehouse, make_input_df(spark, "event_changes", [late_event]))
    report_df = restart_gold_refresh(warehouse).refresh_late_days(
        parse_utc("2024-03-05")
    )
    assert collect_sorted_rows(report_df, "day(target_date)") == [(9,)]
    assert restart_gold_refresh(warehouse).refresh_late_days().count() == 3
