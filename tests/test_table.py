"""Table writes are atomic, idempotent per batch, and safe under concurrency."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException

from changewake.session import run_concurrently
from changewake.sources.table import Batch, ConcurrentWriteError, Table, TableSpec
from tests.building import make_df
from tests.comparing import collect_sorted_rows

SPEC = TableSpec(
    "tests",
    "readings",
    {"part": "int", "id": "int", "_version": "bigint"},
    partition="part",
    sort=("id",),
    key=("part", "id"),
)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory; each call simulates a separate process opening the same table."""
    return lambda: Table(spark, SPEC, str(tmp_path / "readings"))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "part int, id int, _version bigint", values)


def test_missing_or_truncated_table_reads_as_empty(open_table, rows):
    table = open_table()
    assert table.read().dtypes == list(SPEC.columns.items())
    table.append(rows((1, 1, 1)))
    assert table.read().dtypes == list(SPEC.columns.items())
    table.replace(None)
    assert open_table().current().count() == 0


def test_rejects_location_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        Table(spark, SPEC, str(tmp_path / "readings[1]"))


def test_current_returns_highest_version_per_key(open_table, rows):
    open_table().append(rows((1, 1, 2), (1, 1, 1), (2, 1, 1)))
    open_table().append(rows((2, 1, 3)))
    assert open_table().read().count() == 4
    assert collect_sorted_rows(open_table().current()) == [(1, 1, 2), (2, 1, 3)]
    assert collect_sorted_rows(open_table().current([2, 9])) == [(2, 1, 3)]


def test_replace_clears_listed_partitions_without_new_rows_and_preserves_unlisted(
    open_table, rows
):
    table = open_table()
    table.append(rows((1, 1, 1), (2, 1, 1), (3, 1, 1)))
    snapshot_df = table.read()
    table.replace(rows((1, 9, 2)), [1, 2])
    assert collect_sorted_rows(table.read()) == [(1, 9, 2), (3, 1, 1)]
    assert snapshot_df.count() == 3
    assert sorted(folder[-6:] for folder in table.replaced_folders()) == [
        "part=1",
        "part=2",
    ]


def test_replace_rejects_rows_outside_target_partitions(open_table, rows):
    with pytest.raises(ValueError, match="outside the replaced range"):
        open_table().replace(rows((1, 1, 1), (5, 1, 1)), [1])
    assert open_table().partitions() == []


def test_failed_write_leaves_table_unchanged(open_table, rows):
    table = open_table()
    table.append(rows((1, 1, 1), (2, 1, 1)))
    failing_df = table.read().selectExpr(
        "part", "if(part = 2, raise_error('lost'), 5) id", "_version"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(open_table().read()) == [(1, 1, 1), (2, 1, 1)]


def test_writes_are_idempotent_per_stream_and_batch(open_table, rows):
    open_table().append(rows((1, 1, 1)), Batch("a", 0))
    replayed_df = open_table().append(rows((1, 2, 1)), Batch("a", 0))
    open_table().replace(None, batch=Batch("a", 0))
    open_table().append(rows((1, 3, 1)), Batch("b", 0))
    assert collect_sorted_rows(replayed_df) == [(1, 1, 1)]
    assert collect_sorted_rows(open_table().read(), "id") == [(1,), (3,)]


def test_concurrent_appends_all_commit(spark, open_table, rows):
    run_concurrently(
        spark, *(partial(open_table().append, rows((1, n, 1))) for n in range(6))
    )
    assert collect_sorted_rows(open_table().read(), "id") == [(n,) for n in range(6)]


def test_rewrite_preserves_concurrent_appends(open_table, rows):
    table = open_table()
    table.append(rows((1, 1, 1)))
    base_commit = table.latest_commit()
    open_table().append(rows((1, 2, 1)))
    table.replace(table.read(as_of=base_commit), base=base_commit)
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,)]


def test_merge_appends_rewrites_each_row_at_most_once(open_table, rows):
    table = open_table()
    load_history = []
    for n in range(6):
        table.append(rows((1, n, 1)))
        table.merge_appends(limit=2)
        load_history.append(table.latest_commit().loads["1"])
    assert [len(loads) for loads in load_history] == [1, 2, 1, 2, 3, 2]
    assert load_history[-1][0] == load_history[2][0]
    assert collect_sorted_rows(table.read(), "id") == [(n,) for n in range(6)]


def test_second_conflicting_rewrite_fails(open_table, rows):
    stale_writer = open_table()
    base_commit = stale_writer.latest_commit()
    open_table().replace(rows((1, 1, 1)), [1])
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(rows((1, 2, 1)), [1], base_commit)
    assert collect_sorted_rows(stale_writer.read(), "id") == [(1,)]


def test_exclusive_lock_rejects_other_writers_until_released(open_table, rows):
    lock_holder = open_table()
    with lock_holder.exclusive("backfill"):
        lock_holder.append(rows((1, 1, 1)))
        with pytest.raises(ConcurrentWriteError, match="backfill"):
            open_table().append(rows((1, 2, 1)))
        with pytest.raises(ConcurrentWriteError), open_table().exclusive("nightly"):
            pass
    open_table().append(rows((1, 3, 1)))
    assert collect_sorted_rows(lock_holder.read(), "id") == [(1,), (3,)]


def test_retry_takes_over_lock_from_previous_attempt(open_table, rows):
    stale_writer = open_table()
    retry_writer = open_table()
    with stale_writer.exclusive("nightly"):
        with retry_writer.exclusive("nightly"):
            retry_writer.append(rows((1, 1, 1)))
        with pytest.raises(ConcurrentWriteError):
            stale_writer.append(rows((1, 2, 1)))
    assert collect_sorted_rows(retry_writer.read(), "id") == [(1,)]


def test_expired_lock_does_not_block_writes(open_table, rows):
    with open_table().exclusive("dead", timeout=timedelta(seconds=-1)):
        open_table().append(rows((1, 1, 1)))
    assert open_table().read().count() == 1
