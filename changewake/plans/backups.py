"""Consistent warehouse backups, restores and recovery."""

from __future__ import annotations

import json
import time
import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from changewake.plans.dead_letters import get_replay_stream_id
from changewake.plans.gold_refresh import GoldRefresh
from changewake.quality.audits import RECOVERY_LOOKBACK_DAYS
from changewake.schemas import EVENTS, FEEDS, USERS, to_ddl
from changewake.session import run_concurrently, sortable_splits
from changewake.sources.files import Folder
from changewake.sources.table import ADDED_COLUMNS, Batch, Commit, TableSpec
from changewake.sources.topics import Topic, last_offsets
from changewake.streaming.ingest import stream_events, stream_users
from changewake.streaming.runner import await_all
from changewake.warehouse import Warehouse, tables

_MANIFEST_FILE = "manifest.json"
_ATTEMPTS = 30
# Backups are rarely read, so favour compression ratio. Small row groups give a restore even splits.
_COPY_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 * 1024 * 1024)}
# For each feed: its silver table, and the upstream tables that each batch is written to first.
_FEED_TABLES = {
    USERS.name: (tables.SILVER_USERS, [tables.BRONZE_USERS]),
    EVENTS.name: (tables.SILVER_EVENTS, [tables.EVENT_SNAPSHOT, tables.BRONZE_EVENTS]),
}


class BackupError(RuntimeError):
    """Raised when a backup cannot be taken, is incomplete, or does not match the restored data."""


def back_up(warehouse: Warehouse, location: str) -> None:
    """Copy every table and each topic's consumed offsets to ``location``.

    Streams can keep running: the backup is a consistent snapshot taken between batches. A manifest
    with each table's checksum is written last, and the backup is only valid once it exists. Does
    nothing if ``location`` already holds a completed backup.
    """
    spark = warehouse.spark
    folder = Folder(warehouse.spark, location)
    if folder.exists(_MANIFEST_FILE):
        return
    commits = _get_consistent_commits(warehouse)
    attempt_dir = f"copy-{uuid.uuid4().hex}"

    def back_up_table(spec: TableSpec) -> tuple[str, dict]:
        commit = commits[spec.name]
        df = warehouse[spec].read(as_of=commit)
        df.write.options(**_COPY_OPTIONS).parquet(
            f"{folder.location}/{attempt_dir}/{spec.name}"
        )
        return spec.name, {
            "checksum": _checksum(df),
            ADDED_COLUMNS: warehouse[spec].added_columns(commit),
            "batches": {
                stream_id: progress["batch"]
                for stream_id, progress in commit.streams.items()
            },
        }

    def get_consumed_offsets(feed: str) -> list[tuple[int, int]]:
        log_entries = warehouse[tables.INGEST_LOG].read(
            [feed], commits[tables.INGEST_LOG.name]
        )
        logged_offsets = last_offsets(
            log_entries.selectExpr(
                "explode(last_offsets) AS (partition_id, log_offset)"
            )
        )
        return list({**warehouse.start_position(FEEDS[feed]), **logged_offsets}.items())

    committed_tables = [spec for spec in tables.ALL_TABLES if commits[spec.name].number]
    manifest = {
        "copy": attempt_dir,
        "tables": dict(
            run_concurrently(
                spark, *(partial(back_up_table, spec) for spec in committed_tables)
            )
        ),
        "positions": {feed: get_consumed_offsets(feed) for feed in FEEDS},
    }
    folder.publish_text(_MANIFEST_FILE, json.dumps(manifest))


def restore(warehouse: Warehouse, location: str) -> None:
    """Restore a backup's tables, views and topic offsets into an empty warehouse.

    Each table's checksum is verified before and after loading. Tables that are already restored
    are skipped, so an interrupted restore can be rerun.
    """
    spark = warehouse.spark
    folder = Folder(warehouse.spark, location)
    if not folder.exists(_MANIFEST_FILE):
        raise BackupError(f"{location} holds no finished backup")
    manifest = json.loads(folder.read_text(_MANIFEST_FILE))
    batch = Batch(f"restore-{manifest['copy']}", 0)

    def restore_table(spec: TableSpec) -> None:
        table = warehouse[spec]
        metadata = manifest["tables"][spec.name]
        commit = table.latest_commit()
        backup_path = f"{manifest['copy']}/{spec.name}"
        if commit.notes.get("restored_from") == manifest["copy"]:
            return
        if commit.loads and not commit.has_taken(batch):
            raise BackupError(f"{spec.name} is not empty")
        reader = spark.read.schema(to_ddl({**spec.columns, **metadata[ADDED_COLUMNS]}))
        backup_df = (
            reader.parquet(f"{folder.location}/{backup_path}")
            if folder.exists(backup_path)
            else None
        )
        if backup_df is None or _checksum(backup_df) != metadata["checksum"]:
            raise BackupError(f"The backup of {spec.name} is incomplete")
        table.note(**{ADDED_COLUMNS: metadata[ADDED_COLUMNS]})
        # The backup stores the table's files sequentially, so its rows are already clustered.
        with sortable_splits(spark):
            restored_df = table.append(backup_df, batch, gather=False)
        if _checksum(restored_df) != metadata["checksum"]:
            raise BackupError(f"{spec.name} differs from its backup")
        # Restore each stream's last batch number so that pre-backup batches are not loaded again.
        for stream_id, batch_number in metadata["batches"].items():
            table.replace(None, [], batch=Batch(stream_id, batch_number))
        table.note(restored_from=manifest["copy"])

    for feed, offsets in manifest["positions"].items():
        warehouse.set_start_position(FEEDS[feed], dict(offsets))
    backed_up_tables = [
        spec for spec in tables.ALL_TABLES if spec.name in manifest["tables"]
    ]
    run_concurrently(
        spark, *(partial(restore_table, spec) for spec in backed_up_tables)
    )
    warehouse.setup()


def recover_warehouse(
    warehouse: Warehouse,
    location: str,
    users: Topic,
    events: Topic,
    as_of: date,
    lookback_days: int = RECOVERY_LOOKBACK_DAYS,
) -> DataFrame:
    """Restore a backup, catch up on both topics, then recompute and report on the lookback window."""
    restore(warehouse, location)
    await_all(stream_users(users, warehouse), stream_events(events, warehouse))
    return GoldRefresh.from_silver(warehouse).recover(as_of, lookback_days)


def _get_consistent_commits(warehouse: Warehouse) -> dict[str, Commit]:
    """Return each table's latest commit, retrying until no ingest batch is partially committed."""
    for _ in range(_ATTEMPTS):
        commits = {
            spec.name: warehouse[spec].latest_commit() for spec in tables.ALL_TABLES
        }
        if all(_is_feed_consistent(warehouse, commits, feed) for feed in FEEDS):
            return commits
        time.sleep(1)
    raise BackupError(
        "An ingest stopped halfway through a batch; resume it, then back up"
    )


def _is_feed_consistent(
    warehouse: Warehouse, commits: dict[str, Commit], feed: str
) -> bool:
    silver_commit = commits[_FEED_TABLES[feed][0].name]
    dead_letter_commit = commits[tables.DEAD_LETTERS[feed].name]
    upstream_commits = [commits[spec.name] for spec in _FEED_TABLES[feed][1]]
    next_batches = [
        commit.next_batch(stream_id)
        for commit in upstream_commits
        for stream_id in commit.streams
    ]
    next_batches.append(
        commits[tables.REPAIRED_DEAD_LETTERS.name].next_batch(
            get_replay_stream_id(FEEDS[feed])
        )
    )
    if any(
        batch != silver_commit.next_batch(batch.stream_id) for batch in next_batches
    ):
        return False
    logged_batches = (
        warehouse[tables.INGEST_LOG]
        .read([feed], commits[tables.INGEST_LOG.name])
        .groupBy("stream_id")
        .agg(F.max("batch_number"), expr("max(if(broken_count > 0, batch_number, -1))"))
    )
    return all(
        silver_commit.next_batch(stream_id).number == last_batch + 1
        and dead_letter_commit.has_taken(Batch(stream_id, last_dead_letter_batch))
        for stream_id, last_batch, last_dead_letter_batch in logged_batches.collect()
    )


def _checksum(df: DataFrame) -> str:
    """Return an order-independent checksum made of the row count and the sum of the row hashes."""
    hash_inputs = ", ".join(
        f"map_entries({name})" if dtype.startswith("map") else name
        for name, dtype in df.dtypes
    )
    hash_sum_expr = f"sum(cast(xxhash64({hash_inputs}) AS decimal(20, 0)))"
    return df.selectExpr(f"concat_ws(':', count(*), {hash_sum_expr})").first()[0]
