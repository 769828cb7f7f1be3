"""Partitioned Parquet tables with atomic writes.

Overwriting Parquet in place deletes before it renames, so a failure in between loses rows, and a
replayed micro-batch appends duplicates. Instead, Spark writes every load into a new folder::

    <table>/data/load_id=<id>/<partition column>=<value>/part-*.parquet
    <table>/commits/<number>.json

and a small commit file then lists the folders that make up the table. Uncommitted folders
are never read, so a failed write needs no cleanup and a running query keeps its files.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from changewake.operators.keyed import latest_by_key
from changewake.schemas import Columns, to_ddl
from changewake.sources.files import Folder
from changewake.sources.inputs import create_empty_df

LOAD_COLUMN = "load_id"
ADDED_COLUMNS = "added_columns"
"""The commit metadata key that lists the columns added by schema evolution."""

UNPARTITIONED = ""
"""The name of the only partition of an unpartitioned table."""

Loads = dict[str, list[str]]
"""Maps each partition to the IDs of the loads that have files in it, in commit order."""

# Load IDs are prefixed with the load type. Only a rewrite guarantees unique keys.
_APPENDED = "append"
_MERGED = "merge"
_REWRITTEN = "rewrite"


class ConcurrentWriteError(RuntimeError):
    """Another run holds the table's lease or has committed a conflicting overwrite."""


class Batch(NamedTuple):
    """Identifies a micro-batch of a stream. A table commits each batch at most once."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class RetentionPolicy:
    """A row expires once the date ``dated_by`` plus the SQL interval ``period`` is reached."""

    dated_by: str
    period: str


@dataclass(frozen=True)
class TableSpec:
    """The schema and layout of a table.

    ``partition`` is the partition column, and ``partition_from`` is the expression that derives it
    when the input lacks it. Partition values are dates, numbers or simple strings. A table with a
    ``key`` stores multiple rows per key, and the one with the highest ``version`` is current.
    Compaction drops the others, or moves them to the ``archive`` table.
    """

    namespace: str
    name: str
    columns: Columns
    partition: str | None = None
    partition_from: str | None = None
    sort: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ("_version",)
    retention: RetentionPolicy | None = None
    write_options: Mapping[str, str] = field(default_factory=dict)
    archive: TableSpec | None = None

    @property
    def keys_span_partitions(self) -> bool:
        """Whether versions of one key can be stored in different partitions."""
        return (
            bool(self.key)
            and self.partition is not None
            and self.partition not in self.key
        )


@dataclass
class Commit:
    """A table snapshot: the loads in each partition, plus writer metadata.

    ``last_appends`` holds each partition's last append time, in epoch microseconds.
    """

    number: int = 0
    loads: Loads = field(default_factory=dict)
    last_appends: dict[str, int] = field(default_factory=dict)
    streams: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    lease: dict[str, Any] = field(default_factory=dict)
    made_at: float = 0.0

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return (
            batch is not None and batch.number < self.next_batch(batch.stream_id).number
        )

    def next_batch(self, stream_id: str) -> Batch:
        """Return the stream's first uncommitted batch."""
        last_committed = self.streams.get(stream_id)
        return Batch(stream_id, last_committed["batch"] + 1 if last_committed else 0)


class Table:
    """A table at a storage location. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, spec: TableSpec, location: str):
        self.spark = spark
        self.spec = spec
        self.after_commit: Callable[[Table], None] = lambda table: None
        self.archive: Table | None = None
        self._folder = Folder(spark, location)
        self._last_seen = 0
        self._lease_token: str | None = None
        self.data_location = f"{self._folder.location}/data"

    def latest_commit(self) -> Commit:
        """Return the current snapshot of the table."""
        number = self._last_seen
        if number == 0:
            latest_file = self._folder.last_name("commits/*.json")
            number = int(latest_file.removesuffix(".json")) if latest_file else 0
        while self._folder.exists(_get_commit_path(number + 1)):
            number += 1
        self._last_seen = number
        return self._read_commit(number) if number else Commit()

    def added_columns(self, as_of: Commit | None = None) -> Columns:
        """Return the columns added beyond the spec. Missing values read as `get_default_value`."""
        return (as_of or self.latest_commit()).notes.get(ADDED_COLUMNS, {})

    def partitions(self) -> list[str]:
        """List the partitions that contain rows."""
        return sorted(self.latest_commit().loads)

    def read(
        self, partitions: Collection | None = None, as_of: Commit | None = None
    ) -> DataFrame:
        """Read all stored rows, or only ``partitions``. Pruned partitions are never listed."""
        commit = as_of or self.latest_commit()
        return self._read_loads(
            _select_partition_loads(commit.loads, partitions), commit
        )

    def current(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, deduplicated to the latest version of each key."""
        commit = self.latest_commit()
        df = self.read(partitions, commit)
        spec = self.spec
        if spec.key and (
            spec.keys_span_partitions or self.uncompacted(partitions, commit)
        ):
            return latest_by_key(df, spec.key, spec.version)
        return df

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by a stream's latest batch."""
        commit = self.latest_commit()
        last_committed = commit.streams[batch.stream_id]
        if last_committed["batch"] != batch.number:
            raise ValueError(f"{batch} is not the latest batch in {self.spec.name}")
        return self._read_loads(last_committed["loads"], commit)

    def uncompacted(
        self, partitions: Collection | None = None, as_of: Commit | None = None
    ) -> list[str]:
        """List partitions that are not a single rewrite, so may have stale rows or small files."""
        selected_loads = _select_partition_loads(
            (as_of or self.latest_commit()).loads, partitions
        )
        return [
            name
            for name, load_ids in selected_loads.items()
            if len(load_ids) > 1 or not load_ids[0].startswith(_REWRITTEN)
        ]

    def folder_of(self, load_id: str, partition: str) -> str:
        """Return the path of a load's files for one partition."""
        folder = f"{self.data_location}/{LOAD_COLUMN}={load_id}"
        return (
            f"{folder}/{self.spec.partition}={partition}"
            if self.spec.partition
            else folder
        )

    def replaced_folders(self, grace: timedelta = timedelta(0)) -> list[str]:
        """List the data folders still on disk that were replaced at least ``grace`` ago.

        Folders that were never committed are excluded, as they may be writes in progress.
        """
        cutoff = time.time() - grace.total_seconds()
        replaced, active = set(), set()
        for commit in map(self._read_commit, range(1, self.latest_commit().number + 1)):
            previous = active
            active = set(self._folders(commit.loads))
            if commit.made_at <= cutoff:
                replaced |= previous - active
        return [
            folder for folder in self._folders(self._on_disk()) if folder in replaced
        ]

    def reclaim(self, grace: timedelta) -> None:
        """Delete only the `replaced_folders` that this instance wrote."""
        self._folder.discard(set(self.replaced_folders(grace)).__contains__)

    def read_disk(self) -> DataFrame:
        """Read all data files under the table's location, including unreferenced ones."""
        return self._read_loads(self._on_disk(), self.latest_commit())

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        gather: bool = True,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Append rows and return them as stored. In a keyed table this is an upsert.

        An already committed ``batch`` is not written again. Disable ``gather`` to skip the
        rebalance shuffle when the input already yields well-sized files, such as an aggregate or
        a table with the same partitioning. The ``notes`` metadata is saved in the same commit.
        """
        base = self.latest_commit()
        if base.has_taken(batch):
            return self.read_batch(batch)
        new_loads = self._write(df, _APPENDED, base, gather)

        def apply_append(commit: Commit) -> None:
            # Keep append times strictly increasing, even if another writer's clock runs ahead.
            now = max(
                time.time_ns() // 1000, max(commit.last_appends.values(), default=0) + 1
            )
            commit.last_appends |= dict.fromkeys(new_loads, now)
            _add_loads_to_commit(commit, new_loads, batch, notes)

        self._commit(apply_append, batch)
        return self._read_loads(new_loads, base)

    def replace(
        self,
        df: DataFrame | None,
        partitions: Collection | None = None,
        base: Commit | None = None,
        batch: Batch | None = None,
        gather: bool = True,
        notes: Mapping[str, Any] | None = None,
        holds_keys_once: bool = True,
    ) -> None:
        """Atomically overwrite the listed partitions, or the whole table, with ``df``.

        A listed partition without new rows ends up empty. ``base`` is the commit that ``df`` was
        computed from. Later appends are preserved, so compaction can run alongside a stream,
        but a conflicting overwrite raises an error. If ``df`` may hold several versions of a key,
        disable ``holds_keys_once`` so that readers continue to deduplicate.
        """
        base = base or self.latest_commit()
        if base.has_taken(batch):
            return
        load_type = _REWRITTEN if holds_keys_once else _MERGED
        new_loads = {} if df is None else self._write(df, load_type, base, gather)
        replaced = (
            {*base.loads, *new_loads}
            if partitions is None
            else set(map(str, partitions))
        )
        if out_of_range := sorted(new_loads.keys() - replaced):
            raise ValueError(
                f"Rows for {self.spec.name} lie outside the replaced range: {out_of_range}"
            )
        old_loads = {name: base.loads.get(name, []) for name in replaced}
        self._swap(base, old_loads, new_loads, batch, notes)

    def merge_appends(self, limit: int) -> None:
        """Merge the appended loads of each partition that has more than ``limit`` of them.

        Merged loads are skipped, so this rewrites a row only once, however long a stream runs.
        """
        base = self.latest_commit()
        appended = {
            name: [load_id for load_id in load_ids if load_id.startswith(_APPENDED)]
            for name, load_ids in base.loads.items()
        }
        if to_merge := {
            name: ids for name, ids in appended.items() if len(ids) > limit
        }:
            self._swap(
                base,
                to_merge,
                self._write(self._read_loads(to_merge, base), _MERGED, base),
            )

    def note(self, **notes: Any) -> None:
        """Save small values, such as a job's high-water mark, in the commit metadata."""
        self._commit(lambda commit: commit.notes.update(notes))

    @contextmanager
    def exclusive(
        self, run_id: str, timeout: timedelta = timedelta(hours=2)
    ) -> Iterator[None]:
        """Hold an exclusive write lease until the block exits or the timeout expires.

        A retry with the same ``run_id`` acquires the lease immediately and fences off the earlier
        attempt, so a killed run never blocks its own retry.
        """
        token = uuid.uuid4().hex
        lease = {
            "run_id": run_id,
            "token": token,
            "until": time.time() + timeout.total_seconds(),
        }
        self._commit(lambda commit: commit.lease.update(lease), claimant=run_id)
        self._lease_token = token
        try:
            yield
        finally:
            if self.latest_commit().lease == lease:
                self._commit(lambda commit: commit.lease.clear())
            self._lease_token = None

    def _write(
        self, df: DataFrame, load_type: str, base: Commit, gather: bool = True
    ) -> Loads:
        spec = self.spec
        partition_cols = [spec.partition] if spec.partition else []
        derived_exprs = (
            {spec.partition: spec.partition_from} if spec.partition_from else {}
        )
        added = {
            name: dtype
            for name, dtype in self.added_columns(base).items()
            if name in df.columns
        }
        typed_df = df.selectExpr(
            *(
                f"cast({derived_exprs.get(name, name)} AS {dtype}) AS {name}"
                for name, dtype in {**spec.columns, **added}.items()
            )
        )
        # Rebalancing coalesces each partition into few files and splits oversized partitions.
        output_df = typed_df.hint("rebalance", *partition_cols) if gather else typed_df
        if spec.sort:
            output_df = output_df.sortWithinPartitions(*partition_cols, *spec.sort)
        load_id = self._folder.new_folder(f"data/{LOAD_COLUMN}={load_type}-").partition(
            "="
        )[2]
        writer = output_df.write.options(**spec.write_options).partitionBy(
            partition_cols
        )
        writer.parquet(f"{self.data_location}/{LOAD_COLUMN}={load_id}")
        return self._written(load_id)

    def _written(self, load_id: str) -> Loads:
        if self.spec.partition is None:
            return {UNPARTITIONED: [load_id]}
        names = self._folder.names(
            f"data/{LOAD_COLUMN}={load_id}/{self.spec.partition}=*"
        )
        return {name.partition("=")[2]: [load_id] for name in names}

    def _on_disk(self) -> Loads:
        disk_snapshot = Commit()
        for name in self._folder.names(f"data/{LOAD_COLUMN}=*"):
            _add_loads_to_commit(disk_snapshot, self._written(name.partition("=")[2]))
        return disk_snapshot.loads

    def _swap(
        self,
        base: Commit,
        old_loads: Loads,
        new_loads: Loads,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        def apply_swap(commit: Commit) -> None:
            for name, old_ids in old_loads.items():
                base_ids, current_ids = base.loads.get(name, []), commit.loads.pop(
                    name, []
                )
                added_ids = current_ids[len(base_ids) :]
                if current_ids[: len(base_ids)] != base_ids or any(
                    x.startswith(_REWRITTEN) for x in added_ids
                ):
                    raise ConcurrentWriteError(
                        f"Another run rewrote {self.spec.name} {name}"
                    )
                if retained_ids := [
                    load_id for load_id in current_ids if load_id not in old_ids
                ]:
                    commit.loads[name] = retained_ids
            _add_loads_to_commit(commit, new_loads, batch, notes)

        self._commit(apply_swap, batch)

    def _commit(
        self,
        update_fn: Callable[[Commit], None],
        batch: Batch | None = None,
        claimant: str | None = None,
    ) -> None:
        """Apply ``update_fn`` to the latest commit, retrying if another writer commits first."""
        while True:
            commit = self.latest_commit()
            if commit.has_taken(batch):
                return
            self._respect_lease(commit.lease, claimant)
            update_fn(commit)
            commit.number, commit.made_at = commit.number + 1, time.time()
            if self._folder.publish_text(
                _get_commit_path(commit.number), json.dumps(asdict(commit))
            ):
                self.after_commit(self)
                return

    def _respect_lease(self, lease: dict[str, Any], claimant: str | None) -> None:
        if self._lease_token is not None and claimant is None:
            if lease.get("token") != self._lease_token:
                raise ConcurrentWriteError(
                    f"Another run has taken over {self.spec.name}"
                )
        elif lease and lease["run_id"] != claimant and lease["until"] > time.time():
            raise ConcurrentWriteError(
                f"Run {lease['run_id']} is writing {self.spec.name}"
            )

    def _folders(self, loads: Loads) -> list[str]:
        return [
            self.folder_of(load_id, name)
            for name, ids in loads.items()
            for load_id in ids
        ]

    def _read_commit(self, number: int) -> Commit:
        return Commit(**json.loads(self._folder.read_text(_get_commit_path(number))))

    def _read_loads(self, loads: Loads, commit: Commit) -> DataFrame:
        added = self.added_columns(commit)
        columns = {**self.spec.columns, **added}
        if not loads:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl({**columns, LOAD_COLUMN: "string"}))
        stored_df = reader.option("basePath", self.data_location).parquet(
            *self._folders(loads)
        )
        fill_exprs = (
            f"coalesce({name}, {get_default_value(dtype)}) AS {name}"
            for name, dtype in added.items()
        )
        return stored_df.selectExpr(*self.spec.columns, *fill_exprs)


def get_default_value(dtype: str) -> str:
    """Return the SQL expression for the default value of a string or numeric column."""
    return "''" if dtype == "string" else f"cast(0 AS {dtype})"


def _get_commit_path(number: int) -> str:
    return f"commits/{number:012d}.json"


def _select_partition_loads(loads: Loads, partitions: Collection | None) -> Loads:
    if partitions is None:
        return loads
    return {name: loads[name] for name in map(str, partitions) if name in loads}


def _add_loads_to_commit(
    commit: Commit,
    new_loads: Loads,
    batch: Batch | None = None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    commit.notes.update(notes or {})
    for partition, load_ids in new_loads.items():
        commit.loads.setdefault(partition, []).extend(load_ids)
    if batch is not None:
        commit.streams[batch.stream_id] = {"batch": batch.number, "loads": new_loads}
