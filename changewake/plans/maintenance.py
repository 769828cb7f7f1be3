"""Table maintenance: compaction, retention and cleanup of unreferenced files."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from changewake.functions.times import date_literal
from changewake.operators.days import day_range, month_end
from changewake.operators.keyed import latest_by_key
from changewake.operators.shaping import full_outer_join_summaries, union_by_name
from changewake.quality.monitoring import list_data_files
from changewake.quality.reconciliation import profile_days
from changewake.session import run_concurrently
from changewake.sources.table import (
    UNPARTITIONED,
    Commit,
    RetentionPolicy,
    Table,
    TableSpec,
)
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import ALL_TABLES, GOLD_USER_ACTIVITY, SILVER_EVENTS

log = logging.getLogger(__name__)

MAX_LOADS_PER_PARTITION = 24
TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(table: Table, partitions: Collection | None = None) -> bool:
    """Compact partitions (all by default) into a few sorted files, dropping superseded versions.

    Partitions too large for one file are range-partitioned on the table's sort order, so queries
    filtering on the first sort column open few files. Already compacted partitions are skipped.
    Compaction is only an optimisation, so a failure is logged, returns ``False`` and leaves the
    table unchanged.
    """
    spec = table.spec
    with _warn_on_compaction_failure(table):
        base = table.latest_commit()
        to_compact = table.uncompacted(partitions, base)
        sizes = _get_partition_sizes(
            table,
            base.loads if to_compact and spec.keys_span_partitions else to_compact,
            base,
        )
        if to_compact := {
            name: size for name, num_files, size in sizes if spec.key or num_files > 1
        }:
            df = table.read(to_compact, base)
            retained = latest_by_key(df, spec.key, spec.version) if spec.key else df
            if table.archive:
                table.archive.append(
                    df.join(retained, [*spec.key, *spec.version], "left_anti")
                )
            table.replace(
                _repartition_for_compaction(retained, spec, to_compact),
                to_compact,
                base,
                gather=False,
            )
        return True
    return False


def compact_if_fragmented(
    table: Table, max_loads: int = MAX_LOADS_PER_PARTITION
) -> None:
    """Compact partitions that exceed ``max_loads``. Meant for tables read in every micro-batch."""
    loads = table.latest_commit().loads
    if fragmented := [
        partition for partition in loads if len(loads[partition]) > max_loads
    ]:
        compact(table, fragmented)


def merge_small_loads(*tables: Table, max_loads: int = MAX_LOADS_PER_PARTITION) -> None:
    """Merge small loads to limit the file count of append-only streaming tables."""
    for table in tables:
        with _warn_on_compaction_failure(table):
            table.merge_appends(max_loads)


def compact_gold_months(warehouse: Warehouse, months: Iterable[date]) -> bool:
    """Compact whole months of the activity table, each identified by any date within it."""
    month_starts = {month.replace(day=1) for month in months}
    days = [day for start in month_starts for day in day_range(start, month_end(start))]
    return compact(warehouse[GOLD_USER_ACTIVITY], days)


def compact_silver_events(
    warehouse: Warehouse, days: list[date] | None = None
) -> DataFrame:
    """Compact small files for the given days (all by default) and return per-day statistics."""
    table = warehouse[SILVER_EVENTS]
    before = table.read(days)
    compact(table, days)
    after = table.read(days)
    profile = profile_days(after).toDF(
        "event_date", "row_count", "user_count", "first_event", "last_event"
    )
    file_counts = [
        list_data_files(df, "event_date")
        .groupBy("event_date")
        .agg(count("*").alias(name))
        for name, df in (("files_before", before), ("files_after", after))
    ]
    return full_outer_join_summaries([profile, *file_counts], ["event_date"])


def apply_retention(
    df: DataFrame, retention: RetentionPolicy, as_of: date
) -> DataFrame:
    """Return the rows that have not expired by ``as_of``."""
    return df.filter(f"NOT {_is_expired_expr(retention.dated_by, retention, as_of)}")


def expire(table: Table, as_of: date) -> DataFrame:
    """Delete expired rows and return a one-row summary of expired and retained data.

    Fully expired partitions are dropped and partially expired ones are rewritten in a single
    commit. Partitions without expired rows are unchanged.
    """
    spec, retention = table.spec, table.spec.retention
    base = table.latest_commit()
    partition_counts = (
        table.read(
            _find_partitions_past_retention(table, list(base.loads), as_of), base
        )
        .groupBy(expr(f"{partition_name_expr(spec)} AS name"))
        .agg(
            expr(
                f"count_if({_is_expired_expr(retention.dated_by, retention, as_of)}) AS expired"
            ),
            expr("count(*) AS stored"),
        )
        .filter("expired > 0")
        .collect()
    )
    if partition_counts:
        partially_expired = [
            row.name for row in partition_counts if row.expired < row.stored
        ]
        retained = (
            apply_retention(table.read(partially_expired, base), retention, as_of)
            if partially_expired
            else None
        )
        table.replace(retained, [row.name for row in partition_counts], base)
    return table.read().selectExpr(
        f"'{spec.name}' AS table_name",
        f"{date_literal(as_of)} AS as_of",
        f"{sum(row.expired for row in partition_counts)}L AS rows_expired",
        "count(*) AS rows_kept",
        f"min({retention.dated_by}) AS oldest_kept",
    )


def expire_layers(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Enforce the retention period of every table that has one."""
    jobs = [
        partial(expire, warehouse[spec], as_of) for spec in ALL_TABLES if spec.retention
    ]
    return union_by_name(run_concurrently(warehouse.spark, *jobs))


def reclaim_storage(tables: Iterable[Table], grace: timedelta) -> DataFrame:
    """Delete files written by this run that have been unreferenced for at least ``grace``.

    Live files and in-progress writes are never touched, so this is safe to interrupt. Files from
    earlier runs are left for the operator to clean up using `Table.replaced_folders`. The grace
    period must exceed the longest query and the longest stream downtime. Returns one row per
    table, with statistics measured from the files on disk.
    """

    def reclaim_table(table: Table) -> DataFrame:
        size_expr = "coalesce(sum(size_bytes), 0)"
        (bytes_before,) = (
            list_data_files(table.read_disk()).selectExpr(size_expr).first()
        )
        table.reclaim(grace)
        return list_data_files(table.read_disk()).selectExpr(
            f"'{table.spec.name}' AS table_name",
            f"{table.read().count()}L AS rows_kept",
            "coalesce(sum(row_count), 0) AS rows_on_disk",
            f"{bytes_before}L AS bytes_before",
            f"{size_expr} AS bytes_after",
        )

    tables = list(tables)
    return union_by_name(
        run_concurrently(
            tables[0].spark, *(partial(reclaim_table, table) for table in tables)
        )
    )


def partition_name_expr(spec: TableSpec) -> str:
    """Return a SQL expression for a stored row's partition name."""
    return f"string({spec.partition})" if spec.partition else f"'{UNPARTITIONED}'"


def _get_partition_sizes(
    table: Table, partitions: Collection, base: Commit
) -> list[Row]:
    """Return the name, file count and size in bytes of each partition."""
    if not partitions:
        return []
    files = list_data_files(
        table.read(partitions, base), f"{partition_name_expr(table.spec)} AS name"
    )
    return files.groupBy("name").agg(count("*"), F.sum("size_bytes")).collect()


def _repartition_for_compaction(
    df: DataFrame, spec: TableSpec, sizes: Mapping[str, int]
) -> DataFrame:
    """Shuffle each small partition into one task and split large ones into file-sized ranges."""
    partition_columns = [spec.partition] if spec.partition else []
    large_partitions = [
        name for name, size in sizes.items() if size > TARGET_FILE_BYTES
    ]
    is_large = expr(partition_name_expr(spec)).isin(large_partitions)
    small_partitions_df = df.filter(~is_large).repartition(spec.partition or 1)
    if not large_partitions:
        return small_partitions_df
    num_files = sum(sizes[name] for name in large_partitions) // TARGET_FILE_BYTES + 1
    sort_columns = spec.sort or df.columns[:1]
    return small_partitions_df.union(
        df.filter(is_large).repartitionByRange(
            num_files, *partition_columns, *sort_columns
        )
    )


@contextmanager
def _warn_on_compaction_failure(table: Table) -> Iterator[None]:
    try:
        yield
    except Exception:
        log.warning(
            "Could not compact %s; it is unchanged", table.spec.name, exc_info=True
        )


def _is_expired_expr(day: str, retention: RetentionPolicy, as_of: date) -> str:
    return f"({day} + INTERVAL {retention.period} <= {date_literal(as_of)})"


def _find_partitions_past_retention(
    table: Table, partitions: list[str], as_of: date
) -> list[str]:
    """Return the daily or monthly (``YYYYMM``) partitions whose first day has expired."""
    if not partitions:
        return []
    month_start = "make_date(int(name) div 100, int(name) % 100, 1)"
    first_day = f"if(contains(name, '-'), date(name), {month_start})"
    values_sql = ", ".join(f"('{name}')" for name in partitions)
    partitions_df = table.spark.sql(
        f"SELECT name FROM VALUES {values_sql} AS stored(name)"
    )
    expired = partitions_df.filter(
        _is_expired_expr(first_day, table.spec.retention, as_of)
    )
    return [row.name for row in expired.collect()]
