"""Erase the personal data of deleted users from the warehouse.

Deletes are soft deletes, so a user's name, email and events remain readable in every layer.
Erasure does not cover backups or raw text without a user ID, such as topics and dead letters.
"""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from changewake.layers.bronze import add_audit_columns
from changewake.operators.shaping import union_by_name
from changewake.operators.skew import salted_join
from changewake.plans.maintenance import partition_name_expr
from changewake.session import run_concurrently, materialize
from changewake.sources.table import Table
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import (
    ALL_TABLES,
    ERASURE_REPORTS,
    SILVER_USERS,
    SOURCE,
)

log = logging.getLogger(__name__)

# Maximum number of user IDs (8 bytes each) to broadcast.
MAX_BROADCAST_ACCOUNTS = 2_000_000


class ErasureError(RuntimeError):
    """Raised when a table still contains rows for an erased user."""


def erase_deleted_users(warehouse: Warehouse) -> DataFrame:
    """Purge users whose latest state is deleted from all tables with a user ID.

    Silver keeps one tombstone per user, without name or email, so a redelivered old change cannot
    restore the user. Only affected partitions are rewritten, so a rerun rewrites nothing.

    Replaced files are deleted immediately if this run wrote them. Rows in files from earlier runs
    are counted in ``rows_left_on_disk`` and remain until the `Table.replaced_folders` directories
    are removed. Returns the stored report, which has per-table counts and no personal data.
    """
    deleted_users = warehouse[SILVER_USERS].current().filter("is_deleted = 1")
    tombstones = materialize(
        deleted_users.withColumns({"full_name": lit(""), "email": lit("")})
    )
    tables = [
        warehouse[spec]
        for spec in ALL_TABLES
        if "user_id" in spec.columns and spec.namespace != SOURCE
        if warehouse[spec].latest_commit().number
    ]
    eraser = _UserEraser(tombstones)
    counts = run_concurrently(
        warehouse.spark, *(partial(eraser.apply, table) for table in tables)
    )
    empty_report = warehouse[ERASURE_REPORTS].read([]).drop("_computed_at", "_version")
    report = warehouse[ERASURE_REPORTS].append(
        add_audit_columns(union_by_name([empty_report, *counts]))
    )
    for row in report.filter("rows_left + rows_left_on_disk > 0").collect():
        if row.rows_left:
            raise ErasureError(
                f"{row.table_name} got {row.rows_left} more rows; erase again"
            )
        log.warning(
            "Replaced files of %s hold %d erased rows",
            row.table_name,
            row.rows_left_on_disk,
        )
    return report


class _UserEraser:
    """Erases the users in ``states``, a DataFrame of redacted tombstones, from each given table."""

    def __init__(self, states: DataFrame):
        self._states = states
        self._are_few = states.count() <= MAX_BROADCAST_ACCOUNTS

    def apply(self, table: Table) -> DataFrame:
        base = table.latest_commit()
        erasure_counts = self._surplus(table, table.read(as_of=base))
        if erasure_counts:
            retained = self._by_account(table.read(erasure_counts, base), "left_anti")
            if table.spec is SILVER_USERS:
                is_rewritten = expr(partition_name_expr(table.spec)).isin(
                    *erasure_counts
                )
                retained = retained.unionByName(self._states.filter(is_rewritten))
            table.replace(retained, erasure_counts, base, holds_keys_once=False)
        table.reclaim(grace=timedelta(0))
        rows_left_on_disk = sum(self._surplus(table, table.read_disk()).values())
        rows_left = rows_left_on_disk and sum(
            self._surplus(table, table.read()).values()
        )
        return table.spark.range(1).selectExpr(
            f"'{table.spec.name}' AS table_name",
            f"{sum(erasure_counts.values())}L AS rows_erased",
            f"{rows_left}L AS rows_left",
            f"{rows_left_on_disk}L AS rows_left_on_disk",
        )

    def _surplus(self, table: Table, df: DataFrame) -> dict[str, int]:
        """Count the rows to erase in each partition."""
        matched = self._by_account(df, "left_semi")
        if table.spec is SILVER_USERS:
            matched = matched.exceptAll(self._states.select(matched.columns))
        return dict(
            matched.groupBy(expr(partition_name_expr(table.spec))).count().collect()
        )

    def _by_account(self, df: DataFrame, how: str) -> DataFrame:
        user_ids = self._states.select("user_id")
        if self._are_few:
            return df.join(broadcast(user_ids), "user_id", how)
        return salted_join(df, user_ids, ["user_id"], ["user_id"], how)
