"""Incrementally update gold tables from an event stream.

A late event can affect any day or user, so running totals could never be evicted from a state
store. They are stored in the gold tables instead: each batch reads the affected rows and upserts
the new totals.

The jobs take an event stream with the `event_facts` schema. They call ``read_versions`` for
every batch to pick up changes to the user table.

Aggregates computed by another job may already include the stream's events. A stream therefore only
updates a table that is empty or that it alone populated, and otherwise fails before writing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.functions.numbers import sum_money
from changewake.layers import gold
from changewake.layers.silver import get_latest_users
from changewake.operators.days import collect_distinct_days
from changewake.operators.keyed import get_latest_attributes
from changewake.operators.shaping import union_by_name
from changewake.plans.maintenance import compact_if_fragmented
from changewake.schemas import COUNTED_EVENT_TYPES
from changewake.session import cached
from changewake.sources.table import Batch, Table
from changewake.streaming import runner
from changewake.streaming.user_lookup import VersionReader, build_user_filter
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import (
    GOLD_USER_ACTIVITY,
    GOLD_USER_LIFETIME,
    KEPT_BY,
    USER_ACTIVE_DAYS,
    USER_BUCKET,
)

_ACTIVITY_MERGE_EXPRS = {
    "event_count": "sum(event_count)",
    "last_event_timestamp": "max(last_event_timestamp)",
} | {f"{name}_count": f"sum({name}_count)" for name in COUNTED_EVENT_TYPES}

_LIFETIME_MERGE_EXPRS = {
    "first_seen_date": "min(first_seen_date)",
    "last_seen_date": "max(last_seen_date)",
    "total_lifetime_events": "sum(total_lifetime_events)",
    "total_purchases": "sum(total_purchases)",
    "total_revenue": sum_money("total_revenue"),
    "days_active": "sum(days_active)",
}


class TableOwnershipError(RuntimeError):
    """The table contains another job's aggregates, so updating them could double-count events."""


def stream_daily_activity(
    events: DataFrame,
    read_versions: VersionReader,
    warehouse: Warehouse,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the daily activity table, replacing the nightly run."""
    return runner.start(
        events.select("event_date", "user_id", "event_type", "event_timestamp"),
        partial(add_to_activity, warehouse, read_versions),
        checkpoint or warehouse.checkpoint_of("daily_activity"),
        interval,
    )


def stream_user_lifetime(
    events: DataFrame,
    read_versions: VersionReader,
    warehouse: Warehouse,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates user lifetime totals.

    Old events are never reread, so the totals are unaffected by event retention.
    """
    return runner.start(
        events.select("event_date", "user_id", "event_type", "total"),
        partial(add_to_lifetime, warehouse, read_versions),
        checkpoint or warehouse.checkpoint_of("user_lifetime"),
        interval,
    )


def add_to_activity(
    warehouse: Warehouse, read_versions: VersionReader, events: DataFrame, batch: Batch
) -> None:
    """Upsert activity totals for the days and users in a micro-batch."""
    table = warehouse[GOLD_USER_ACTIVITY]
    ownership_notes = _claim_table_ownership(table, batch)
    with cached(gold.activity_counts(events)) as increments:
        filter_users = build_user_filter(increments)
        stored = filter_users(
            table.read(collect_distinct_days(increments, "activity_date"))
        )
        totals = _merge_increments(table, stored, increments, _ACTIVITY_MERGE_EXPRS)
        table.append(
            gold.join_latest_user(totals, filter_users(read_versions())),
            batch,
            notes=ownership_notes,
        )
    compact_if_fragmented(table)


def add_to_lifetime(
    warehouse: Warehouse, read_versions: VersionReader, events: DataFrame, batch: Batch
) -> None:
    """Upsert lifetime totals for the users in a micro-batch.

    A bitmap per user and month tracks the days already counted. It is written last, so a batch
    replayed after an interruption between the two writes still sees the original bitmap.
    """
    lifetime_table = warehouse[GOLD_USER_LIFETIME]
    active_days_table = warehouse[USER_ACTIVE_DAYS]
    key_columns = list(USER_ACTIVE_DAYS.key)
    ownership_notes = _claim_table_ownership(lifetime_table, batch)
    with cached(_aggregate_monthly_totals(events)) as monthly_totals:
        filter_users = build_user_filter(monthly_totals)
        affected_partitions = monthly_totals.selectExpr(
            "collect_set(string(month_start))", "collect_set(user_bucket)"
        )
        month_starts, buckets = affected_partitions.first()
        stored_bitmaps = (
            filter_users(active_days_table.read(month_starts))
            .join(monthly_totals, key_columns, "left_semi")
            .groupBy(*key_columns)
            .agg(F.expr("bit_or(day_bits) AS counted_bits"))
        )
        joined = monthly_totals.join(stored_bitmaps, key_columns, "left").fillna(
            {"counted_bits": 0}
        )
        increments = joined.selectExpr(
            "*", "bit_count(day_bits & ~counted_bits) AS days_active"
        )
        stored = filter_users(lifetime_table.read(buckets))
        totals = _merge_increments(
            lifetime_table, stored, increments, _LIFETIME_MERGE_EXPRS
        )
        user_states = get_latest_users(filter_users(read_versions()), ["is_deleted"])
        lifetime_table.append(
            gold.with_active_flag(totals, user_states), batch, notes=ownership_notes
        )
        changed_months = increments.filter("days_active > 0")
        active_days_table.append(
            changed_months.selectExpr(
                *key_columns, "day_bits | counted_bits AS day_bits"
            ),
            batch,
        )
    compact_if_fragmented(lifetime_table)
    compact_if_fragmented(active_days_table)


def _claim_table_ownership(table: Table, batch: Batch) -> dict[str, str]:
    """Return commit notes marking this stream as owner; raise if the table has another's data."""
    commit = table.latest_commit()
    if commit.loads and commit.notes.get(KEPT_BY) != batch.stream_id:
        raise TableOwnershipError(
            f"{table.spec.name} holds figures that this stream did not make"
        )
    return {KEPT_BY: batch.stream_id}


def _aggregate_monthly_totals(events: DataFrame) -> DataFrame:
    month_expr = "trunc(event_date, 'MONTH') AS month_start"
    bucket_expr = f"{USER_BUCKET} AS user_bucket"
    return events.groupBy("user_id", F.expr(month_expr), F.expr(bucket_expr)).agg(
        F.expr("bit_or(shiftleft(1, day(event_date) - 1)) AS day_bits"),
        F.expr("min(event_date) AS first_seen_date"),
        F.expr("max(event_date) AS last_seen_date"),
        F.expr("count(*) AS total_lifetime_events"),
        F.expr("count_if(event_type = 'purchase') AS total_purchases"),
        F.expr(f"{sum_money(gold.PURCHASE_AMOUNT)} AS total_revenue"),
    )


def _merge_increments(
    table: Table,
    stored: DataFrame,
    increments: DataFrame,
    merge_exprs: Mapping[str, str],
) -> DataFrame:
    """Return new totals for each key in ``increments``. Versions increase despite clock skew."""
    key_columns = list(table.spec.key)
    matched = stored.join(increments, key_columns, "left_semi")
    latest = get_latest_attributes(
        matched, key_columns, [*merge_exprs, "_version"], table.spec.version
    )
    return (
        union_by_name([latest, increments])
        .groupBy(*key_columns)
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in merge_exprs.items()),
            F.expr("current_timestamp() AS _computed_at"),
            F.expr(
                "greatest(unix_millis(current_timestamp()), max(_version) + 1) AS _version"
            ),
        )
    )
