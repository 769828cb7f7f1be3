"""Summary table refresh jobs. Each run upserts, so a rerun leaves one current row per key."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline, lit, struct

from changewake.layers import gold
from changewake.layers.bronze import add_audit_columns
from changewake.layers.silver import stored_event_facts
from changewake.quality.estimates import daily_user_sketches
from changewake.session import cached
from changewake.sources.table import Table
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import (
    DAILY_USER_SKETCHES,
    GOLD_DAILY_METRICS,
    GOLD_USER_LIFETIME,
    HALF_HOUR_TOTALS,
    KEPT_BY,
    MODEL_REPORTS,
    SILVER_EVENTS,
    SILVER_USERS,
)


def summarize(warehouse: Warehouse) -> None:
    """Refresh daily metrics, lifetime totals and daily user sketches from silver.

    Only days with new events are read, once, and aggregated into half-hourly totals. All summaries
    derive from those totals, so they are unaffected when events expire. Lifetime totals are skipped
    if a streaming job maintains them.
    """
    commits_by_day = _refresh_half_hourly_totals(warehouse)
    totals_table = warehouse[HALF_HOUR_TOTALS]
    versions = warehouse[SILVER_USERS].read()
    _store(
        warehouse[GOLD_DAILY_METRICS],
        gold.daily_metrics_from_half_hours(totals_table.read(), versions),
    )
    if not warehouse[GOLD_USER_LIFETIME].latest_commit().notes.get(KEPT_BY):
        _store(
            warehouse[GOLD_USER_LIFETIME],
            gold.user_lifetime_from_totals(totals_table.read(), versions),
        )
    _store(
        warehouse[DAILY_USER_SKETCHES],
        daily_user_sketches(totals_table.read(commits_by_day), "events"),
    )
    if commits_by_day:
        totals_table.note(next_commit=max(commits_by_day.values()) + 1)


def refresh_daily_metrics(
    warehouse: Warehouse,
    events: DataFrame,
    versions: DataFrame,
    computed_at: datetime | None = None,
) -> None:
    """Upsert shop-wide metrics for every day with events or new users."""
    _store(
        warehouse[GOLD_DAILY_METRICS], gold.daily_metrics(events, versions), computed_at
    )


def refresh_user_lifetime(
    warehouse: Warehouse,
    events: DataFrame,
    versions: DataFrame,
    computed_at: datetime | None = None,
) -> None:
    """Upsert lifetime totals for every user with events, leaving other users unchanged."""
    _store(
        warehouse[GOLD_USER_LIFETIME], gold.user_lifetime(events, versions), computed_at
    )


def refresh_user_sketches(
    warehouse: Warehouse, events: DataFrame, computed_at: datetime | None = None
) -> None:
    """Upsert a distinct-user sketch for each day in ``events``, which must contain full days."""
    _store(warehouse[DAILY_USER_SKETCHES], daily_user_sketches(events), computed_at)


def report_model_quality(
    warehouse: Warehouse, model: str, metrics: Mapping[str, float | None]
) -> None:
    """Append a model's holdout metrics to the model report history."""
    metric_structs = [
        struct(lit(metric).alias("metric"), lit(value).cast("double").alias("value"))
        for metric, value in metrics.items()
    ]
    report = warehouse.spark.range(1).select(
        lit(model).alias("model"), inline(array(metric_structs))
    )
    _store(warehouse[MODEL_REPORTS], report)


def _refresh_half_hourly_totals(warehouse: Warehouse) -> dict[str, int]:
    """Aggregate days with new events since the last run; return each day's last append commit."""
    source = warehouse[SILVER_EVENTS]
    target = warehouse[HALF_HOUR_TOTALS]
    source_commit = source.latest_commit()
    base_commit = target.latest_commit()
    next_commit = base_commit.notes.get("next_commit", 0)
    commits_by_day = {
        day: commit
        for day in source_commit.loads
        if (commit := source_commit.last_appends[day]) >= next_commit
    }
    if commits_by_day:
        events = stored_event_facts(source.read(commits_by_day, source_commit))
        first_ingested = F.min("_ingested_at").alias("_ingested_at")
        with cached(gold.half_hour_totals(events, first_ingested)) as new_totals:
            # Date partitions expire as a whole, so totals ingested before all of a day's current
            # events belong to expired events and must be preserved.
            earliest_ingest = new_totals.groupBy("event_date").agg(
                F.min("_ingested_at").alias("oldest")
            )
            existing_totals = target.read(commits_by_day, base_commit).join(
                broadcast(earliest_ingest), "event_date"
            )
            expired_totals = existing_totals.filter("_ingested_at < oldest").drop(
                "oldest"
            )
            target.replace(
                new_totals.unionByName(expired_totals), commits_by_day, base_commit
            )
    return commits_by_day


def _store(
    table: Table, summary: DataFrame, computed_at: datetime | None = None
) -> None:
    table.append(
        add_audit_columns(summary, computed_at),
        gather=bool(table.spec.partition),
        notes={KEPT_BY: None},
    )
