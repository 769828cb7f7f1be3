"""Incrementally maintain sessions and daily session metrics from out-of-order events.

Sessions are partitioned by start date, with a separate partition for the few that last over a day.
An event can only affect the partitions near its own date and the long-session partition, so a batch
reads only those, however late its events are, and writes only the sessions that changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from changewake.layers.gold import daily_session_metrics
from changewake.operators.days import build_date_spine, collect_distinct_days
from changewake.operators.keyed import latest_by_key
from changewake.operators.sessions import merge_partial_sessions, build_partial_sessions
from changewake.plans.maintenance import compact_if_fragmented
from changewake.session import cached
from changewake.sources.table import Batch
from changewake.streaming import runner
from changewake.streaming.user_lookup import build_user_filter
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import GOLD_SESSION_METRICS, SESSIONS

_LONG_SESSION_PARTITION = "long"
_SESSION_PARTITION_EXPR = f"""
    if(session_end > session_start + INTERVAL 1 DAY, '{_LONG_SESSION_PARTITION}',
        string(to_date(session_start))) AS shelf"""

# Possible start dates of the sessions, up to one day long, that an event can merge with.
_ADJACENT_DAYS_EXPR = (
    "explode(transform(sequence(-2, 1), step -> to_date(session_start) + step))"
)


def stream_session_metrics(
    events: DataFrame,
    warehouse: Warehouse,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the sessions and daily session metrics tables."""
    return runner.start(
        events.select("user_id", "event_timestamp"),
        partial(add_to_sessions, warehouse),
        checkpoint or warehouse.checkpoint_of("session_metrics"),
        interval,
    )


def add_to_sessions(warehouse: Warehouse, events: DataFrame, batch: Batch) -> None:
    """Merge a micro-batch into the stored sessions and recompute metrics for the affected days.

    Sessions merged into another are soft-deleted. A day on which no session starts any more is
    removed from the metrics.
    """
    sessions_table = warehouse[SESSIONS]
    metrics_table = warehouse[GOLD_SESSION_METRICS]
    with cached(
        build_partial_sessions(events, "user_id", "event_timestamp")
    ) as partial_sessions:
        base_commit = sessions_table.latest_commit()
        stored = sessions_table.read(
            [
                *collect_distinct_days(partial_sessions, _ADJACENT_DAYS_EXPR),
                _LONG_SESSION_PARTITION,
            ],
            base_commit,
        )
        existing = _get_current_sessions(build_user_filter(partial_sessions)(stored))
        merged = merge_partial_sessions(
            existing.drop("shelf").unionByName(partial_sessions), "user_id"
        )
        merged = merged.selectExpr("*", _SESSION_PARTITION_EXPR).select(
            existing.columns
        )
        deleted = existing.join(merged, list(SESSIONS.key), "left_anti")
        changes = merged.exceptAll(existing).unionByName(
            deleted.withColumn("event_count", lit(0))
        )
        written = sessions_table.append(
            changes.withColumn("_version", lit(base_commit.number)), batch
        )

    affected_days = collect_distinct_days(written, "to_date(session_start)")
    base_commit = metrics_table.latest_commit()
    date_spine = build_date_spine(warehouse.spark, affected_days, "session_date")
    unaffected = metrics_table.read(as_of=base_commit).join(
        date_spine, "session_date", "left_anti"
    )
    recomputed = daily_session_metrics(
        _get_current_sessions(
            sessions_table.read([*affected_days, _LONG_SESSION_PARTITION])
        )
    )
    recomputed = recomputed.join(date_spine, "session_date", "left_semi")
    metrics_table.replace(
        unaffected.unionByName(recomputed), base=base_commit, batch=batch
    )
    compact_if_fragmented(sessions_table)


def _get_current_sessions(stored: DataFrame) -> DataFrame:
    """Return the latest version of each session, excluding soft-deleted sessions."""
    latest = latest_by_key(stored, SESSIONS.key, SESSIONS.version)
    return latest.filter("event_count > 0").drop("_version")
