"""Completeness, freshness and storage metrics for the warehouse layers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from changewake.functions.numbers import readable_size
from changewake.functions.times import timestamp_literal
from changewake.layers import bronze, silver
from changewake.layers.gold import get_latest_activity
from changewake.operators.ranking import list_rows, get_most_recent
from changewake.operators.shaping import full_outer_join_summaries, union_by_name
from changewake.quality.estimates import distinct_estimate
from changewake.sources.table import Table
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import LAYER_TABLES, USER_ORDER

_USER_COUNTS = (
    "count(*) AS total_users",
    "count_if(is_deleted = 0) AS active_users",
    "count_if(is_deleted = 1) AS deleted_users",
)
_EVENT_VOLUME = ("count(*) AS bronze_events", "max(event_timestamp) AS latest_event")
_VERIFICATION_METRICS = """bronze_users latest_user_change bronze_events latest_event
    total_users active_users deleted_users silver_events event_users event_types
    gold_rows gold_events gold_min_date gold_max_date""".split()


@dataclass(frozen=True)
class Layers:
    """The physical rows of the five bronze, silver and gold tables."""

    bronze_users: DataFrame
    bronze_events: DataFrame
    silver_users: DataFrame
    silver_events: DataFrame
    gold_user_activity: DataFrame

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> Layers:
        """Read the layers from a warehouse, treating missing tables as empty."""
        return cls(**{spec.name: warehouse[spec].read() for spec in LAYER_TABLES})

    @classmethod
    def derived_from(
        cls, user_changes: DataFrame, event_changes: DataFrame, activity: DataFrame
    ) -> Layers:
        """Derive bronze and silver from change records, using ``activity`` as gold."""
        users = bronze.bronze_users(user_changes)
        return cls(
            users,
            bronze.bronze_events(event_changes),
            silver.silver_users(users),
            silver.event_facts(event_changes),
            activity,
        )


def count_layer_rows(layers: Layers) -> DataFrame:
    """Count the logical rows in each table. A table passes the check if ``has_rows`` is true."""
    counts = []
    for spec in LAYER_TABLES:
        count_expr = (
            f"count(DISTINCT {', '.join(spec.key)})" if spec.key else "count(*)"
        )
        counts.append(
            getattr(layers, spec.name).selectExpr(
                f"'{spec.name}' AS table_name", f"{count_expr} AS row_count"
            )
        )
    return union_by_name(counts).selectExpr("*", "row_count > 0 AS has_rows")


def freshness(layers: Layers, as_of: datetime) -> DataFrame:
    """Report the latest data time, arrival time and lag at ``as_of`` per bronze and gold table."""
    timestamp_cols = {
        "bronze_users": ("source_timestamp", "appended_at"),
        "bronze_events": ("event_timestamp", "appended_at"),
        "gold_user_activity": ("last_event_timestamp", "_computed_at"),
    }
    latest = union_by_name(
        getattr(layers, name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"max({data_time_col}) AS latest_data",
            f"max({arrival_time_col}) AS latest_arrival",
        )
        for name, (data_time_col, arrival_time_col) in timestamp_cols.items()
    )
    lag_micros = (
        f"(unix_micros({timestamp_literal(as_of)}) - unix_micros(latest_arrival))"
    )
    return latest.selectExpr(
        "*", f"({lag_micros} - pmod({lag_micros}, 1000000)) div 1000000 AS lag_seconds"
    )


def user_state_summary(versions: DataFrame) -> DataFrame:
    """Count total, active and deleted users."""
    return silver.get_latest_users(versions, ["is_deleted"]).selectExpr(*_USER_COUNTS)


def compute_event_cardinality(
    events: DataFrame, approximate: bool = False
) -> DataFrame:
    """Count events, distinct users and event types. ``approximate`` avoids shuffling rows."""
    count_distinct = distinct_estimate if approximate else "count(DISTINCT {})".format
    return events.selectExpr(
        "count(*) AS total_events",
        f"{count_distinct('user_id')} AS unique_users",
        f"{count_distinct('event_type')} AS event_types",
    )


def compute_activity_coverage(activity: DataFrame) -> DataFrame:
    """Return the row count, event total and date range of the current gold rows."""
    current = get_latest_activity(
        activity.select("activity_date", "user_id", "event_count", "_version")
    )
    return current.selectExpr(
        "count(*) AS gold_rows",
        "coalesce(sum(event_count), 0) AS gold_events",
        "min(activity_date) AS gold_min_date",
        "max(activity_date) AS gold_max_date",
    )


def build_verification_report(layers: Layers) -> DataFrame:
    """Build a single-row report of bronze, silver and gold metrics."""
    return full_outer_join_summaries(
        [
            layers.bronze_users.selectExpr(
                "count(*) AS bronze_users",
                "max(source_timestamp) AS latest_user_change",
            ),
            layers.bronze_events.selectExpr(*_EVENT_VOLUME),
            user_state_summary(layers.silver_users),
            compute_event_cardinality(layers.silver_events).toDF(
                "silver_events", "event_users", "event_types"
            ),
            compute_activity_coverage(layers.gold_user_activity),
        ]
    )


def build_expected_verification_report(layers: Layers) -> DataFrame:
    """Build the verification report expected once silver has caught up with bronze.

    Each bronze table is scanned only once.
    """
    users = layers.bronze_users.groupBy("user_id").agg(
        expr("count(*) AS changes"),
        expr("max(source_timestamp) AS latest_change"),
        expr(f"max_by(is_deleted, struct({', '.join(USER_ORDER)})) AS is_deleted"),
    )
    return full_outer_join_summaries(
        [
            users.selectExpr(
                "coalesce(sum(changes), 0) AS bronze_users",
                "max(latest_change) AS latest_user_change",
                *_USER_COUNTS,
            ),
            layers.bronze_events.selectExpr(
                *_EVENT_VOLUME,
                "count_if(is_deleted = 0) AS silver_events",
                "count(DISTINCT if(is_deleted = 0, user_id, NULL)) AS event_users",
                "count(DISTINCT if(is_deleted = 0, event_type, NULL)) AS event_types",
            ),
            compute_activity_coverage(layers.gold_user_activity),
        ]
    ).selectExpr(*_VERIFICATION_METRICS)


def print_verification_report(layers: Layers) -> None:
    """Print the verification report, five user states and the five most recent events."""
    build_verification_report(layers).show(vertical=True, truncate=False)
    columns = ["user_id", "full_name", "email", "is_deleted"]
    list_rows(
        silver.get_latest_users(layers.silver_users, columns[1:]),
        columns,
        ["user_id"],
        5,
    ).show()
    events = layers.silver_events.select(
        "event_id", "user_id", "event_type", "event_timestamp"
    )
    get_most_recent(events, "event_timestamp", 5, ["event_id"]).show(truncate=False)


def list_data_files(df: DataFrame, *group_cols: str) -> DataFrame:
    """List the data files that ``df`` was read from, with their row counts and sizes."""
    # A table without files reads as a plain empty DataFrame, which has no file metadata.
    metadata = (
        "_metadata"
        if df.inputFiles()
        else "named_struct('file_path', '', 'file_size', 0L)"
    )
    file_info = df.selectExpr(
        *group_cols,
        f"{metadata}.file_path AS path",
        f"{metadata}.file_size AS size_bytes",
    )
    return file_info.groupBy(*file_info.columns).agg(expr("count(*) AS row_count"))


def table_sizes(tables: Iterable[Table]) -> DataFrame:
    """Return the row count and byte size of each table's current files, ranked largest first."""
    sizes = union_by_name(
        list_data_files(table.read()).selectExpr(
            f"'{table.spec.name}' AS table_name",
            "coalesce(sum(row_count), 0) AS row_count",
            "coalesce(sum(size_bytes), 0) AS size_bytes",
        )
        for table in tables
    )
    rank_window = Window.orderBy(desc("size_bytes"), "table_name")
    return sizes.withColumns(
        {
            "readable_size": expr(readable_size("size_bytes")),
            "size_rank": row_number().over(rank_window),
        }
    )
