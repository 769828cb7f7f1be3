"""Predefined batch job runs over a landing directory.

Each query loads the directory into a new temporary warehouse, runs its job there, and returns the
result. The landing directory is never modified.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from changewake.functions.times import timestamp_literal
from changewake.landing import (
    EVENT_INTERNAL_COLUMNS,
    EVENT_DOCUMENTS_AS_OF,
    QUARTER_END,
    QUARTER_START,
    SOURCE_USERS_AS_OF,
    read_events,
    read_user_versions,
    get_feed_topic,
)
from changewake.layers.gold import USER_ATTRIBUTES
from changewake.layers.silver import USER_STATE, get_latest_users
from changewake.operators.days import day_range, collect_distinct_days
from changewake.operators.shaping import full_outer_join_summaries, union_by_name
from changewake.plans import (
    backups,
    end_to_end,
    erasure,
    loads,
    maintenance,
    replication,
    schema_changes,
    summaries,
    user_edits,
)
from changewake.plans.gold_refresh import GoldRefresh
from changewake.quality import monitoring
from changewake.schemas import (
    COMPUTATION_METADATA_SCHEMA,
    EVENTS,
    POSITION_SCHEMA,
    SOURCE_USER_SCHEMA,
    USERS,
)
from changewake.session import run_concurrently, new_temp_path
from changewake.sources.export import export_json, read_export
from changewake.sources.inputs import get_input_path, read_input, stream_input
from changewake.sources.table import Table
from changewake.sources.topics import FolderTopic
from changewake.streaming.ingest import stream_events
from changewake.streaming.runner import await_all
from changewake.warehouse import Warehouse, tables

_JANUARY = (date(2024, 1, 1), date(2024, 1, 31))
_FEBRUARY = (date(2024, 2, 1), date(2024, 2, 29))
_RETENTION_RUNS = (
    date(2024, 4, 1),
    date(2024, 5, 15),
    date(2025, 2, 15),
    date(2026, 2, 28),
)

ACTIVITY_OF_CURRENT_USERS = """
    SELECT user_id, email,
        coalesce(active_days, 0) AS active_days,
        coalesce(total_events, 0) AS total_events,
        last_activity_date
    FROM v_silver_users_current
    LEFT JOIN (
        SELECT user_id, count(*) AS active_days, sum(event_count) AS total_events,
            max(activity_date) AS last_activity_date
        FROM v_gold_user_activity
        GROUP BY user_id
    ) USING (user_id)
"""

ACTIVITY_WITH_CURRENT_EMAIL = """
    SELECT activity_date, user_id, event_count, last_event_timestamp, user_full_name,
        try_divide(purchase_count, event_count) AS purchase_share,
        email IS NOT NULL AS is_current_user,
        email AS current_email
    FROM v_gold_user_activity
    LEFT JOIN v_silver_users_current USING (user_id)
"""


def bronze_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append user changes to bronze, preserving the full change history."""
    changes = read_input(spark, data_dir, "user_changes")
    bronze_df = loads.load_bronze_users(Warehouse.scratch(spark), changes)
    return bronze_df.drop("appended_at", "_ingested_at", "source_month")


def bronze_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append event changes to bronze, with their metadata serialized as JSON."""
    changes = read_input(spark, data_dir, "event_changes")
    bronze_df = loads.load_bronze_events(Warehouse.scratch(spark), changes)
    return bronze_df.drop(*EVENT_INTERNAL_COLUMNS, "event_date", "_version")


def silver_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user changes through bronze into silver, one version per change."""
    warehouse = Warehouse.scratch(spark)
    loads.load_users(warehouse, read_input(spark, data_dir, "user_changes"))
    return warehouse[tables.SILVER_USERS].read().drop("_updated_at", "_origin")


def silver_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event changes through bronze into the silver event log."""
    warehouse = Warehouse.scratch(spark)
    loads.load_events(warehouse, read_input(spark, data_dir, "event_changes"))
    return (
        warehouse[tables.SILVER_EVENTS].read().drop(*EVENT_INTERNAL_COLUMNS, "metadata")
    )


def event_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read January's purchases from the silver table using partition pruning."""
    warehouse = Warehouse.scratch(spark)
    loads.load_events(warehouse, read_input(spark, data_dir, "event_changes"))
    return loads.read_events_in_range(
        warehouse, *_JANUARY, event_type="purchase"
    ).selectExpr(
        *POSITION_SCHEMA,
        "user_id",
        "event_timestamp",
        "device",
        "product_id",
        "order_id",
    )


def export_users_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all users as JSON Lines sorted by key, and read the export back."""
    path = new_temp_path(spark, "user-export")
    loads.export_users(read_user_versions(spark, data_dir), path)
    return read_export(spark, path, loads.USER_EXPORT_SCHEMA)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the gold table of shop-wide daily metrics."""
    warehouse = Warehouse.scratch(spark)
    summaries.refresh_daily_metrics(
        warehouse, read_events(spark, data_dir), read_user_versions(spark, data_dir)
    )
    return (
        warehouse[tables.GOLD_DAILY_METRICS]
        .current()
        .drop(*COMPUTATION_METADATA_SCHEMA)
    )


def user_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the gold table of lifetime totals per user."""
    warehouse = Warehouse.scratch(spark)
    summaries.refresh_user_lifetime(
        warehouse, read_events(spark, data_dir), read_user_versions(spark, data_dir)
    )
    return (
        warehouse[tables.GOLD_USER_LIFETIME]
        .current()
        .drop(*COMPUTATION_METADATA_SCHEMA, "user_bucket")
    )


def gold_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job for 15 January and return the full activity table."""
    refresh = _build_gold_refresh(spark, data_dir)
    refresh.daily_run(date(2024, 1, 15))
    return _read_current_activity(refresh.warehouse)


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill January and return the run report for each day."""
    return (
        _build_gold_refresh(spark, data_dir)
        .backfill(*_JANUARY)
        .drop("counts_match", *COMPUTATION_METADATA_SCHEMA)
    )


def gold_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter's unprocessed days and return their activity."""
    refresh = _build_gold_refresh(spark, data_dir)
    report = refresh.catch_up(QUARTER_START, QUARTER_END)
    return _read_current_activity(
        refresh.warehouse, collect_distinct_days(report, "target_date")
    )


def gold_recovery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the last week of the quarter and return the full activity table."""
    refresh = _build_gold_refresh(spark, data_dir)
    refresh.recover(QUARTER_END)
    return _read_current_activity(refresh.warehouse)


def gold_late_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute days that received events since the 28 March run and return the full table."""
    refresh = _build_gold_refresh(spark, data_dir)
    refresh.refresh_late_days(datetime(2024, 3, 28, 2, tzinfo=UTC))
    return _read_current_activity(refresh.warehouse)


def gold_stage_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage February's activity, validate it against the events, then publish and return it."""
    refresh = _build_gold_refresh(spark, data_dir)
    refresh.stage_and_publish(*_FEBRUARY)
    return _read_current_activity(refresh.warehouse, day_range(*_FEBRUARY))


def compact_gold_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact January to drop superseded row versions and return all stored rows."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse[tables.GOLD_USER_ACTIVITY]
    _append_in_parts(table, read_input(spark, data_dir, "stored_activity"))
    maintenance.compact_gold_months(warehouse, [_JANUARY[0]])
    return table.read()


def compact_silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the silver user table to one version per user and return all stored rows."""
    table = Warehouse.scratch(spark)[tables.SILVER_USERS]
    _append_in_parts(table, read_user_versions(spark, data_dir))
    maintenance.compact(table)
    return table.read().selectExpr(
        "user_id", *POSITION_SCHEMA, *USER_ATTRIBUTES, "_version"
    )


def expire_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce retention on four successive dates and report what each run removed and retained."""
    warehouse = Warehouse.scratch(spark)
    activity = read_input(spark, data_dir, "stored_activity")
    run_concurrently(
        spark,
        lambda: loads.load_events(
            warehouse, read_input(spark, data_dir, "event_changes")
        ),
        lambda: loads.load_bronze_users(
            warehouse, read_input(spark, data_dir, "user_changes")
        ),
        lambda: warehouse[tables.ACTIVITY_STAGING].append(activity),
    )
    return union_by_name(
        [maintenance.expire_layers(warehouse, as_of) for as_of in _RETENTION_RUNS]
    )


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five layer tables and list their row counts and sizes in bytes, largest first."""
    warehouse = _build_full_warehouse(spark, data_dir)
    return monitoring.table_sizes(warehouse[spec] for spec in tables.LAYER_TABLES)


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five layer tables, expire or compact each, then vacuum unreferenced files."""
    warehouse = _build_full_warehouse(spark, data_dir)
    layer_tables = [warehouse[spec] for spec in tables.LAYER_TABLES]

    def expire_or_compact(table: Table) -> DataFrame:
        rows_loaded = table.read().count()
        if table.spec.retention:
            maintenance.expire(table, date(2025, 2, 15))
        else:
            maintenance.compact(table)
        return spark.sql(
            f"SELECT '{table.spec.name}' AS table_name, {rows_loaded}L AS rows_loaded"
        )

    load_reports = run_concurrently(
        spark, *(partial(expire_or_compact, table) for table in layer_tables)
    )
    reclaim_report = maintenance.reclaim_storage(layer_tables, grace=timedelta(0))
    return full_outer_join_summaries([*load_reports, reclaim_report], ["table_name"])


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted accounts from all five layer tables and count the remaining rows per user."""
    warehouse = _build_full_warehouse(spark, data_dir)
    erasure.erase_deleted_users(warehouse)
    count_sources = {
        "bronze_user_rows": (tables.BRONZE_USERS, "email"),
        "silver_user_rows": (tables.SILVER_USERS, "email"),
        "bronze_event_rows": (tables.BRONZE_EVENTS, "''"),
        "silver_event_rows": (tables.SILVER_EVENTS, "''"),
        "gold_rows": (tables.GOLD_USER_ACTIVITY, "user_email"),
    }
    layer_dfs = [
        warehouse[spec]
        .read()
        .selectExpr("user_id", f"{email_expr} AS email", f"1 AS {name}")
        for name, (spec, email_expr) in count_sources.items()
    ]
    return (
        union_by_name(
            [
                *layer_dfs,
                get_latest_users(warehouse[tables.SILVER_USERS].read(), ["is_deleted"]),
            ]
        )
        .groupBy("user_id")
        .agg(
            expr("max(is_deleted) <=> 1 AS is_erased"),
            *(count(name).alias(name) for name in count_sources),
            expr("count(DISTINCT nullif(email, '')) AS stored_emails"),
        )
    )


def warehouse_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the layer tables, recover a new warehouse as of 7 April, and return all activity."""
    backup_path = new_temp_path(spark, "backup")
    restored = Warehouse.scratch(spark)
    backups.back_up(_build_full_warehouse(spark, data_dir), backup_path)
    topics = get_feed_topic(data_dir, USERS), get_feed_topic(data_dir, EVENTS)
    backups.recover_warehouse(
        restored, backup_path, *topics, as_of=date(2024, 4, 7), lookback_days=7
    )
    return _read_current_activity(restored)


def schema_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and backfill the A/B bucket column in the event tables and return the silver events."""
    warehouse = Warehouse.scratch(spark)
    topic = get_feed_topic(data_dir, EVENTS)
    run_concurrently(
        spark,
        lambda: loads.load_events(
            warehouse, read_input(spark, data_dir, "event_changes")
        ),
        lambda: await_all(stream_events(topic, warehouse)),
    )
    schema_changes.add_event_field(warehouse, topic, "metadata_ab_bucket", "string")
    events = warehouse[tables.SILVER_EVENTS].read()
    return events.select(
        *POSITION_SCHEMA, "user_id", "event_type", "event_timestamp", "ab_bucket"
    )


def event_resnapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a snapshot ending on 24 December with an overlapping one and return silver events."""
    warehouse = Warehouse.scratch(spark)
    documents = read_input(spark, data_dir, "event_documents")
    load_snapshot = partial(replication.load_event_snapshot, warehouse, documents)
    load_snapshot(EVENT_DOCUMENTS_AS_OF, "event_date < DATE '2023-12-25'")
    next_day = EVENT_DOCUMENTS_AS_OF + timedelta(days=1)
    load_snapshot(
        next_day, "event_date BETWEEN DATE '2023-12-22' AND DATE '2023-12-28'"
    )
    events = warehouse[tables.SILVER_EVENTS].read()
    return events.drop(
        *POSITION_SCHEMA, *EVENT_INTERNAL_COLUMNS, "metadata", "os", "browser"
    )


def live_source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a replica from the user table dump, then switch to streaming its change log."""
    warehouse = Warehouse.scratch(spark)
    read_users = partial(read_input, spark, data_dir, "source_users")
    change_log = FolderTopic(get_input_path(data_dir, "handover_messages"))
    await_all(
        replication.bootstrap_users(
            warehouse, read_users, change_log, now=SOURCE_USERS_AS_OF, log_end={}
        )
    )
    latest_users = get_latest_users(
        warehouse[tables.SILVER_USERS].read(), [*USER_STATE, "_origin"]
    )
    return latest_users.selectExpr(
        "user_id", *USER_STATE, "_origin = 'snapshot' AS from_snapshot"
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and load a warehouse, then query its views for each current user's activity."""
    return _build_user_activity_warehouse(spark, data_dir).sql(
        ACTIVITY_OF_CURRENT_USERS
    )


def export_query_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a query on the views as JSON, and read it back using the exported schema."""
    path = new_temp_path(spark, "query-export")
    export_json(
        _build_user_activity_warehouse(spark, data_dir).sql(
            ACTIVITY_WITH_CURRENT_EMAIL
        ),
        path,
    )
    return read_export(spark, path)


def topics_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both topics through bronze and silver into validated daily activity."""
    warehouse = Warehouse.scratch(spark)
    end_to_end.topics_to_gold(
        warehouse, get_feed_topic(data_dir, USERS), get_feed_topic(data_dir, EVENTS)
    )
    return _read_current_activity(warehouse)


def envelopes_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process CDC envelopes through both topics and all layers into validated daily activity."""
    warehouse = Warehouse.scratch(spark)
    end_to_end.envelopes_to_gold(
        warehouse, stream_input(spark, data_dir, "change_envelopes")
    )
    return _read_current_activity(warehouse)


def user_resnapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-snapshot the users updated since 1 April and return the repaired state."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse[tables.SILVER_USERS]
    table.append(read_user_versions(spark, data_dir))
    replication.resnapshot_users(
        warehouse,
        read_input(spark, data_dir, "source_users"),
        where=f"updated_at >= {timestamp_literal(datetime(2024, 4, 1, tzinfo=UTC))}",
        taken_at=SOURCE_USERS_AS_OF,
    )
    return get_latest_users(
        table.read(), [*USER_ATTRIBUTES, "_version", "_origin"]
    ).selectExpr(
        "user_id", *USER_ATTRIBUTES, "_version", "_origin = 'snapshot' AS from_snapshot"
    )


def upsert_users_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requested registrations and return the user table with each row's outcome."""
    warehouse, edits = _load_users_and_edits(spark, data_dir)
    user_edits.upsert_by_email(warehouse, edits, SOURCE_USERS_AS_OF)
    return warehouse[tables.SOURCE_USERS].read().selectExpr("email", "* EXCEPT (email)")


def update_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested name and email changes and return the table with each row's outcome."""
    warehouse, edits = _load_users_and_edits(spark, data_dir)
    user_edits.update_users(warehouse, edits, SOURCE_USERS_AS_OF)
    return warehouse[tables.SOURCE_USERS].read()


def delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested users and those with a disposable email, and return the rest."""
    warehouse, edits = _load_users_and_edits(spark, data_dir)
    user_edits.delete_users(warehouse, edits, email_containing="burner.test")
    return warehouse[tables.SOURCE_USERS].read().selectExpr(*SOURCE_USER_SCHEMA)


def _build_full_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    activity = read_input(spark, data_dir, "stored_activity")
    run_concurrently(
        spark,
        lambda: loads.load_events(
            warehouse, read_input(spark, data_dir, "event_changes")
        ),
        lambda: loads.load_users(
            warehouse, read_input(spark, data_dir, "user_changes")
        ),
        lambda: warehouse[tables.GOLD_USER_ACTIVITY].append(activity),
    )
    return warehouse


def _build_user_activity_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.setup()
    activity = read_input(spark, data_dir, "stored_activity")
    run_concurrently(
        spark,
        lambda: warehouse[tables.SILVER_USERS].append(
            read_user_versions(spark, data_dir)
        ),
        lambda: warehouse[tables.GOLD_USER_ACTIVITY].append(activity),
    )
    return warehouse


def _append_in_parts(table: Table, df: DataFrame, num_parts: int = 3) -> None:
    """Write ``df`` in several appends to simulate the small files left by successive runs."""
    parts = [
        df.filter(f"pmod(hash(user_id, _version), {num_parts}) = {n}")
        for n in range(num_parts)
    ]
    run_concurrently(table.spark, *(partial(table.append, part) for part in parts))


def _build_gold_refresh(spark: SparkSession, data_dir: str) -> GoldRefresh:
    warehouse = Warehouse.scratch(spark)
    warehouse[tables.GOLD_USER_ACTIVITY].append(
        read_input(spark, data_dir, "stored_activity")
    )
    return GoldRefresh.from_changes(
        warehouse,
        read_input(spark, data_dir, "event_changes"),
        read_input(spark, data_dir, "user_changes"),
    )


def _read_current_activity(
    warehouse: Warehouse, days: list[date] | None = None
) -> DataFrame:
    return (
        warehouse[tables.GOLD_USER_ACTIVITY]
        .current(days)
        .drop(*COMPUTATION_METADATA_SCHEMA)
    )


def _load_users_and_edits(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.scratch(spark)
    user_edits.import_users(warehouse, read_input(spark, data_dir, "source_users"))
    return warehouse, read_input(spark, data_dir, "user_edits")
