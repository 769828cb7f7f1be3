"""Reconstruct point-in-time and current state from the change logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag

from changewake.functions.changes import is_delete
from changewake.functions.times import (
    DAY_MILLIS,
    date_literal,
    instant,
    day_start_millis,
)
from changewake.layers.gold import USER_ATTRIBUTES
from changewake.operators.days import build_date_spine, day_range
from changewake.operators.keyed import get_latest_attributes
from changewake.operators.ordered import (
    as_of_join,
    hot_key_bucket_expr,
    with_previous_value,
)
from changewake.operators.shaping import union_by_name
from changewake.operators.skew import find_hot_keys
from changewake.schemas import EVENTS
from changewake.session import materialize
from changewake.warehouse.tables import SILVER_USERS

_VERSION_ORDER = SILVER_USERS.version


def user_version_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's name, email and status.

    Changes that alter none of the three, such as no-op updates or redeliveries, open no interval.
    """
    attributes_expr = f"struct({', '.join(USER_ATTRIBUTES)})"
    hot_keys = find_hot_keys(versions, "user_id")
    bucket_expr = hot_key_bucket_expr(versions, "user_id", "_version", hot_keys)
    deduplicated = get_latest_attributes(
        versions, ["user_id", "_version"], USER_ATTRIBUTES, _VERSION_ORDER
    )
    changes = materialize(
        with_previous_value(
            deduplicated,
            ["user_id"],
            ["_version"],
            bucket_expr,
            attributes_expr,
            "before",
            hot_keys,
        )
        .filter(f"NOT before <=> {attributes_expr}")
        .drop("before")
    )
    intervals = with_previous_value(
        changes,
        ["user_id"],
        ["-_version"],
        f"-{bucket_expr}",
        "_version",
        "until",
        hot_keys,
    )
    return intervals.selectExpr(
        "user_id",
        f"{instant('_version')} AS valid_from",
        f"{instant('until')} AS valid_to",
        *USER_ATTRIBUTES,
        "until IS NULL AS is_current",
    )


def events_with_user_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the user's email and status as of each event's timestamp."""
    joined = as_of_join(
        events,
        versions,
        key="user_id",
        fact_time="unix_millis(event_timestamp)",
        order=_VERSION_ORDER,
        attributes=["email", "is_deleted", "_version"],
    )
    return joined.selectExpr(
        *events.columns,
        "CASE is_deleted WHEN 0 THEN 'active' WHEN 1 THEN 'deleted' ELSE 'unknown' END"
        " AS user_status",
        "coalesce(email, '') AS user_email",
        "_version AS user_version",
    )


def daily_user_base(versions: DataFrame, first: date, last: date) -> DataFrame:
    """Count total, active and deleted users at the end of each day.

    Explodes each day's net change over the remaining days, avoiding a row per user and day.
    """
    end_millis = day_start_millis(last) + DAY_MILLIS
    day_expr = f"greatest(to_date({instant('_version')}), {date_literal(first)})"
    dated_versions = versions.filter(f"_version < {end_millis}").selectExpr(
        "*", f"{day_expr} AS day"
    )
    was_deleted = lag("is_deleted").over(Window.partitionBy("user_id").orderBy("day"))
    net_changes = (
        get_latest_attributes(
            dated_versions, ["user_id", "day"], ["is_deleted"], _VERSION_ORDER
        )
        .withColumn("was_deleted", was_deleted)
        .groupBy("day")
        .agg(
            expr("count_if(was_deleted IS NULL) AS joined"),
            expr("sum(is_deleted - coalesce(was_deleted, 0)) AS departed"),
        )
        .selectExpr(f"explode(sequence(day, {date_literal(last)})) AS state_date", "*")
    )
    date_spine = build_date_spine(
        versions.sparkSession, day_range(first, last), "state_date"
    )
    return (
        union_by_name([date_spine, net_changes])
        .groupBy("state_date")
        .agg(
            expr("sum(joined) AS total_users"),
            expr("sum(joined - departed) AS active_users"),
            expr("sum(departed) AS deleted_users"),
        )
        .fillna(0)
    )


def events_current_state(changes: DataFrame) -> DataFrame:
    """Return the current event collection, applying the updates and deletes that silver does not.

    Deletes take precedence over updates, and updates over inserts, regardless of log position,
    so a redelivered insert reverts neither.
    """
    fields = ["event_id", "user_id", "event_type", "event_timestamp"]
    fields += ["metadata_device", "metadata_total"]
    flagged = changes.filter("_id IS NOT NULL").selectExpr(
        "*", f"{is_delete(EVENTS)} AS is_gone", "__op <=> 'u' AS is_update"
    )
    order_by = ["is_gone", "is_update", "log_offset", "partition_id"]
    return (
        get_latest_attributes(flagged, ["_id"], [*fields, "is_gone"], order_by)
        .filter("NOT is_gone")
        .drop("is_gone")
        .withColumn("event_timestamp", expr(instant("event_timestamp")))
    )
