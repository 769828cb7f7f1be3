"""Bulk upserts, updates and deletes on the user table.

Each job replaces the table atomically, so a failed run leaves it unchanged. The ``outcome`` column
records what the latest job did to each row, and rejected requests are stored with a reason.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from changewake.functions.times import timestamp_literal
from changewake.layers.bronze import add_audit_columns
from changewake.operators.edits import (
    delete_matching,
    delete_where,
    update_where,
    upsert,
)
from changewake.operators.keyed import latest_by_key
from changewake.operators.ordered import with_row_number
from changewake.operators.skew import salted_join
from changewake.schemas import MAX_TEXT_LENGTH, SOURCE_USER_SCHEMA
from changewake.session import cached
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import REJECTED_EDITS, SOURCE_USERS

_ID_BLOCKS = 4096

_MAX_LENGTH_CHECKS = f"""
    WHEN char_length(email) > {MAX_TEXT_LENGTH} THEN 'email_too_long'
    WHEN char_length(full_name) > {MAX_TEXT_LENGTH} THEN 'full_name_too_long'"""


def import_users(warehouse: Warehouse, users: DataFrame) -> None:
    """Overwrite the edit jobs' target table with ``users``."""
    warehouse[SOURCE_USERS].replace(_mark_unchanged(users))


def upsert_by_email(
    warehouse: Warehouse, edits: DataFrame, edited_at: datetime
) -> None:
    """Upsert by email: insert new users with new ids; set only ``updated_at`` on existing ones."""
    table = warehouse[SOURCE_USERS]
    base_commit = table.latest_commit()
    users = table.read(as_of=base_commit).selectExpr(*SOURCE_USER_SCHEMA)
    with cached(_validate_upserts(edits)) as requests:
        _store_rejected(warehouse, requests, edited_at)
        registrations = requests.filter("reason IS NULL").selectExpr(
            "cast(NULL AS bigint) AS user_id",
            "full_name",
            "email",
            f"{timestamp_literal(edited_at)} AS created_at",
            f"{timestamp_literal(edited_at)} AS updated_at",
        )
        merged = upsert(
            users, _with_new_ids(registrations, users), ["email"], ["updated_at"]
        )
        table.replace(merged, base=base_commit)


def update_users(warehouse: Warehouse, edits: DataFrame, edited_at: datetime) -> None:
    """Apply each user's latest name and email update, provided emails stay unique."""
    table = warehouse[SOURCE_USERS]
    base_commit = table.latest_commit()
    users = table.read(as_of=base_commit).selectExpr(*SOURCE_USER_SCHEMA)
    with cached(_validate_updates(edits, users)) as requests:
        _store_rejected(warehouse, requests, edited_at)
        requested_updates = requests.selectExpr(
            "user_id",
            "full_name AS new_name",
            "email AS new_email",
            "if(reason IS NULL, 'updated', 'rejected') AS outcome",
        )
        updated = update_where(
            users.join(requested_updates, "user_id", "left").fillna(
                {"outcome": "unchanged"}
            ),
            col("outcome") == "updated",
            {
                "full_name": coalesce("new_name", "full_name"),
                "email": coalesce("new_email", "email"),
            },
            touched_at=edited_at,
        )
        table.replace(updated, base=base_commit)


def delete_users(
    warehouse: Warehouse, edits: DataFrame, email_containing: str | None = None
) -> None:
    """Delete users matching a request by id or email, or whose email contains the given text."""
    table = warehouse[SOURCE_USERS]
    base_commit = table.latest_commit()
    users = table.read(as_of=base_commit)
    if email_containing:
        users = delete_where(users, col("email").contains(email_containing))
    requests = edits.filter("edit_kind = 'delete'")
    remaining = delete_matching(
        delete_matching(users, requests, "user_id"), requests, "email"
    )
    table.replace(_mark_unchanged(remaining), base=base_commit)


def _validate_upserts(edits: DataFrame) -> DataFrame:
    """Return upsert requests with a rejection ``reason``, which is null if valid.

    Requests that share an email are rejected as ambiguous.
    """
    requests = _flag_email_conflicts(edits.filter("edit_kind = 'upsert'"))
    return requests.selectExpr(
        "*",
        f"""CASE WHEN email IS NULL THEN 'email_missing'
            WHEN full_name IS NULL THEN 'full_name_missing' {_MAX_LENGTH_CHECKS}
            WHEN has_rival THEN 'email_requested_twice' END AS reason""",
    )


def _validate_updates(edits: DataFrame, users: DataFrame) -> DataFrame:
    """Return each existing user's latest update request with its rejection ``reason``, if any."""
    latest_requests = latest_by_key(
        edits.filter("edit_kind = 'update'"), ["user_id"], ["edit_id"]
    )
    requests = _flag_email_conflicts(
        latest_requests.join(users, "user_id", "left_semi")
    )
    email_owners = users.groupBy("email").agg(
        expr("min(user_id) AS owner"), expr("count(*) AS owners")
    )
    return salted_join(
        requests, email_owners, ["email"], ["edit_id"], "left"
    ).selectExpr(
        "*",
        f"""CASE {_MAX_LENGTH_CHECKS}
            WHEN owner != user_id OR owners > 1 THEN 'email_taken'
            WHEN has_rival THEN 'email_requested_twice' END AS reason""",
    )


def _flag_email_conflicts(requests: DataFrame) -> DataFrame:
    conflict_flags = requests.groupBy("email").agg(expr("count(*) > 1 AS has_rival"))
    return salted_join(
        requests, conflict_flags.filter("has_rival"), ["email"], ["edit_id"], "left"
    )


def _with_new_ids(registrations: DataFrame, users: DataFrame) -> DataFrame:
    """Assign new emails consecutive ids above the current maximum, deterministic across retries."""
    existing_users = registrations.join(users, "email", "left_semi")
    new_users = with_row_number(
        registrations.join(users, "email", "left_anti"),
        keys=["created_at"],
        order=["email"],
        stretch=f"pmod(xxhash64(email), {_ID_BLOCKS})",
        name="place",
    )
    max_id = users.selectExpr("coalesce(max(user_id), 0)").scalar()
    new_users_with_ids = new_users.withColumn("user_id", max_id + col("place")).drop(
        "place"
    )
    return new_users_with_ids.unionByName(existing_users)


def _store_rejected(
    warehouse: Warehouse, requests: DataFrame, rejected_at: datetime
) -> None:
    warehouse[REJECTED_EDITS].append(
        add_audit_columns(requests.filter("reason IS NOT NULL"), rejected_at)
    )


def _mark_unchanged(users: DataFrame) -> DataFrame:
    return users.selectExpr(*SOURCE_USER_SCHEMA, "'unchanged' AS outcome")
