"""Tests for bulk upserts, updates and deletes on the user table."""

from __future__ import annotations

import pytest

from changewake.plans import queries, user_edits
from changewake.schemas import SOURCE_USER_SCHEMA, USER_EDIT_SCHEMA, to_ddl
from changewake.warehouse.tables import REJECTED_EDITS, SOURCE_USERS
from tests.building import make_df, parse_utc
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.stopping import INJECTED_FAILURE_MESSAGE, stopping_at

THEN = parse_utc("2024-01-01T00:00:00.000001")
NOW = parse_utc("2024-04-11")
USERS = [(n, f"name {n}", f"{n}@shop.example", None, THEN) for n in range(6)]


@pytest.fixture(autouse=True)
def stored_users(spark, warehouse):
    user_edits.import_users(
        warehouse, make_df(spark, to_ddl(SOURCE_USER_SCHEMA), USERS)
    )


def make_edit_requests(spark, edit_kind: str, *rows: tuple):
    """Build edit requests from (user ID, email, name) tuples, with edit IDs starting at 0."""
    return make_df(
        spark,
        to_ddl(USER_EDIT_SCHEMA),
        [(edit_id, edit_kind, *row) for edit_id, row in enumerate(rows)],
    )


def read_rejection_reasons(warehouse) -> list[tuple]:
    return collect_sorted_rows(warehouse[REJECTED_EDITS].current(), "edit_id", "reason")


def test_upserts_insert_new_emails_and_only_update_timestamp_of_existing(
    spark, warehouse
):
    edits_df = make_edit_requests(
        spark,
        "upsert",
        (4, "0@shop.example", "ignored"),
        (0, "0@SHOP.example", "😀" * 255),
        (None, "twice@shop.example", "valid"),
        (None, "twice@shop.example", None),
        (None, None, "no email"),
        (None, "1@shop.example", "n" * 256),
    )
    user_edits.upsert_by_email(warehouse, edits_df, NOW)
    assert collect_sorted_rows(warehouse[SOURCE_USERS].read()) == [
        (0, "name 0", "0@shop.example", None, NOW, "touched"),
        *((*row, "unchanged") for row in USERS[1:]),
        (6, "😀" * 255, "0@SHOP.example", NOW, NOW, "inserted"),
    ]
    assert read_rejection_reasons(warehouse) == [
        (2, "email_requested_twice"),
        (3, "full_name_missing"),
        (4, "email_missing"),
        (5, "full_name_too_long"),
    ]


def test_new_users_get_sequential_ids_after_max_id(spark, medium_data):
    merged_df = queries.upsert_users_by_email(spark, medium_data)
    conn = connect_duckdb(medium_data)
    max_user_id, existing_count = conn.sql(
        "SELECT max(user_id), count(*) FROM source_users"
    ).fetchall()[0]
    new_emails = conn.sql("""
        SELECT email FROM user_edits WHERE edit_kind = 'upsert' AND length(email) <= 255
        GROUP BY email HAVING count(*) = 1 AND max(length(full_name)) <= 255
        EXCEPT SELECT email FROM source_users
        """).fetchall()
    inserted_df = merged_df.filter("outcome = 'inserted'")
    assert collect_sorted_rows(inserted_df, "email") == sorted(new_emails)
    assert collect_sorted_rows(inserted_df, f"user_id - {max_user_id}") == [
        (n + 1,) for n in range(len(new_emails))
    ]
    assert merged_df.count() == existing_count + len(new_emails)


def test_updates_keep_emails_unique(spark, warehouse):
    edits_df = make_edit_requests(
        spark,
        "update",
        (0, "free@shop.example", "superseded"),
        (0, "0@shop.example", None),
        (1, "free@shop.example", "renamed"),
        (2, "1@shop.example", None),
        (3, "wanted@shop.example", None),
        (4, "wanted@shop.example", "n" * 256),
        (99, "free@shop.example", None),
    )
    user_edits.update_users(warehouse, edits_df, NOW)
    assert collect_sorted_rows(warehouse[SOURCE_USERS].read()) == [
        (0, "name 0", "0@shop.example", None, NOW, "updated"),
        (1, "renamed", "free@shop.example", None, NOW, "updated"),
        *((*row, "rejected") for row in USERS[2:5]),
        (*USERS[5], "unchanged"),
    ]
    assert read_rejection_reasons(warehouse) == [
        (3, "email_taken"),
        (4, "email_requested_twice"),
        (5, "full_name_too_long"),
    ]


def test_deletes_match_ids_emails_and_literal_substrings(spark, warehouse):
    edits_df = make_edit_requests(
        spark, "delete", (0, "1@shop.example", None), (None, "2@SHOP.example", None)
    )
    user_edits.delete_users(warehouse, edits_df, email_containing="3@shop.")
    user_edits.delete_users(warehouse, edits_df, email_containing="_@shop")
    assert collect_sorted_rows(warehouse[SOURCE_USERS].read(), *SOURCE_USER_SCHEMA) == [
        USERS[2],
        *USERS[4:],
    ]


def test_failed_update_leaves_table_unchanged(spark, warehouse):
    edits_df = make_edit_requests(
        spark, "update", (0, None, "renamed"), (1, None, "n" * 256)
    )
    with stopping_at(SOURCE_USERS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        user_edits.update_users(warehouse, edits_df, NOW)
    assert (
        collect_sorted_rows(warehouse[SOURCE_USERS].read(), *SOURCE_USER_SCHEMA)
        == USERS
    )
    user_edits.update_users(warehouse, edits_df, NOW)
    assert read_rejection_reasons(warehouse) == [(1, "full_name_too_long")]
