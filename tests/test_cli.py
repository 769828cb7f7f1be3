"""End-to-end tests that operate a warehouse entirely through the CLI."""

from __future__ import annotations

import pytest

from changewake.analytics import queries as analytics
from changewake.cli import main
from changewake.layers import queries as layers
from changewake.sources.export import read_export
from changewake.sources.inputs import get_input_path
from changewake.warehouse import tables
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def run(warehouse, small_data, capsys):
    """Run a CLI command and return its stdout. ``@name`` expands to that sample input's path."""

    def run_command(*args: str, status: int = 0) -> str:
        resolved_args = [
            get_input_path(small_data, arg[1:]) if arg[0] == "@" else arg
            for arg in args
        ]
        warehouse_args = [
            "--warehouse",
            warehouse.root,
            "--catalog-prefix",
            warehouse.catalog_prefix,
        ]
        assert main([*warehouse_args, *resolved_args]) == status
        return capsys.readouterr().out

    return run_command


def test_batch_pipeline_from_dumps_to_validated_gold(spark, run, warehouse, tmp_path):
    run("setup")
    assert run("health", status=1).count("FAIL") == 5

    run("snapshot-events", "@event_documents", "2024-01-01T00:00Z")
    run("load", "events", "@event_changes")
    run("load", "users", "@user_changes")
    initial_row_count = warehouse[tables.SILVER_USERS].read().count()
    run("load", "users", "@user_changes")
    assert warehouse[tables.SILVER_USERS].read().count() == initial_row_count
    run(
        "resnapshot-users",
        "@source_users",
        "2024-04-11T00:00Z",
        "--where",
        "user_id < 9",
    )

    run("daily-run", "--day", "2024-01-15")
    run("backfill", "2024-01-01", "2024-01-10")
    run("stage-and-publish", "2024-02-01", "2024-02-05")
    run("recover", "2024-03-31", "--lookback", "2")
    run("reconcile", "2023-12-18", "2024-03-31", status=1)
    run("catch-up", "2024-01-01", "2024-01-31")
    run("refresh-late")
    run("reconcile", "2023-12-18", "2024-03-31")
    run("summarize")

    assert run("health").count("PASS") == 5
    assert "gold_max_date" in run("verify")
    assert "lag_seconds" in run("freshness")
    assert "KiB" in run("sizes")
    assert "SNAPSHOT" in run(
        "events", "2023-12-18", "2023-12-31", "--event-type", "page_view"
    )
    assert "cart_users" in run("report", "funnel", "2024-01-01", "2024-01-31")
    assert "valid_from" in run("user-report", "history")
    assert "orphan_events" in run("report", "orphans", "2024-01-01", "2024-03-31")
    assert "churn_probability" in run("predict", "churn", "2024-01-01", "2024-03")
    assert "edition" in run("export-users", str(tmp_path / "export"))

    totals_query = """
        SELECT (SELECT sum(event_count) FROM v_gold_user_activity) AS daily,
            (SELECT sum(total_lifetime_events) FROM gold_user_lifetime) AS lifetime"""
    run("sql", totals_query, "--output", str(tmp_path / "counted"))
    event_count = warehouse[tables.SILVER_EVENTS].read().count()
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "counted"))) == [
        (event_count, event_count)
    ]

    run("compact", "silver_users")
    run("compact-month", "2024-01")
    run("expire", "2040-01-01")
    assert run("health", status=1).count("FAIL") == 3
    assert "silver_events" in run("replaced-folders")


def test_streaming_pipeline_from_envelopes_to_gold(run, warehouse, tmp_path):
    users_topic = str(tmp_path / "users")
    events_topic = str(tmp_path / "events")
    run("snapshot-users", "@source_users", "2024-04-08T00:00Z", users_topic)
    run("publish", "users", "@change_envelopes", users_topic)
    run(
        "publish",
        "events",
        "@change_envelopes",
        events_topic,
        "--include",
        "commerce.events",
    )
    run("lag", "events", events_topic, "--max-lag", "3", status=1)
    run("ingest", "events", events_topic, "--max-lag", "3")
    run("lag", "events", events_topic, "--max-lag", "3")
    run("run-all", users_topic, events_topic)
    run("monitor-topics", users_topic, events_topic)
    for table in ("lifetime", "enriched", "sessions"):
        run("keep-current", table, events_topic)

    expected_total = [(warehouse[tables.SILVER_EVENTS].read().count(),)]
    assert expected_total != [(0,)]
    for spec, count_expr in (
        (tables.GOLD_USER_ACTIVITY, "sum(event_count)"),
        (tables.GOLD_USER_LIFETIME, "sum(total_lifetime_events)"),
        (tables.GOLD_SESSION_METRICS, "sum(event_count)"),
        (tables.ENRICHED_EVENTS, "count(*)"),
    ):
        assert (
            collect_sorted_rows(warehouse[spec].current(), count_expr) == expected_total
        )
    assert "replayed" in run("replay", "users")


def test_bulk_edits(run, warehouse):
    run("import-users", "@source_users")
    for edit_kind in ("upsert", "update"):
        run("edit-users", edit_kind, "@user_edits")
    run("edit-users", "delete", "@user_edits", "--email-containing", "burner.test")
    users_df = warehouse[tables.SOURCE_USERS].read()
    assert users_df.count() == users_df.select("email").distinct().count() > 0
    assert users_df.filter("contains(email, 'burner.test')").isEmpty()


def test_reports_on_compacted_tables_equal_those_on_raw_input(
    spark, run, small_data, tmp_path
):
    run("load", "events", "@event_changes")
    run("load", "users", "@user_changes")
    run("compact", "silver_users")
    full_date_range = ("1970-01-01", "2040-01-01")
    queries_by_command = {
        ("report", "searches", *full_date_range): analytics.search_term_report,
        ("report", "products", *full_date_range): analytics.product_performance,
        ("user-report", "history"): layers.user_version_history,
        ("user-report", "linked-accounts"): analytics.linked_accounts,
    }
    for command, query in queries_by_command.items():
        run(*command, "--output", output_path := str(tmp_path / command[1]))
        assert_same_rows(
            collect_sorted_rows(spark.read.parquet(output_path)),
            collect_sorted_rows(query(spark, small_data)),
        )


def test_daily_report_output_is_not_truncated(run, caplog):
    assert "2024-12-31" in run("reconcile", "2021-01-01", "2024-12-31")
    assert "has_data" in run("profile", "2024-01-01", "2024-01-02")
    assert "No events on 2024-01-01, 2024-01-02" in caplog.text


def test_schema_evolution_export_backup_and_erasure(spark, run, tmp_path):
    run("ingest", "events", "@event_messages")
    run("load", "users", "@user_changes")
    run("refresh-users")
    run("add-event-field", "metadata_ab_bucket", "string", "@event_messages")
    backfill_check_query = (
        "SELECT count(*) > 0 AS is_filled FROM silver_events WHERE ab_bucket != ''"
    )
    run(
        "sql",
        backfill_check_query,
        "--output",
        str(tmp_path / "answer"),
        "--output-format",
        "json",
    )
    assert collect_sorted_rows(read_export(spark, str(tmp_path / "answer"))) == [
        (True,)
    ]
    run("back-up", str(tmp_path / "backup"))
    assert "rows_left_on_disk" in run("erase-deleted-users", status=1)
    assert (
        run("replaced-folders", "--grace-hours", "1") == "" != run("replaced-folders")
    )
