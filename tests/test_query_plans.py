"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re
from datetime import date
from functools import partial

import pytest

from changewake.analytics import queries as analytics
from changewake.capture import queries as capture
from changewake.landing import read_events, read_user_versions
from changewake.layers import queries as layers
from changewake.layers.gold import daily_metrics
from changewake.layers.silver import event_facts_on
from changewake.plans import loads
from changewake.quality import queries as quality
from changewake.quality.monitoring import Layers, build_verification_report
from changewake.sources.inputs import read_input
from changewake.streaming import user_lookup
from tests.building import make_event, make_input_df


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_daily_activity_prunes_columns_and_aggregates_before_join(
    spark, small_data, plan_of
):
    plan = plan_of(layers.daily_user_activity(spark, small_data))
    read_columns = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "metadata" not in read_columns and "created_at" not in read_columns
    assert plan.index("Join") < plan.index("partial_count")
    assert "Broadcast" not in plan


def test_date_filter_is_pushed_down_to_raw_scan(spark, small_data, plan_of):
    events_df = event_facts_on(
        read_input(spark, small_data, "event_changes"), [date(1970, 1, 2)]
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan_of(events_df))
    assert "GreaterThanOrEqual(event_timestamp,86400000)" in pushed_filters
    assert "LessThan(event_timestamp,172800000)" in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        analytics.order_revenue,
        analytics.top_pages_daily,
        analytics.search_term_report,
        analytics.abandoned_carts,
        analytics.campaign_attribution,
    ],
)
def test_event_type_filter_is_pushed_down_to_every_event_scan(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    scans = re.findall(r"event_changes.*PushedFilters: (.*), ReadSchema", plan)
    assert scans and all("event_type" in pushed_filters for pushed_filters in scans)


def test_daily_metrics_scans_events_once(spark, small_data, plan_of):
    metrics_df = daily_metrics(
        read_events(spark, small_data), read_user_versions(spark, small_data)
    )
    assert plan_of(metrics_df).count("event_changes.parquet") == 1


def test_verification_scans_each_input_once_and_matches_per_layer_report(
    spark, small_data, plan_of
):
    input_names = ("user_changes", "event_changes", "stored_activity")
    report_df = quality.layer_verification(spark, small_data)
    assert [plan_of(report_df).count(f"{name}.parquet") for name in input_names] == [
        1,
        1,
        1,
    ]
    input_dfs = (read_input(spark, small_data, name) for name in input_names)
    expected_df = build_verification_report(Layers.derived_from(*input_dfs))
    assert (report_df.dtypes, report_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


def test_user_state_is_partially_aggregated_before_single_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(layers.users_all(spark, small_data))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max_by")


def test_sessionization_aggregates_time_buckets_before_window(
    spark, small_data, plan_of
):
    plan = plan_of(layers.user_sessions(spark, small_data))
    assert plan.rindex("Window") < plan.index("partial_min")


def test_user_lookup_broadcasts_only_small_batches(
    spark, small_data, plan_of, monkeypatch
):
    batch_df = spark.range(3).toDF("user_id")
    read_versions = partial(read_user_versions, spark, small_data)
    assert "In(user_id, [0,1,2])" in plan_of(
        user_lookup.get_latest_user_states(batch_df, read_versions)
    )
    monkeypatch.setattr(user_lookup, "MAX_LISTED_USERS", 2)
    plan = plan_of(user_lookup.get_latest_user_states(batch_df, read_versions))
    assert plan.index("partial_max_by") < plan.index("BroadcastHashJoin")
    monkeypatch.setattr(user_lookup, "MAX_BROADCAST_USERS", 2)
    assert "Broadcast" not in plan_of(
        user_lookup.get_latest_user_states(batch_df, read_versions)
    )


def test_purchase_funnel_reuses_exchange(spark, medium_data, plan_of):
    funnel_df = analytics.purchase_funnel(spark, medium_data)
    funnel_df.collect()
    assert "ReusedExchange" in plan_of(funnel_df)


def test_top_n_query_avoids_global_sort(spark, small_data, plan_of):
    plan = plan_of(layers.recent_events(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("query", "parses"),
    [(capture.decode_event_messages, 2), (quality.validate_event_documents, 1)],
)
def test_json_parsing_runs_in_jvm_and_is_not_duplicated(
    spark, small_data, plan_of, query, parses
):
    """The decoder's second parse is the one that only broken messages reach."""
    plan = plan_of(query(spark, small_data))
    (parse_node,) = (node for node in plan.splitlines() if "from_json(" in node)
    assert parse_node.count("from_json(") == parses
    assert "Python" not in plan and "Exchange" not in plan


def test_date_range_read_prunes_partitions_and_pushes_down_filters(
    spark, warehouse, plan_of
):
    rows = [
        make_event(user_id, "click", f"2024-01-0{day}", product_id="p")
        for day in (1, 2, 3)
        for user_id in (0, 1)
    ]
    loads.load_events(warehouse, make_input_df(spark, "event_changes", rows))
    events_df = loads.read_events_in_range(
        warehouse, date(2024, 1, 2), date(2024, 1, 2), "click", 0, "p"
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan_of(events_df))
    assert events_df.count() == 1
    assert [
        re.search(r"event_date=([\d-]+)", path)[1] for path in events_df.inputFiles()
    ] == ["2024-01-02"]
    for condition in ("event_type,click", "user_id,0", "product_id,p"):
        assert f"EqualTo({condition})" in pushed_filters
