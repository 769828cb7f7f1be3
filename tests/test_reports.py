"""Tests for reports, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from changewake.analytics import audience, commerce
from changewake.layers import gold, history
from changewake.operators.ordered import range_bucket_expr
from changewake.quality import audits
from changewake.quality.feeds import find_offset_gaps
from tests.building import (
    DAY_MS,
    make_event,
    make_events_df,
    make_df,
    make_input_df,
    user,
    make_user_versions_df,
)
from tests.comparing import collect_sorted_rows

EPOCH_DATE = date(1970, 1, 1)


def test_order_revenue_deduplicates_orders_and_prefers_update_over_redelivery(spark):
    def make_order(order_id, total, items=None, **fields):
        return make_event(
            1, "purchase", 0, order_id=order_id, total=total, items=items, **fields
        )

    rows = [
        make_order("a", 10.0, 1),
        make_order("a", 12.005, 2, __op="u"),
        make_order("a", 10.0, 1),
    ]
    rows += [
        make_order("b", None),
        make_order(None, 99.0),
        make_order("c", 1e25, 1, payment_method="card"),
    ]
    assert collect_sorted_rows(commerce.order_revenue(make_events_df(spark, rows))) == [
        (EPOCH_DATE, "", 2, 2, 12.01),
        (EPOCH_DATE, "card", 1, 1, 1e25),
    ]


def test_revenue_includes_amounts_that_overflow_cent_precision(spark):
    totals = [(1, 1e25), (1, 0.5), (2, 1e300), (2, -1e300), (2, 0.25), (3, 9.999e24)]
    events_df = make_events_df(
        spark,
        [make_event(n, "purchase", n * DAY_MS, total=total) for n, total in totals],
    )
    expected = [(0.25,), (9.999e24,), (1e25,)]
    for summarize in (gold.user_lifetime, gold.daily_metrics):
        assert (
            collect_sorted_rows(
                summarize(events_df, make_user_versions_df(spark, [])), "total_revenue"
            )
            == expected
        )


def test_product_performance_computes_value_from_add_to_cart_events(spark):
    rows = [
        make_event(1, "add_to_cart", 0, product_id="p", quantity=2, price=1.005),
        make_event(1, "add_to_cart", 0, product_id="p", quantity=3),
        make_event(2, "remove_from_cart", 0, product_id="p", quantity=9, price=9.0),
        make_event(2, "click", 0, product_id="q"),
        make_event(3, "click", 0),
    ]
    assert collect_sorted_rows(
        commerce.product_performance(make_events_df(spark, rows))
    ) == [
        ("p", 0, 2, 1, 0, 2, 5, 2.02),
        ("q", 1, 0, 0, 0, 1, 0, 0.0),
    ]


def test_abandoned_carts_include_only_events_after_last_purchase(spark):
    def make_cart_event(user_id, action, ts, product_id, quantity):
        return make_event(
            user_id, f"{action}_cart", ts, product_id=product_id, quantity=quantity
        )

    rows = [
        make_cart_event(1, "add_to", 5, "old", 1),
        make_event(1, "purchase", 5),
        make_cart_event(1, "add_to", 6, "p", 3),
    ]
    rows += [
        make_cart_event(1, "remove_from", 7, "p", 1),
        make_cart_event(2, "add_to", 1, "p", 1),
    ]
    rows += [
        make_cart_event(2, "add_to", 2, "q", 1),
        make_cart_event(2, "remove_from", 3, "q", 1),
    ]
    carts_df = commerce.abandoned_carts(make_events_df(spark, rows))
    columns = ("user_id", "product_id", "units_left", "unix_millis(last_added_at)")
    assert collect_sorted_rows(carts_df, *columns) == [(1, "p", 2, 6), (2, "p", 1, 1)]


def test_purchase_funnel_requires_steps_in_order(spark):
    event_types = {"v": "page_view", "a": "add_to_cart", "p": "purchase"}
    paths = ["vap", "vapa", "vpa", "avp", "ap"]
    rows = [
        make_event(user_id, event_types[step], ts)
        for user_id, path in enumerate(paths)
        for ts, step in enumerate(path)
    ]
    assert collect_sorted_rows(
        commerce.purchase_funnel(make_events_df(spark, rows))
    ) == [(EPOCH_DATE, 5, 4, 3, 2)]


def test_campaign_attribution_counts_purchases_at_or_after_first_signup(spark):
    rows = [
        make_event(1, "signup", 5, campaign="spring"),
        make_event(1, "signup", 6, campaign="summer"),
    ]
    rows += [
        make_event(1, "purchase", ts, total=total)
        for ts, total in ((4, 100.0), (5, 1.5), (9, 2.0))
    ]
    rows += [
        make_event(2, "signup", 5, campaign="spring"),
        make_event(3, "purchase", 5, total=7.0),
    ]
    report_df = commerce.campaign_attribution(make_events_df(spark, rows))
    assert collect_sorted_rows(report_df) == [("", "spring", 2, 1, 2, 3.5)]


def test_daily_user_base_tracks_deletes_and_restores(spark):
    rows = [
        user(1, -DAY_MS),
        user(2, 0),
        user(1, DAY_MS, "d"),
        user(2, DAY_MS, "d"),
        user(2, DAY_MS + 1),
    ]
    rows += [user(1, 3 * DAY_MS), user(3, 4 * DAY_MS)]
    user_base_df = history.daily_user_base(
        make_user_versions_df(spark, rows), EPOCH_DATE, date(1970, 1, 4)
    )
    assert [row[1:] for row in collect_sorted_rows(user_base_df)] == [
        (2, 2, 0),
        (2, 1, 1),
        (2, 1, 1),
        (2, 2, 0),
    ]


def test_rolling_active_users_counts_distinct_users_per_window(spark):
    visits = [(1, 0), (1, 0), (1, 3), (2, 0), (3, 7)]
    events_df = make_events_df(
        spark, [make_event(user_id, "click", day * DAY_MS) for user_id, day in visits]
    )
    days = [date(1970, 1, day) for day in (7, 30, 31)]
    counts = collect_sorted_rows(audience.rolling_active_users(events_df, days))
    assert [(day.day, *user_counts) for day, *user_counts in counts] == [
        (1, 2, 2, 2),
        (4, 1, 2, 2),
        (7, 0, 2, 2),
        (8, 1, 2, 3),
        (30, 0, 0, 3),
        (31, 0, 0, 2),
    ]


def test_cohort_retention_counts_inactive_members_and_excludes_pre_cohort_visits(spark):
    monday = date(1970, 1, 5)
    signups_df = make_df(
        spark, "user_id bigint, signup_date date", [(1, monday), (2, date(1970, 1, 11))]
    )
    visits = [(1, 3), (1, 4), (1, 10), (1, 18), (2, 24), (3, 4)]
    events_df = make_events_df(
        spark, [make_event(user_id, "click", day * DAY_MS) for user_id, day in visits]
    )
    assert collect_sorted_rows(
        audience.signup_cohort_retention(events_df, signups_df)
    ) == [
        (monday, 0, 2, 1, 0.5),
        (monday, 2, 2, 2, 1.0),
    ]


def test_offset_gaps_are_counted_within_and_across_bitmap_words(spark):
    offsets = [("events", 0, offset) for offset in (1, 1, 2, 5, 63, 64, 10**9)]
    gaps_df = find_offset_gaps(
        make_df(spark, "feed string, partition_id bigint, log_offset bigint", offsets)
    )
    columns = (
        "row_count",
        "repeated_rows",
        "gap_count",
        "missing_offsets",
        "longest_gap",
    )
    assert collect_sorted_rows(gaps_df, *columns) == [(7, 1, 3, 10**9 - 6, 10**9 - 65)]


def test_range_buckets_are_small_and_ordered_for_shared_prefixes_and_dense_timestamps(
    spark,
):
    df = spark.range(20_000).selectExpr(
        "concat('product-', id) AS name", "1705312800000 + id AS at"
    )
    for column in df.columns:
        buckets = [
            bucket
            for _, bucket in collect_sorted_rows(
                df, column, range_bucket_expr(df, column)
            )
        ]
        assert buckets == sorted(buckets)
        assert max(map(buckets.count, set(buckets))) < 1000


def test_duplicate_audit_scales_partitions_with_event_count(spark, monkeypatch):
    monkeypatch.setattr(audits, "EVENTS_PER_TASK", 100, raising=False)
    for num_event_ids in (100, 1000):
        rows = [
            make_event(
                1,
                "click",
                0,
                event_id=f"e{n // 2}",
                _id=f"d{n}",
                log_offset=n,
                __op="cu"[n % 2],
            )
            for n in range(2 * num_event_ids)
        ]
        duplicates_df = audits.find_duplicate_events(
            make_input_df(spark, "event_changes", rows + rows[::2])
        )
        counts = collect_sorted_rows(
            duplicates_df, "copies", "messages", "documents", "update_messages"
        )
        assert counts == [(3, 2, 2, 1)] * num_event_ids
        by_partition = duplicates_df.selectExpr(
            "spark_partition_id() AS task", "copies"
        ).groupBy("task")
        assert (
            max(event_count for _, event_count in by_partition.sum("copies").collect())
            <= 200
        )
