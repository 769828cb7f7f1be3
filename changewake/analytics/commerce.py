"""Reports on carts, orders, products and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from changewake.functions.numbers import (
    to_money,
    overflow_amount,
    sum_money,
    sum_money_parts,
)
from changewake.operators.keyed import get_latest_attributes
from changewake.operators.shaping import full_outer_join_summaries
from changewake.operators.skew import salted_join
from changewake.session import materialize

_PRODUCT_EVENT_TYPES = ("click", "add_to_cart", "remove_from_cart", "purchase")


def order_revenue(events: DataFrame) -> DataFrame:
    """Aggregate daily orders, items and revenue by payment method.

    Orders are deduplicated by ID. An update takes precedence over the original record, even if the
    original is redelivered later.
    """
    purchases = events.filter("event_type = 'purchase' AND order_id != ''")
    orders = get_latest_attributes(
        purchases,
        ["order_id"],
        ["event_date", "payment_method", "items", "total"],
        ["cdc_operation = 'UPDATE'", "log_offset", "partition_id"],
    )
    return orders.groupBy(expr("event_date AS order_date"), "payment_method").agg(
        expr("count(*) AS order_count"),
        expr("coalesce(sum(items), 0) AS item_count"),
        expr(f"{sum_money('total')} AS revenue"),
    )


def product_performance(events: DataFrame) -> DataFrame:
    """Aggregate clicks, cart activity, purchases and unique users per product."""
    added_qty = "if(event_type = 'add_to_cart', quantity, NULL)"
    cart_value = sum_money_parts(
        f"{added_qty} * {to_money('price')}",
        f"{added_qty} * {overflow_amount('price')}",
    )
    return (
        events.filter("product_id != ''")
        .groupBy("product_id")
        .agg(
            *(
                expr(f"count_if(event_type = '{event_type}') AS {event_type}_count")
                for event_type in _PRODUCT_EVENT_TYPES
            ),
            expr("count(DISTINCT user_id) AS unique_users"),
            expr(f"sum({added_qty}) AS units_added"),
            expr(f"{cart_value} AS cart_value"),
        )
        .fillna(0)
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return the products added to each user's cart since their last purchase and not removed."""
    last_purchases = (
        events.filter("event_type = 'purchase'")
        .groupBy("user_id")
        .agg(expr("max(event_timestamp) AS emptied_at"))
    )
    cart_events = events.filter(
        "event_type IN ('add_to_cart', 'remove_from_cart') AND product_id != ''"
    ).selectExpr(
        "user_id",
        "product_id",
        "event_timestamp",
        "quantity",
        "event_type = 'add_to_cart' AS adds",
    )
    return (
        salted_join(
            cart_events,
            last_purchases,
            ["user_id"],
            ["product_id", "event_timestamp"],
            "left",
        )
        .filter("emptied_at IS NULL OR event_timestamp > emptied_at")
        .groupBy("user_id", "product_id")
        .agg(
            expr("sum(if(adds, 1L, -1L) * quantity) AS units_left"),
            expr("max(event_timestamp) FILTER (WHERE adds) AS last_added_at"),
        )
        .filter("units_left > 0 AND last_added_at IS NOT NULL")
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count daily users at each step of the ordered funnel: page view, add to cart, purchase.

    A user converts if and only if a cart add falls strictly between their first view and last
    purchase, so no per-user sort is needed. Checking the last add is usually enough; earlier adds
    are checked only for users whose last add is at or after their last purchase.
    """
    user_days = events.groupBy("user_id", "event_date").agg(
        expr(
            "min(event_timestamp) FILTER (WHERE event_type = 'page_view') AS first_view"
        ),
        expr(
            "max(event_timestamp) FILTER (WHERE event_type = 'add_to_cart') AS last_add"
        ),
        expr(
            "max(event_timestamp) FILTER (WHERE event_type = 'purchase') AS last_purchase"
        ),
    )
    funnel_counts = user_days.groupBy("event_date").agg(
        expr("count(*) AS active_users"),
        expr("count(first_view) AS viewers"),
        expr("count_if(last_add > first_view) AS cart_users"),
        expr("count_if(last_add > first_view AND last_add < last_purchase) AS buyers"),
    )
    cart_adds = events.filter("event_type = 'add_to_cart'").selectExpr(
        "user_id", "event_date", "event_timestamp AS added_at"
    )
    candidate_buyers = user_days.filter(
        "last_add >= last_purchase AND last_purchase > first_view"
    )
    additional_buyers = (
        salted_join(
            cart_adds, candidate_buyers, ["user_id", "event_date"], ["added_at"]
        )
        .filter("added_at > first_view AND added_at < last_purchase")
        .groupBy("event_date")
        .agg(expr("count(DISTINCT user_id) AS further_buyers"))
    )
    return (
        full_outer_join_summaries([funnel_counts, additional_buyers], ["event_date"])
        .withColumn("buyers", expr("buyers + coalesce(further_buyers, 0)"))
        .drop("further_buyers")
    )


def campaign_attribution(events: DataFrame) -> DataFrame:
    """Aggregate signups, buyers and post-signup revenue by first-signup referrer and campaign."""
    first_signup = """
        min_by(struct(referrer, campaign, event_timestamp AS signed_up_at),
            struct(event_timestamp, log_offset, partition_id)) AS signup"""
    signups = materialize(
        events.filter("event_type = 'signup'")
        .groupBy("user_id")
        .agg(expr(first_signup))
        .selectExpr("user_id", "signup.*")
    )
    purchases = events.filter("event_type = 'purchase'").selectExpr(
        "user_id", "event_timestamp", "total"
    )
    sales = (
        salted_join(purchases, signups, ["user_id"], ["event_timestamp"])
        .filter("event_timestamp >= signed_up_at")
        .groupBy("referrer", "campaign")
        .agg(
            expr("count(DISTINCT user_id) AS buyers"),
            expr("count(*) AS purchase_count"),
            expr(f"{sum_money('total')} AS revenue"),
        )
    )
    signup_counts = signups.groupBy("referrer", "campaign").agg(
        expr("count(*) AS signups")
    )
    return full_outer_join_summaries(
        [signup_counts, sales], ["referrer", "campaign"]
    ).fillna(0)
