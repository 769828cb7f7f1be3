"""Predefined e-commerce reports that read from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changewake.analytics import audience, commerce, traffic
from changewake.landing import QUARTER_DAYS, read_events, read_user_versions
from changewake.sources.inputs import read_input


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated orders and revenue by day and payment method."""
    return commerce.order_revenue(read_events(spark, data_dir, "purchase"))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, cart activity and purchases per product."""
    return commerce.product_performance(read_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products left in each user's cart since their last purchase."""
    events = read_events(spark, data_dir, "add_to_cart", "remove_from_cart", "purchase")
    return commerce.abandoned_carts(events)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each step of the ordered funnel: page view, add to cart, purchase."""
    return commerce.purchase_funnel(read_events(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute signups, buyers and revenue to each referrer and campaign."""
    return commerce.campaign_attribution(
        read_events(spark, data_dir, "signup", "purchase")
    )


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic and purchases by device, operating system and browser."""
    return traffic.device_breakdown(read_events(spark, data_dir))


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per day."""
    return traffic.top_pages_daily(read_events(spark, data_dir, "page_view"))


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search volume and zero-result searches per search term."""
    return traffic.search_terms(read_events(spark, data_dir, "search"))


def page_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page in the user navigation graph."""
    return traffic.page_navigation_rank(read_events(spark, data_dir, "page_view"))


def daily_event_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct event types per user and day."""
    return audience.daily_event_variety(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per day and over the trailing 7 and 30 days."""
    return audience.rolling_active_users(read_events(spark, data_dir), QUARTER_DAYS)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each weekly signup cohort."""
    signups = audience.signup_dates(read_input(spark, data_dir, "user_changes"))
    return audience.signup_cohort_retention(read_events(spark, data_dir), signups)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share email addresses to detect repeat registrations."""
    return audience.linked_accounts(read_user_versions(spark, data_dir))
