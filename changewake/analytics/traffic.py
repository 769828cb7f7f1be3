"""Reports on devices, pages and searches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from changewake.functions.text import search_term
from changewake.operators.graph import page_rank
from changewake.operators.ordered import hot_key_bucket_expr, with_previous_value
from changewake.operators.ranking import top_k_per_group
from changewake.operators.sessions import SESSION_GAP
from changewake.operators.skew import find_hot_keys
from changewake.schemas import BLOCK_SIZE

_IS_PAGE_VIEW = "event_type = 'page_view' AND page != ''"


def device_breakdown(events: DataFrame) -> DataFrame:
    """Count daily events, users and purchases by device, operating system and browser."""
    return events.groupBy("event_date", "device", "os", "browser").agg(
        expr("count(*) AS event_count"),
        expr("count(DISTINCT user_id) AS unique_users"),
        expr("count_if(event_type = 'purchase') AS purchase_count"),
    )


def top_pages_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most viewed pages per day, breaking ties by ascending page name."""
    views = (
        events.filter(_IS_PAGE_VIEW)
        .groupBy("event_date", "page")
        .agg(
            expr("count(*) AS view_count"),
            expr("count(DISTINCT user_id) AS unique_users"),
        )
    )
    ranked = top_k_per_group(
        views, ["event_date"], [desc("view_count"), "page"], k, "page_rank"
    )
    return ranked.selectExpr(
        "event_date", "page_rank", "page", "view_count", "unique_users"
    )


def search_terms(events: DataFrame) -> DataFrame:
    """Aggregate search volume and zero-result searches per search term.

    Searches with a null result count are excluded from the zero-result count and the average.
    """
    return (
        events.filter("event_type = 'search' AND query RLIKE r'[^ \\t\\r\\n]'")
        .groupBy(expr(f"{search_term('query')} AS search_term"))
        .agg(
            expr("count(*) AS search_count"),
            expr("count(DISTINCT user_id) AS unique_users"),
            expr("count_if(results_count = 0) AS zero_result_count"),
            expr("avg(results_count) AS avg_results"),
        )
    )


def page_transitions(events: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count transitions between different pages viewed consecutively within ``max_gap``."""
    views = events.filter(_IS_PAGE_VIEW).selectExpr(
        "user_id",
        "unix_millis(event_timestamp) AS millis",
        "log_offset",
        "partition_id",
        "page",
    )
    hot_keys = find_hot_keys(views, "user_id")
    # Missing timestamps all default to the epoch, so split that bucket by offset to limit skew.
    bucket_expr = f"""
        struct({hot_key_bucket_expr(views, "user_id", "millis", hot_keys)} AS time, sign(millis) AS side,
            if(millis = 0, log_offset div {BLOCK_SIZE}, 0) AS block)"""
    transitions = with_previous_value(
        views.distinct(),
        keys=["user_id"],
        order=["millis", "log_offset", "partition_id"],
        stretch=bucket_expr,
        value="struct(page, millis)",
        name="before",
        hot=hot_keys,
    )
    gap_millis = max_gap // timedelta(milliseconds=1)
    return (
        transitions.filter(
            f"before.page != page AND millis - before.millis <= {gap_millis}"
        )
        .groupBy(expr("before.page AS source"), expr("page AS target"))
        .agg(expr("count(*) AS weight"))
    )


def page_navigation_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each viewed page in the user navigation graph. Scores sum to 1."""
    pages = events.filter(_IS_PAGE_VIEW).selectExpr("page AS node").distinct()
    return page_rank(pages, page_transitions(events), iterations).withColumnRenamed(
        "node", "page"
    )
