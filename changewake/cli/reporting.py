"""Commands that run reports and models on the silver tables."""

from __future__ import annotations

from datetime import date

from changewake.analytics import audience, commerce, traffic
from changewake.cli.commands import (
    FIRST_DAY_ARG,
    LAST_DAY_ARG,
    MONTH_ARG,
    OUTPUT_ARG,
    CommandGroup,
    argument,
    show_or_write,
)
from changewake.layers import history
from changewake.layers.gold import session_durations
from changewake.layers.silver import stored_event_facts
from changewake.models import propensity, recommendations, segments
from changewake.models.periods import Horizon
from changewake.operators.days import month_end
from changewake.plans.loads import read_all_user_versions, read_events_in_range
from changewake.plans.summaries import report_model_quality
from changewake.quality import audits, estimates, monitoring
from changewake.warehouse import Warehouse

commands = CommandGroup()

EVENT_REPORTS = {
    "abandoned-carts": commerce.abandoned_carts,
    "campaigns": commerce.campaign_attribution,
    "devices": traffic.device_breakdown,
    "event-variety": audience.daily_event_variety,
    "frequent-keys": estimates.frequent_keys,
    "funnel": commerce.purchase_funnel,
    "late-events": audits.late_event_impact,
    "orders": commerce.order_revenue,
    "page-rank": traffic.page_navigation_rank,
    "products": commerce.product_performance,
    "searches": traffic.search_terms,
    "segments": segments.user_segments,
    "sessions": session_durations,
    "top-pages": traffic.top_pages_daily,
}
EVENT_USER_REPORTS = {
    "as-of": history.events_with_user_as_of,
    "orphans": audits.orphan_events,
}
USER_REPORTS = {
    "history": history.user_version_history,
    "linked-accounts": audience.linked_accounts,
    "summary": monitoring.user_state_summary,
}
MODELS = {
    "churn": propensity.predict_churn,
    "purchase": propensity.predict_purchase,
    "recommendations": recommendations.recommend_products,
}


@commands.add(
    argument("name", "the report", choices=[*EVENT_REPORTS, *EVENT_USER_REPORTS]),
    FIRST_DAY_ARG,
    LAST_DAY_ARG,
    OUTPUT_ARG,
)
def report(
    warehouse: Warehouse, name: str, first: date, last: date, output: str | None
) -> None:
    """Run a report on silver events for a date range."""
    events_df = stored_event_facts(read_events_in_range(warehouse, first, last))
    if name in EVENT_REPORTS:
        show_or_write(EVENT_REPORTS[name](events_df), output)
    else:
        show_or_write(
            EVENT_USER_REPORTS[name](events_df, read_all_user_versions(warehouse)),
            output,
        )


@commands.add(argument("name", "the report", choices=list(USER_REPORTS)), OUTPUT_ARG)
def user_report(warehouse: Warehouse, name: str, output: str | None) -> None:
    """Run a report on the full user version history."""
    show_or_write(USER_REPORTS[name](read_all_user_versions(warehouse)), output)


@commands.add(
    argument("model", "what to predict", choices=list(MODELS)),
    FIRST_DAY_ARG,
    MONTH_ARG,
    OUTPUT_ARG,
)
def predict(
    warehouse: Warehouse, model: str, first: date, month: date, output: str | None
) -> None:
    """Train from the start date up to a month, predict that month and record quality metrics."""
    events_df = stored_event_facts(
        read_events_in_range(warehouse, first, month_end(month))
    )
    forecast = MODELS[model](events_df, Horizon(first, month))
    report_model_quality(warehouse, model, forecast.quality)
    show_or_write(forecast.predictions, output)
    print(forecast.quality)
