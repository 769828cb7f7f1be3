"""Streaming enrichment of events with current user attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changewake.layers.gold import USER_ATTRIBUTES, USER_CONTEXT
from changewake.operators.skew import salted_join
from changewake.plans.maintenance import merge_small_loads
from changewake.schemas import POSITION_SCHEMA
from changewake.sources.table import Batch
from changewake.streaming import runner
from changewake.streaming.user_lookup import VersionReader, get_latest_user_states
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import ENRICHED_EVENTS


def enrich_events(events: DataFrame, user_states: DataFrame) -> DataFrame:
    """Add name, email and active flag to every event, salting the join to handle user skew."""
    user_attributes = user_states.selectExpr("user_id", *USER_ATTRIBUTES)
    joined_df = salted_join(
        events, user_attributes, ["user_id"], list(POSITION_SCHEMA), "left"
    )
    return joined_df.selectExpr(*events.columns, *USER_CONTEXT)


def stream_event_enrichment(
    events: DataFrame,
    read_versions: VersionReader,
    warehouse: Warehouse,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each event to the enriched table, with its user's state at processing time."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        enriched_df = enrich_events(
            batch_df, get_latest_user_states(batch_df, read_versions)
        )
        warehouse[ENRICHED_EVENTS].append(enriched_df, batch)
        merge_small_loads(warehouse[ENRICHED_EVENTS])

    event_cols = [name for name in events.columns if name in ENRICHED_EVENTS.columns]
    return runner.start(
        events.selectExpr(*event_cols),
        write_batch,
        checkpoint or warehouse.checkpoint_of("event_enrichment"),
        interval,
    )
