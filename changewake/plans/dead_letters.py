"""Setting broken messages aside, and bringing them back once they are repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changewake.capture.messages import (
    decode_changes,
    repair_numbers,
    split_dead_letters,
)
from changewake.plans.loads import load_events, load_users
from changewake.schemas import POSITION_SCHEMA, USERS, Feed
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import (
    DEAD_LETTERS,
    REPAIRED_DEAD_LETTERS,
    SILVER_EVENTS,
    SILVER_USERS,
)


def quarantine(warehouse: Warehouse, messages: DataFrame, feed: Feed) -> None:
    """Add the broken messages to the feed's dead letters, except those that are already there."""
    table = warehouse[DEAD_LETTERS[feed.name]]
    _, malformed = split_dead_letters(
        decode_changes(messages, feed.numeric_fields), feed
    )
    table.append(malformed.join(table.read(), list(POSITION_SCHEMA), "left_anti"))


def replay(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Repair dead letters that only have malformed numbers and load them into bronze and silver.

    Messages keep their topic position, so a repaired old change never overwrites a newer one.
    Repairs are persisted first and loaded from storage, so each is replayed exactly once, even
    after a restart. Returns the messages repaired in this run.
    """
    repairs_table = warehouse[REPAIRED_DEAD_LETTERS]
    silver_spec, load = (
        (SILVER_USERS, load_users) if feed == USERS else (SILVER_EVENTS, load_events)
    )
    batch = (
        warehouse[silver_spec].latest_commit().next_batch(get_replay_stream_id(feed))
    )

    dead_letters = warehouse[DEAD_LETTERS[feed.name]].read()
    pending = dead_letters.join(
        repairs_table.read([feed.name]), list(POSITION_SCHEMA), "left_anti"
    )
    repaired = repair_numbers(pending, feed).selectExpr("*", f"'{feed.name}' AS feed")
    stored_repairs = repairs_table.append(repaired, batch)
    load(warehouse, decode_changes(stored_repairs, feed.fields), batch)
    return stored_repairs


def get_replay_stream_id(feed: Feed) -> str:
    """Return the stream ID that tables use to track a feed's replay batches."""
    return f"replay-{feed.name}"
