"""Landing directory readers and the reporting period shared by the predefined queries."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from changewake.layers.silver import event_facts, event_facts_for_types, user_versions
from changewake.operators.days import day_range
from changewake.schemas import Feed
from changewake.sources.inputs import get_input_path, read_input
from changewake.sources.topics import FolderTopic

# Daily reports have a row for each day of this quarter, including days with no data.
QUARTER_START = date(2024, 1, 1)
QUARTER_END = date(2024, 3, 31)
QUARTER_DAYS = day_range(QUARTER_START, QUARTER_END)

# Snapshot timestamps of the two source tables in the landing directory.
EVENT_DOCUMENTS_AS_OF = datetime(2024, 1, 1, tzinfo=UTC)
SOURCE_USERS_AS_OF = datetime(2024, 4, 11, tzinfo=UTC)

# Internal event table columns that the predefined queries exclude.
EVENT_INTERNAL_COLUMNS = ("appended_at", "_ingested_at", "_absent_numbers")

_TOPIC_DUMPS = {"users": "user_messages", "events": "event_messages"}


def read_events(spark: SparkSession, data_dir: str, *event_types: str) -> DataFrame:
    """Build silver events from the landed changes, optionally filtered to ``event_types``."""
    changes_df = read_input(spark, data_dir, "event_changes")
    return (
        event_facts_for_types(changes_df, event_types)
        if event_types
        else event_facts(changes_df)
    )


def read_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver user versions from the landed user changes."""
    return user_versions(read_input(spark, data_dir, "user_changes"))


def get_feed_topic(data_dir: str, feed: Feed) -> FolderTopic:
    """Return a topic backed by the feed's message dump in the landing directory."""
    return FolderTopic(get_input_path(data_dir, _TOPIC_DUMPS[feed.name]))
