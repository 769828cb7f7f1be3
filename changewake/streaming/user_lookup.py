"""Look up a micro-batch's users in a user table that may be changing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from changewake.layers.gold import USER_ATTRIBUTES
from changewake.layers.silver import get_latest_users

VersionReader = Callable[[], DataFrame]
"""Returns the silver user versions as of the call, e.g. ``warehouse[SILVER_USERS].read``."""

# Maximum number of IDs to push down to the Parquet reader, which skips non-matching pages.
MAX_LISTED_USERS = 500
# Maximum number of IDs (8 bytes each) to broadcast.
MAX_BROADCAST_USERS = 2_000_000


def build_user_filter(batch_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a scan-time filter that keeps at least the users in ``batch_df``.

    Small batches use a broadcast semi join to avoid shuffling the table, and very small ones use
    predicate pushdown to skip most of it. For large batches the filter is a no-op.
    """
    user_ids = batch_df.select("user_id")
    id_count = user_ids.count()
    if id_count > MAX_BROADCAST_USERS:
        return lambda df: df
    if id_count > MAX_LISTED_USERS:
        return lambda df: df.join(broadcast(user_ids), "user_id", "left_semi")
    id_literals = (
        ", ".join(sorted({f"{row.user_id}L" for row in user_ids.collect()})) or "NULL"
    )
    return lambda df: df.filter(f"user_id IN ({id_literals})")


def get_latest_user_states(
    batch_df: DataFrame, read_versions: VersionReader
) -> DataFrame:
    """Return the latest name, email and delete flag for at least the users in ``batch_df``."""
    return get_latest_users(
        build_user_filter(batch_df)(read_versions()), USER_ATTRIBUTES
    )
