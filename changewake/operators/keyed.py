"""Deduplication of versioned tables to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_latest_attributes(
    versions: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return one row per key, with the ``attributes`` of its latest version according to ``order_by``.

    The attributes are aggregated as one struct, so a tie never mixes values from two rows. With
    map-side aggregation, even a key with many versions shuffles only one row per task.
    """
    latest_expr = f"max_by(struct({', '.join(attributes)}), struct({', '.join(order_by)})) AS newest"
    return versions.groupBy(*keys).agg(expr(latest_expr)).selectExpr(*keys, "newest.*")


def latest_by_key(
    versions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key according to ``order_by``."""
    columns = versions.columns
    attributes = [name for name in columns if name not in keys]
    return get_latest_attributes(versions, keys, attributes, order_by).selectExpr(
        *columns
    )
