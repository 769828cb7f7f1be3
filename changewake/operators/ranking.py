"""Sorted listings and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number


def get_most_recent(
    df: DataFrame, time_col: str, k: int, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most recent rows, numbered from 1 in ``recency_rank``.

    Each task keeps only its local top ``k``, which avoids a global sort.
    """
    newest_first = [desc(name) for name in (time_col, *tiebreak_cols)]
    rank = row_number().over(Window.orderBy(*newest_first))
    return df.orderBy(*newest_first).limit(k).select(rank.alias("recency_rank"), "*")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {k}")


def list_rows(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], k: int | None = None
) -> DataFrame:
    """Select ``columns`` sorted by ``order_by``, optionally limited to the first ``k`` rows."""
    sorted_df = df.orderBy(*order_by).selectExpr(*columns)
    return sorted_df if k is None else sorted_df.limit(k)
