"""Bulk forms of ``INSERT ... ON CONFLICT``, ``UPDATE`` and ``DELETE``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from changewake.functions.times import timestamp_literal


def upsert(
    target: DataFrame, source: DataFrame, on: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Insert ``source`` rows with new keys; for existing keys, update only ``update_cols``.

    The added column ``outcome`` is ``inserted``, ``touched`` or ``unchanged``. A duplicate key in
    ``source`` has no defined result, so it fails the job.
    """
    columns = target.columns
    row_struct = f"struct({', '.join(columns)})"
    incoming = source.groupBy(*on).agg(
        expr(
            f"if(count(*) = 1, first({row_struct}), raise_error('A key occurs twice in an upsert'))"
            " AS incoming"
        )
    )
    merged = target.selectExpr(*on, f"{row_struct} AS stored").join(
        incoming, list(on), "full"
    )

    def build_merge_expr(name: str) -> str:
        use_incoming = (
            "incoming IS NOT NULL" if name in update_cols else "stored IS NULL"
        )
        return f"if({use_incoming}, incoming.{name}, stored.{name}) AS {name}"

    return merged.selectExpr(
        *map(build_merge_expr, columns),
        "CASE WHEN stored IS NULL THEN 'inserted' WHEN incoming IS NULL THEN 'unchanged'"
        " ELSE 'touched' END AS outcome",
    )


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    touched_at: datetime | None = None,
) -> DataFrame:
    """Apply ``assignments`` to the matching rows, evaluating each against the pre-update values.

    If given, ``touched_at`` is written to ``updated_at`` on matching rows even if nothing else changes.
    """
    if touched_at is not None:
        assignments = {**assignments, "updated_at": expr(timestamp_literal(touched_at))}
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the matching rows. As in SQL, rows where the condition is null are kept."""
    return df.filter(~coalesce(condition, lit(False)))


def delete_matching(df: DataFrame, delete_requests: DataFrame, key: str) -> DataFrame:
    """Drop the rows whose ``key`` appears in ``delete_requests``. Null keys never match."""
    return df.join(delete_requests.select(key).distinct(), key, "left_anti").selectExpr(
        *df.columns
    )
