"""Date ranges, date filters and date spines."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from changewake.functions.times import Day, date_literal


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def build_date_spine(
    spark: SparkSession, days: Iterable[Day], date_col: str
) -> DataFrame:
    """Return one row per day, so that reports can include days with no activity."""
    date_literals = ", ".join(map(date_literal, days))
    return spark.sql(
        f"SELECT explode(cast(array({date_literals}) AS array<date>)) AS {date_col}"
    )


def filter_date_range(
    df: DataFrame,
    date_col: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Filter to an inclusive date range. On a partition column, this enables partition pruning."""
    if start_date is not None:
        df = df.filter(f"{date_col} >= {date_literal(start_date)}")
    if end_date is not None:
        df = df.filter(f"{date_col} <= {date_literal(end_date)}")
    return df


def filter_days(df: DataFrame, date_col: str, days: Iterable[Day]) -> DataFrame:
    """Filter to the given days. On a partition column, this enables partition pruning."""
    date_literals = ", ".join(map(date_literal, days))
    return df.filter(f"{date_col} IN ({date_literals})" if date_literals else "false")


def collect_distinct_days(df: DataFrame, date_expr: str) -> list[str]:
    """Collect the distinct dates as sorted strings. The date range bounds the size, not the row count."""
    days = df.selectExpr(f"{date_expr} AS day").distinct()
    return sorted(row[0] for row in days.selectExpr("string(day)").collect())
