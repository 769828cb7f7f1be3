"""Parallel JDBC reads from a live database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from changewake.session import configure


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` range-partitioned on its integer ``key``, with one ``SELECT`` per connection.

    No locks are taken, so partitions may see different snapshots; the change log reconciles them.
    """
    options = {"fetchsize": "10000", **(properties or {})}
    reader = configure(spark).read
    bounds_query = (
        f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) extent"
    )
    min_key, max_key = reader.jdbc(url, bounds_query, properties=options).first()
    predicates = build_key_range_predicates(
        key, min_key or 0, max_key or 0, connections
    )
    return spark.read.jdbc(url, table, predicates=predicates, properties=options)


def build_key_range_predicates(
    key: str, min_key: int, max_key: int, num_ranges: int
) -> list[str]:
    """Build range predicates that cover every key exactly once.

    The first and last ranges are unbounded, so rows inserted after the bounds query are also read.
    """
    span = max_key - min_key + 1
    bounds = sorted(
        {min_key + span * i // num_ranges for i in range(1, num_ranges)} - {min_key}
    )
    starts = ["1 = 1", *(f"{key} >= {bound}" for bound in bounds)]
    ends = [*(f"{key} < {bound}" for bound in bounds), "1 = 1"]
    return [f"{start} AND {end}" for start, end in zip(starts, ends, strict=True)]
