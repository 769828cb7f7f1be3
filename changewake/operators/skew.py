"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# A key with fewer rows than this fits easily in one task, whatever its share of the data.
MIN_HOT_ROWS = 5_000

# Bounds on the task count used for skew handling, which also limits the number of hot keys.
_MIN_TASKS = 64
_MAX_TASKS = 2048

# Sketches are merged in this many groups first, so no single task has to merge all of them.
_MERGE_GROUPS = 128


def find_frequent_values(
    df: DataFrame, value: str, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``value`` making up at least ``min_share`` of its group, with ``estimate`` and ``total``.

    Runs in a single pass with a fixed-size sketch and shuffles no input rows. The estimation error
    is less than a third of ``min_share``.
    """
    max_frequent_values = math.ceil(1 / min_share)
    sketch_size = 12 * max_frequent_values
    partial_sketches = df.groupBy(
        *by, expr(f"spark_partition_id() % {_MERGE_GROUPS}")
    ).agg(
        expr(f"approx_top_k_accumulate({value}, {sketch_size}) AS sketch"),
        expr("count(*) AS total"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {2 * max_frequent_values}) AS top"
    # Group by a constant so that empty input yields no group, instead of a group without a sketch.
    return (
        partial_sketches.groupBy(*by, lit(True))
        .agg(expr(top_k_expr), expr("sum(total) AS total"))
        .selectExpr(*by, "inline(top) AS (value, estimate)", "total")
        .filter(f"estimate >= {min_share}D * total")
    )


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return hashes of the few ``key`` values with more rows than an average shuffle partition."""
    frequent_keys = find_frequent_values(
        df, f"xxhash64({key})", 1 / _get_bounded_task_count(df)
    )
    return [
        row.value for row in frequent_keys.collect() if row.estimate >= MIN_HOT_ROWS
    ]


def is_hot_key_expr(key: str, hot: Sequence[int]) -> str:
    """Return a SQL predicate that matches ``key`` against the hashes from `find_hot_keys`."""
    return (
        f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
        if hot
        else "false"
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, salting hot keys to spread them across tasks.

    Facts whose first join key is hot are salted, and only their lookup rows are replicated for every
    salt value. The salt is a hash of ``salt_cols`` and the row's input partition id: unlike a random
    salt it is deterministic across task retries, and it splits even identical rows.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass the result of `find_hot_keys`
    as ``hot`` when joining the same facts repeatedly. It affects load balance only, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )
    if dict(facts.dtypes)[on[0]] != dict(lookup.dtypes)[on[0]]:
        raise TypeError(
            f"{on[0]} needs the same type on both sides, or it hashes differently"
        )
    if hot is None:
        hot = find_hot_keys(facts, on[0])
    if not hot:
        return facts.join(lookup, list(on), how)

    salt_count_expr = (
        f"if({is_hot_key_expr(on[0], hot)}, {_get_bounded_task_count(facts)}, 1)"
    )
    salt_expr = (
        f"pmod(hash({', '.join(salt_cols)}, spark_partition_id()), {salt_count_expr})"
    )
    salted_facts = facts.selectExpr("*", f"{salt_expr} AS _lane")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _lane"
    )
    return salted_facts.join(replicated_lookup, [*on, "_lane"], how).drop("_lane")


def _get_bounded_task_count(df: DataFrame) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(shuffle_partitions, _MIN_TASKS), _MAX_TASKS)
