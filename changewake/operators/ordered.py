"""Skew-safe window operations and as-of joins that avoid sorting a key's whole history in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, row_number, xxhash64

from changewake.functions.text import quoted
from changewake.functions.times import HOUR_MILLIS
from changewake.operators.keyed import get_latest_attributes
from changewake.operators.shaping import union_by_name
from changewake.operators.skew import find_hot_keys, is_hot_key_expr, salted_join
from changewake.session import run_concurrently

_NUM_RANGES = 256


def range_bucket_expr(df: DataFrame, value: str) -> str:
    """Return an expression, non-decreasing in ``value``, that splits ``df`` into roughly equal buckets.

    ``value`` is a string or integer column. The boundaries come from a fixed-size sample, so the
    buckets are narrower where the data is dense.
    """
    sample = (
        df.select(value)
        .dropna()
        .orderBy(xxhash64(value))
        .limit(_NUM_RANGES - 1)
        .collect()
    )
    bounds = sorted({row[0] for row in sample})
    bound_literals = ", ".join(
        quoted(bound) if isinstance(bound, str) else f"{bound}L" for bound in bounds
    )
    search_steps = ", ".join(
        str(_NUM_RANGES >> shift) for shift in range(1, _NUM_RANGES.bit_length())
    )
    return f"""
        aggregate(array({search_steps}), 0, (passed, step) ->
            if(get(array({bound_literals}), passed + step - 1) <= {value}, passed + step, passed))"""


def hot_key_bucket_expr(
    df: DataFrame, key: str, millis_col: str, hot: Sequence[int]
) -> str:
    """Return a bucket expression (``stretch``) for the ``hot`` keys: hourly, subdivided during bursts."""
    range_bucket = (
        range_bucket_expr(df.filter(is_hot_key_expr(key, hot)), millis_col)
        if hot
        else "0"
    )
    return f"({millis_col} div {HOUR_MILLIS} + {range_bucket})"


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: str,
    value: str,
    name: str,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Add the column ``name`` with the last non-null ``value`` from the key's preceding rows.

    A window partitioned only by key would sort a hot key in one task. Instead, rows are bucketed by
    ``stretch``, an expression that is non-decreasing in ``order``, such as the hour of a timestamp.
    A small window over one row per bucket finds each bucket's initial value, and the buckets are then
    sorted independently. If ``hot`` is given, only those values of the first key are bucketed.

    ``order`` must be unique within a key. Negate it and ``stretch`` to get the next value instead.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    across_buckets = Window.partitionBy(*keys).orderBy("_stretch")
    within_bucket = Window.partitionBy(*keys, "_stretch").orderBy(
        "_is_row", *map(expr, order)
    )

    is_bucketed = "true" if hot is None else is_hot_key_expr(keys[0], hot)
    bucketed = df.selectExpr(
        "*",
        f"if({is_bucketed}, {stretch}, NULL) AS _stretch",
        f"{value} AS _value",
        "true AS _is_row",
    )
    last_value_expr = f"max_by(_value, if(_value IS NULL, NULL, struct({', '.join(order)}))) AS _value"
    initial_values = (
        bucketed.filter(is_bucketed)
        .groupBy(*keys, "_stretch")
        .agg(expr(last_value_expr), expr("false AS _is_row"))
        .withColumn(
            "_value",
            last("_value", True).over(across_buckets.rowsBetween(*preceding_frame)),
        )
    )
    return (
        union_by_name([bucketed, initial_values])
        .withColumn(
            name, last("_value", True).over(within_bucket.rowsBetween(*preceding_frame))
        )
        .filter("_is_row")
        .drop("_stretch", "_value", "_is_row")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], stretch: str, name: str
) -> DataFrame:
    """Number each key's rows from 1 by bucket (``stretch``), then ``order``, sorting buckets independently."""
    within_bucket = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    across_buckets = Window.partitionBy(*keys).orderBy("_stretch")
    bucketed = df.selectExpr("*", f"{stretch} AS _stretch")
    bucket_offsets = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(expr("count(*) AS _size"))
        .select(
            *keys,
            "_stretch",
            (F.sum("_size").over(across_buckets) - col("_size")).alias("_start"),
        )
    )
    return (
        bucketed.join(bucket_offsets, [*keys, "_stretch"])
        .withColumn(name, col("_start") + row_number().over(within_bucket))
        .drop("_stretch", "_start")
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    order: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Enrich each fact with the ``attributes`` of its key's latest version at or before its timestamp.

    ``fact_time`` and the first element of ``order`` are epoch milliseconds; the rest of ``order``
    breaks ties between versions. Facts without a matching version get nulls.

    Instead of a range join, facts and versions are unioned and forward-filled per key, in hourly
    buckets if the key is hot. If even one such bucket is too large for a task, only its distinct
    timestamps are forward-filled, and the result is equi-joined back to its facts.
    """
    hour_expr = f"_millis div {HOUR_MILLIS}"
    timestamped_facts = facts.selectExpr("*", f"{fact_time} AS _millis")
    changes = get_latest_attributes(
        versions.selectExpr("*", f"{order[0]} AS _millis").filter(f"{key} IS NOT NULL"),
        [key, "_millis"],
        attributes,
        order,
    ).selectExpr(key, "_millis", f"struct({', '.join(attributes)}) AS _change")
    hot_keys, hot_buckets = run_concurrently(
        facts.sparkSession,
        lambda: find_hot_keys(facts.select(key).union(versions.select(key)), key),
        lambda: find_hot_keys(timestamped_facts, f"{key}, {hour_expr}"),
    )

    def forward_fill_state(df: DataFrame) -> DataFrame:
        changes_first = ["_millis", "_change IS NULL"]
        timeline = union_by_name([df, changes])
        filled = with_previous_value(
            timeline, [key], changes_first, hour_expr, "_change", "_state", hot_keys
        )
        return filled.filter("_change IS NULL").drop("_change")

    is_hot_bucket = is_hot_key_expr(f"{key}, {hour_expr}", hot_buckets)
    matched = forward_fill_state(timestamped_facts.filter(f"NOT {is_hot_bucket}"))
    if hot_buckets:
        skewed_facts = timestamped_facts.filter(is_hot_bucket)
        states = forward_fill_state(skewed_facts.select(key, "_millis").distinct())
        matched = matched.unionByName(
            salted_join(skewed_facts, states, [key, "_millis"], facts.columns, "left")
        )
    return matched.selectExpr(*facts.columns, "_state.*")
