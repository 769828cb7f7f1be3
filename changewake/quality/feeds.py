"""Data quality audits for messages consumed from the change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lit

from changewake.capture.messages import IS_MALFORMED, decode_changes
from changewake.functions.json_text import json_type, variant_to_map, parse_value
from changewake.functions.text import is_in
from changewake.schemas import BLOCK_SIZE, MALFORMED_MESSAGE_BUDGET, Feed

_BITMAP_WORDS_PER_BUCKET = 2**16


def check_error_budget(
    messages: DataFrame,
    feed: Feed,
    block_size: int = BLOCK_SIZE,
    budget: int = MALFORMED_MESSAGE_BUDGET,
) -> DataFrame:
    """The broken messages in each block of each partition, against the consumer's allowance."""
    block_expr = f"(log_offset - pmod(log_offset, {block_size})) div {block_size} AS block_number"
    return (
        decode_changes(messages, feed.numeric_fields)
        .groupBy("partition_id", expr(block_expr))
        .agg(
            expr("count(*) AS message_count"),
            expr(f"count_if({IS_MALFORMED}) AS broken_count"),
            expr(
                f"min(log_offset) FILTER (WHERE {IS_MALFORMED}) AS first_broken_offset"
            ),
        )
        .selectExpr(
            f"'{feed.name}' AS feed", "*", f"broken_count > {budget} AS over_budget"
        )
    )


def detect_schema_drift(messages: DataFrame, feed: Feed) -> DataFrame:
    """Report observed top-level fields, their JSON types and whether the feed declares them."""
    fields = variant_to_map(parse_value("msg_value", "variant"))
    return (
        messages.selectExpr("appended_at", f"explode({fields}) AS (field_name, sent)")
        .groupBy("field_name", expr(f"{json_type('sent')} AS json_type"))
        .agg(
            expr("count(*) AS message_count"),
            expr("min(appended_at) AS first_seen"),
            expr("max(appended_at) AS last_seen"),
        )
        .selectExpr(
            f"'{feed.name}' AS feed",
            "*",
            f"{is_in('field_name', feed.fields)} AS is_known",
        )
    )


def find_offset_gaps(deliveries: DataFrame) -> DataFrame:
    """Count missing and duplicate offsets per ``feed`` and partition.

    Offsets are first packed into 64-bit bitmap words, so only about 1/64 of the rows are shuffled.
    Interior runs of zero bits are the gaps within a word. Words are then merged by bucket and
    buckets by partition, which avoids sorting an entire partition in one task.
    """
    partition_keys = ["feed", "partition_id"]
    zero_runs = "regexp_extract_all(trim(BOTH '0' FROM bin(bits)), '0+', 0)"
    bitmaps = (
        deliveries.groupBy(*partition_keys, expr("shiftright(log_offset, 6) AS word"))
        .agg(
            expr("bit_or(shiftleft(1L, cast(log_offset & 63 AS int))) AS bits"),
            expr("count(*) AS row_count"),
            expr("min(log_offset) AS first_offset"),
            expr("max(log_offset) AS last_offset"),
        )
        .selectExpr(
            "*",
            f"word div {_BITMAP_WORDS_PER_BUCKET} AS stretch",
            "row_count - bit_count(bits) AS repeated_rows",
            "last_offset - first_offset + 1 - bit_count(bits) AS missing_offsets",
            f"size({zero_runs}) AS gap_count",
            f"length(array_max({zero_runs})) AS longest_gap",
        )
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(bitmaps, [*partition_keys, "stretch"]), partition_keys
    )


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge offset ranges into one per key, counting any gaps between consecutive ranges."""
    prev_offset = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        ranges.withColumn(
            "gap", coalesce(col("first_offset") - prev_offset - 1, lit(0))
        )
        .groupBy(*keys)
        .agg(
            expr("min(first_offset) AS first_offset"),
            expr("max(last_offset) AS last_offset"),
            expr("sum(row_count) AS row_count"),
            expr("sum(repeated_rows) AS repeated_rows"),
            expr("sum(missing_offsets + gap) AS missing_offsets"),
            expr("sum(gap_count) + count_if(gap > 0) AS gap_count"),
            expr("max(greatest(longest_gap, gap)) AS longest_gap"),
        )
    )
