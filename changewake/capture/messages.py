"""Encode and decode topic messages, converting between typed columns and keyed JSON."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from changewake.functions.json_text import (
    is_mistyped,
    json_type,
    let,
    parse_object,
    with_variant_numbers,
)
from changewake.functions.text import quoted
from changewake.functions.times import iso_instant
from changewake.operators.shaping import with_column_evaluated_once
from changewake.schemas import MESSAGE_SCHEMA, Columns, Feed

IS_DECODED = "verdict = 'decoded'"
IS_MALFORMED = "verdict IN ('not_an_object', 'mistyped')"

# A message's sequence is twice its capture sequence, reserving the next value for a tombstone.
CAPTURE_SEQ_OF_OFFSET = "shiftright(log_offset, 1)"

_INTEGER_PATTERN = r"^(-?\d+)(?:\.0+)?\z"
_DECIMAL_PATTERN = r"^(-?\d+(?:\.\d+)?(?:[eE][-+]?\d\d?)?)\z"


def decode_changes(messages: DataFrame, fields: Columns) -> DataFrame:
    """Parse ``fields`` into typed columns and add each message's decode status as ``verdict``.

    The status is ``decoded``, ``tombstone``, ``not_an_object`` or ``mistyped``. One mistyped number
    invalidates the whole message and nulls all its fields. Valid messages are parsed once; only
    those that do not match the schema are parsed again to classify the error.
    """
    fallback_expr = validate_record_types(
        parse_object("msg_value", with_variant_numbers(fields)), fields
    )
    result_expr = f"""
        CASE WHEN sound IS NOT NULL THEN {_reading("decoded", "sound")}
            WHEN coalesce(msg_value, '') = '' THEN {_reading("tombstone")}
            ELSE {fallback_expr} END"""
    parsed = with_column_evaluated_once(
        messages,
        "_reading",
        let("sound", parse_object("msg_value", fields), result_expr),
    )
    return parsed.selectExpr(*messages.columns, "_reading.record.*", "_reading.verdict")


def extract_optional_field(name: str, dtype: str) -> str:
    """Build an expression that extracts a top-level field from ``msg_value``.

    A type mismatch yields null without invalidating the message. String fields accept numbers and
    booleans as their JSON text, but not arrays or objects.
    """
    variant_expr = f"{parse_object('msg_value', {name: 'variant'})}.{name}"
    if dtype != "string":
        return let(
            "raw",
            variant_expr,
            f"if({is_mistyped('raw', dtype)}, NULL, try_cast(raw AS {dtype}))",
        )
    string_expr = f"{parse_object('msg_value', {name: dtype})}.{name}"
    return let(
        "raw",
        variant_expr,
        f"if({json_type('raw')} IN ('array', 'object'), NULL, {string_expr})",
    )


def split_dead_letters(decoded: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """The usable changes, and the broken messages untouched and with a reason.

    Tombstones are in neither: they only tell the broker that it may forget a key.
    """
    dead_letters = decoded.filter(IS_MALFORMED).selectExpr(
        f"{quoted(feed.dead_letter_topic)} AS dead_letter_topic",
        *MESSAGE_SCHEMA,
        "verdict AS reason",
    )
    return decoded.filter(IS_DECODED).drop("verdict"), dead_letters


def repair_numbers(messages: DataFrame, feed: Feed) -> DataFrame:
    """Coerce numeric fields to their declared types, keeping only fully convertible messages.

    ``"7"`` and ``7.0`` become ``7``, and ISO strings in timestamp fields become epoch milliseconds.
    A message with ``"guest"`` or ``5.5`` in an integer field is dropped. The original payload is
    kept as ``broken_value``.
    """
    coerced = {
        name: _coerce_number(name, dtype) for name, dtype in feed.numeric_fields.items()
    }
    coercion_checks = [
        f"(_text.{name} IS NULL OR {coerced[name]} IS NOT NULL)" for name in coerced
    ]
    value_expr = to_json_expr(
        f"{coerced.get(name, f'_text.{name}')} AS {name}" for name in feed.fields
    )
    string_record = parse_object("msg_value", dict.fromkeys(feed.fields, "string"))
    return (
        with_column_evaluated_once(messages, "_text", string_record)
        .filter(" AND ".join(["_text IS NOT NULL", *coercion_checks]))
        .withColumns({"broken_value": col("msg_value"), "msg_value": expr(value_expr)})
        .drop("_text")
    )


def encode_changes(
    changes: DataFrame,
    topic: str,
    key: str,
    value: str,
    capture_seq: str = "capture_seq",
) -> DataFrame:
    """Encode changes as messages for `Topic.publish`, with a tombstone right after each delete.

    ``key``, ``value`` and ``capture_seq`` are SQL expressions. Deletes are identified by ``__op``.
    """
    keyed = changes.selectExpr(
        f"cast({key} AS string) AS msg_key",
        f"{capture_seq} AS captured",
        f"posexplode(slice(array({value}, NULL), 1, if(__op = 'd', 2, 1))) AS (step, body)",
    )
    return keyed.selectExpr(
        f"{quoted(topic)} AS topic",
        "msg_key",
        "body AS msg_value",
        "2 * captured + step AS sequence",
    )


def to_json_expr(fields: Iterable[str]) -> str:
    """Build an expression that serializes ``fields`` as a flat JSON object, omitting nulls."""
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'true'))"


def validate_record_types(raw_record: str, fields: Columns) -> str:
    """Validate and cast a struct with variant numbers, as a ``struct(verdict, record)`` in SQL."""
    checks = [
        is_mistyped(f"raw.{name}", dtype)
        for name, dtype in fields.items()
        if dtype != "string"
    ]
    typed_fields = ", ".join(
        f"'{name}', try_cast(raw.{name} AS {dtype})" for name, dtype in fields.items()
    )
    result_expr = f"""
        CASE WHEN raw IS NULL THEN {_reading("not_an_object")}
            WHEN {" OR ".join(checks) or "false"} THEN {_reading("mistyped")}
            ELSE {_reading("decoded", f"named_struct({typed_fields})")} END"""
    return let("raw", raw_record, result_expr)


def _coerce_number(name: str, dtype: str) -> str:
    string_expr = f"_text.{name}"
    pattern = _DECIMAL_PATTERN if dtype == "double" else _INTEGER_PATTERN
    number_expr = f"try_cast(regexp_extract({string_expr}, r'{pattern}') AS {dtype})"
    if name == "event_timestamp" or name.endswith("ts_ms"):
        return f"coalesce({number_expr}, unix_millis({iso_instant(string_expr)}))"
    return number_expr


def _reading(status: str, record: str = "NULL") -> str:
    return f"named_struct('verdict', '{status}', 'record', {record})"
