"""Convert initial snapshots (rows that predate CDC) to change records with operation ``r``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame

from changewake.capture.messages import (
    encode_changes,
    to_json_expr,
    validate_record_types,
)
from changewake.functions.json_text import (
    preserve_number_literals,
    parse_object,
    restore_number_literals,
    with_variant_numbers,
    unwrap_date,
)
from changewake.functions.times import epoch_millis, iso_text
from changewake.operators.shaping import with_column_evaluated_once
from changewake.schemas import EVENT_BODY_SCHEMA, EVENT_METADATA_SCHEMA, USERS, to_ddl

# Snapshot sequence numbers start at this value so they sort before all live changes.
_MIN_SNAPSHOT_SEQ = -(2**61)

_MAX_OFFSET = 2**63 - 1
NO_PARTITION = -1


def snapshot_to_changes(
    users: DataFrame, snapshot_time: datetime, where: Column | str | None = None
) -> DataFrame:
    """Convert user table rows, optionally filtered by ``where``, to user change records."""
    filtered = users if where is None else users.filter(where)
    return filtered.selectExpr(
        "cast(user_id AS bigint) AS user_id",
        "full_name",
        "email",
        f"{iso_text('created_at')} AS created_at",
        f"{iso_text('updated_at')} AS updated_at",
        "'r' AS __op",
        f"{epoch_millis(snapshot_time)}L AS __ts_ms",
        f"{epoch_millis(snapshot_time)}L AS __source_ts_ms",
        "'false' AS __deleted",
    )


def snapshot_messages(users: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Encode the user table as snapshot messages that sort before all live changes."""
    return encode_changes(
        snapshot_to_changes(users, snapshot_time),
        USERS.topic,
        key="user_id",
        value=to_json_expr(USERS.fields),
        capture_seq=f"{_MIN_SNAPSHOT_SEQ}L + monotonically_increasing_id()",
    )


def with_snapshot_position(changes: DataFrame, wins_ties: bool) -> DataFrame:
    """Add a synthetic log position to changes that bypass the topic.

    The offset breaks ties between a snapshot row and a logged change in the same millisecond. It
    sorts after all real offsets if ``wins_ties`` is true, and before them otherwise.
    """
    return changes.selectExpr(
        f"{NO_PARTITION}L AS partition_id",
        f"{_MAX_OFFSET if wins_ties else -_MAX_OFFSET}L AS log_offset",
        "timestamp_millis(__ts_ms) AS appended_at",
        "*",
    )


def documents_to_changes(documents: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Add the parsed event fields to each document, and a ``reason`` if it fails validation.

    Metadata may be nested, flattened or both; a non-null nested value takes precedence.
    """
    metadata_fields = {
        f"metadata_{name}": dtype for name, dtype in EVENT_METADATA_SCHEMA.items()
    }
    fields = EVENT_BODY_SCHEMA | metadata_fields
    # The second parse is permissive: non-object metadata yields null nested values.
    nested_schema = {
        name: "variant"
        for name, dtype in EVENT_BODY_SCHEMA.items()
        if dtype == "string"
    }
    nested_schema["metadata"] = (
        f"struct<{to_ddl(with_variant_numbers(EVENT_METADATA_SCHEMA))}>"
    )
    parsed = with_column_evaluated_once(
        documents, "_top", parse_object("doc_json", with_variant_numbers(fields))
    )
    json_expr = preserve_number_literals("doc_json", EVENT_METADATA_SCHEMA)
    parsed = with_column_evaluated_once(
        parsed, "_nested", f"from_json({json_expr}, '{to_ddl(nested_schema)}')"
    )

    field_exprs = [
        _unwrap_field(name, dtype) for name, dtype in EVENT_BODY_SCHEMA.items()
    ]
    field_exprs += [
        _coalesce_metadata_field(name, dtype)
        for name, dtype in EVENT_METADATA_SCHEMA.items()
    ]
    result_expr = validate_record_types(
        f"if(_top IS NULL, NULL, struct({', '.join(field_exprs)}))", fields
    )
    return with_column_evaluated_once(parsed, "_reading", result_expr).selectExpr(
        *documents.columns,
        "doc_id AS _id",
        "_reading.record.*",
        "'r' AS __op",
        f"{epoch_millis(snapshot_time)}L AS __ts_ms",
        "'false' AS __deleted",
        "nullif(_reading.verdict, 'decoded') AS reason",
    )


def _unwrap_field(name: str, dtype: str) -> str:
    if dtype == "string":
        unwrapped_expr = restore_number_literals(
            unwrap_date(f"_nested.{name}", "string")
        )
    else:
        unwrapped_expr = unwrap_date(f"_top.{name}")
    return f"coalesce({unwrapped_expr}, _top.{name}) AS {name}"


def _coalesce_metadata_field(name: str, dtype: str) -> str:
    nested_expr = f"_nested.metadata.{name}"
    if dtype == "string":
        nested_expr = restore_number_literals(nested_expr)
    else:
        nested_expr = f"if(is_variant_null({nested_expr}), NULL, {nested_expr})"
    return f"coalesce({nested_expr}, _top.metadata_{name}) AS metadata_{name}"
