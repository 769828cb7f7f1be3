"""Unwrap the change envelopes produced by CDC connectors.

Both unwrap functions keep every envelope and add ``msg_key``, ``msg_value``, ``__op`` and
``reason``. The reason is null for a publishable envelope and holds the validation error otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.capture.messages import to_json_expr
from changewake.functions.json_text import (
    flatten_fields,
    has_type,
    let,
    parse_document,
    parse_object,
    restore_number_literals,
)
from changewake.functions.text import is_in, quoted
from changewake.functions.times import instant
from changewake.operators.shaping import flatten_structs, with_column_evaluated_once
from changewake.schemas import USER_IMAGE_SCHEMA

CAPTURED_TABLES = ("public.users",)
CAPTURED_COLLECTIONS = ("commerce.events",)


def filter_captured_tables(
    envelopes: DataFrame, include: Sequence[str] = CAPTURED_TABLES
) -> DataFrame:
    """Filter changes to the included relational tables, given as ``schema.table``."""
    return envelopes.filter(_source_filter_expr(include, "db_schema", "db_table"))


def filter_captured_collections(
    envelopes: DataFrame, include: Sequence[str] = CAPTURED_COLLECTIONS
) -> DataFrame:
    """Filter changes to the included document collections, given as ``database.collection``."""
    return envelopes.filter(_source_filter_expr(include, "db", "db_collection"))


def unwrap_rows(envelopes: DataFrame) -> DataFrame:
    """Flatten user row changes into messages. Deletes use the before image."""
    image_expr = parse_object(
        "if(op = 'd', before_image, after_image)", _variant_schema(USER_IMAGE_SCHEMA)
    )
    keyed = with_column_evaluated_once(
        envelopes, "_key", parse_object("record_key", _variant_schema(["user_id"]))
    )
    value_expr = to_json_expr(
        [
            *(f"_image.{name} AS {name}" for name in USER_IMAGE_SCHEMA),
            "op AS __op",
            "ts_ms AS __ts_ms",
            "source_info.ts_ms AS __source_ts_ms",
            "cast(op <=> 'd' AS string) AS __deleted",
        ]
    )
    reason_expr = f"""
        CASE WHEN {has_type("_key.user_id", "BIGINT")} IS NOT TRUE THEN 'unreadable_key'
            WHEN {has_type("_image.user_id", "BIGINT")} IS NOT TRUE THEN 'unreadable_image' END"""
    return with_column_evaluated_once(keyed, "_image", image_expr).selectExpr(
        *envelopes.columns,
        "try_cast(_key.user_id AS string) AS msg_key",
        f"{value_expr} AS msg_value",
        "op AS __op",
        f"{reason_expr} AS reason",
    )


def unwrap_documents(envelopes: DataFrame) -> DataFrame:
    """Flatten document changes into messages. Deletes keep only the document's key.

    No schema is enforced: unknown and mistyped fields are passed through for the consumer to
    validate. Numeric literals are preserved exactly, regardless of precision.
    """
    reason_expr = f"""
        CASE WHEN {has_type("_key.id", "STRING")} IS NOT TRUE THEN 'unreadable_key'
            WHEN _fields IS NULL THEN 'unreadable_image' END"""
    brace_count = "length(after_image) - length(replace(after_image, '{'))"
    flattened = flatten_fields(parse_document("after_image"), max_depth=brace_count)
    fields_expr = f"if(op = 'd', map('_id', _key.id), {flattened})"
    cdc_fields = {"__op": "op", "__ts_ms": "ts_ms", "__deleted": "op <=> 'd'"}
    cdc_entries = ", ".join(
        f"'{name}', cast({expr} AS variant)" for name, expr in cdc_fields.items()
    )
    value_expr = f"""
        to_json(map_concat(
            map_filter(_fields, (name, sent) -> NOT {is_in("name", cdc_fields)}),
            map_filter(map({cdc_entries}), (name, mark) -> mark IS NOT NULL)))"""
    keyed = with_column_evaluated_once(
        envelopes, "_key", parse_object("record_key", _variant_schema(["id"]))
    )
    return with_column_evaluated_once(keyed, "_fields", fields_expr).selectExpr(
        *envelopes.columns,
        "try_cast(_key.id AS string) AS msg_key",
        f"{let('json', value_expr, restore_number_literals('json'))} AS msg_value",
        "op AS __op",
        f"{reason_expr} AS reason",
    )


def transaction_summary(envelopes: DataFrame) -> DataFrame:
    """Summarize changes by source transaction and table to detect bulk writes and gaps."""
    return (
        envelopes.filter("txn.id IS NOT NULL")
        .groupBy(
            F.expr("txn.id AS transaction_id"),
            F.expr("coalesce(source_info.db_schema, '') AS db_schema"),
            F.expr("coalesce(source_info.db_table, '') AS db_table"),
        )
        .agg(
            F.expr("count(*) AS change_count"),
            F.expr("count_if(op = 'c') AS insert_count"),
            F.expr("count_if(op = 'u') AS update_count"),
            F.expr("count_if(op = 'd') AS delete_count"),
            F.expr("min(capture_seq) AS first_capture_seq"),
            F.expr("max(capture_seq) AS last_capture_seq"),
            F.expr(f"{instant('max(source_info.ts_ms)')} AS committed_at"),
        )
    )


def capture_coverage(
    envelopes: DataFrame,
    tables: Sequence[str] = CAPTURED_TABLES,
    collections: Sequence[str] = CAPTURED_COLLECTIONS,
) -> DataFrame:
    """Summarize changes per source and flag whether the include lists allow publishing them.

    This surfaces renamed or moved tables whose changes would otherwise be dropped silently.
    """
    in_tables = _source_filter_expr(tables, "db_schema", "db_table")
    in_collections = _source_filter_expr(collections, "db", "db_collection")
    flagged = envelopes.selectExpr(
        "*", f"({in_tables} OR {in_collections}) IS TRUE AS is_published"
    )
    source_fields = ("db", "db_schema", "db_table", "db_collection")
    return (
        flatten_structs(flagged)
        .groupBy(
            *(F.expr(f"source_info_{name} AS {name}") for name in source_fields),
            "is_published",
        )
        .agg(
            F.expr("count(*) AS change_count"),
            F.expr("count_if(op = 'd') AS delete_count"),
            F.expr(f"{instant('max(source_info_ts_ms)')} AS last_commit"),
        )
    )


def _source_filter_expr(
    include: Sequence[str], namespace_field: str, name_field: str
) -> str:
    predicates = [
        f"source_info.{namespace_field} = {quoted(namespace)}"
        f" AND source_info.{name_field} = {quoted(name)}"
        for namespace, name in (
            qualified_name.split(".", 1) for qualified_name in include
        )
    ]
    return " OR ".join(predicates) or "false"


def _variant_schema(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "variant")
