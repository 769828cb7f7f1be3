"""Schema evolution: add a new producer field to populated event tables and backfill it."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from changewake.capture.messages import (
    IS_DECODED,
    decode_changes,
    extract_optional_field,
)
from changewake.layers.silver import to_silver_column_name
from changewake.operators.days import collect_distinct_days
from changewake.operators.shaping import with_column_evaluated_once
from changewake.schemas import (
    EVENTS,
    MESSAGE_SCHEMA,
    PACKED_METADATA_SCHEMA,
    POSITION_SCHEMA,
)
from changewake.session import run_concurrently, materialize
from changewake.sources.table import ADDED_COLUMNS, Table
from changewake.sources.topics import Topic
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import BRONZE_EVENTS, SILVER_EVENTS

FIELD_TYPES = ("string", "int", "bigint", "double")

_RESERVED_COLUMN_NAMES = {
    *MESSAGE_SCHEMA,
    *EVENTS.fields,
    *PACKED_METADATA_SCHEMA,
    *BRONZE_EVENTS.columns,
    *SILVER_EVENTS.columns,
}


def add_event_field(
    warehouse: Warehouse, topic: Topic, name: str, data_type: str = "string"
) -> None:
    """Add a top-level event message field to bronze and silver, and backfill it from ``topic``.

    Silver strips the ``metadata_`` prefix from the name. The column is added to the schema first,
    so ingestion populates it from the next batch on; it is blank in older rows until backfilled.
    Each row gets its value from the successfully decoded message at the same log position. Only
    date partitions with changed rows are rewritten, so it is safe to rerun after an interruption
    or to pick up an in-flight batch.
    """
    if data_type not in FIELD_TYPES:
        raise ValueError(f"A field has one of the types {', '.join(FIELD_TYPES)}")
    is_valid_name = re.fullmatch(r"[a-z][a-z0-9_]*", to_silver_column_name(name))
    if (
        not is_valid_name
        or {name, to_silver_column_name(name)} & _RESERVED_COLUMN_NAMES
    ):
        raise ValueError(f"{name} is no lower-case name, or is in use")
    # Evolve silver first, so that no bronze column is dropped when loading into silver.
    targets = [
        (warehouse[SILVER_EVENTS], to_silver_column_name(name)),
        (warehouse[BRONZE_EVENTS], name),
    ]
    for table, column in targets:
        added_columns = table.added_columns()
        if added_columns.get(column, data_type) != data_type:
            raise ValueError(
                f"{table.spec.name} already has {column} as {added_columns[column]}"
            )
        if column not in added_columns:
            table.note(**{ADDED_COLUMNS: {**added_columns, column: data_type}})

    decoded = decode_changes(topic.read(warehouse.spark), EVENTS.numeric_fields).filter(
        IS_DECODED
    )
    values = materialize(
        with_column_evaluated_once(
            decoded, "_sent", extract_optional_field(name, data_type)
        )
        .filter("_sent IS NOT NULL")
        .groupBy(*POSITION_SCHEMA)
        .agg(F.max("_sent").alias("_sent"))
    )
    run_concurrently(
        warehouse.spark,
        *(partial(_backfill_column, *target, values) for target in targets),
    )


def _backfill_column(table: Table, column: str, values: DataFrame) -> None:
    base_commit = table.latest_commit()
    stale_rows = (
        table.read(as_of=base_commit)
        .join(values, list(POSITION_SCHEMA))
        .filter(f"{column} != _sent")
    )
    if days := collect_distinct_days(stale_rows, "event_date"):
        joined = table.read(days, base_commit).join(
            values, list(POSITION_SCHEMA), "left"
        )
        backfilled = joined.withColumn(column, coalesce("_sent", column))
        table.replace(backfilled, days, base_commit, holds_keys_once=False)
