"""Builders for small test inputs. All names and addresses in the tests are fictitious."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changewake.functions.times import epoch_millis
from changewake.layers.silver import event_facts, user_versions
from changewake.schemas import COUNTED_EVENT_TYPES, to_ddl
from changewake.sources.inputs import INPUT_SCHEMAS

MINUTE_MS = 60_000
DAY_MS = 24 * 60 * MINUTE_MS


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def millis(text: str) -> int:
    return epoch_millis(parse_utc(text))


def make_event(user_id, event_type, at, **fields) -> dict:
    """Build an event insert record. Fields not in the feed schema get a ``metadata_`` prefix."""
    overrides = {
        name if name in INPUT_SCHEMAS["event_changes"] else f"metadata_{name}": value
        for name, value in fields.items()
    }
    timestamp_ms = millis(at) if isinstance(at, str) else at
    body = {
        "user_id": user_id,
        "event_type": event_type,
        "event_timestamp": timestamp_ms,
        "__op": "c",
    }
    return body | overrides


def user(user_id, version, op="u", **fields) -> dict:
    """Build a user CDC record with ``version`` as its source commit time."""
    return {
        "user_id": user_id,
        "full_name": f"User {user_id}",
        "email": f"user{user_id}@shop.example",
        "created_at": "2024-01-01T00:00:00Z",
        "__op": op,
        "__source_ts_ms": millis(version) if isinstance(version, str) else version,
    } | fields


def activity(day: str, user_id: int, event_count: int = 1, version: int = 1) -> dict:
    """Build a row of the gold user activity table."""
    return {
        "activity_date": parse_utc(day).date(),
        "user_id": user_id,
        "event_count": event_count,
        "last_event_timestamp": parse_utc(day),
        **{f"{name}_count": 0 for name in COUNTED_EVENT_TYPES},
        "user_full_name": "",
        "user_email": "",
        "user_is_active": 1,
        "_computed_at": parse_utc(day),
        "_version": version,
    }


def message(value: dict | str | None, **fields) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {"topic": "changes", "msg_value": payload} | fields


def assign_offsets(rows: Iterable[dict], first_offset: int = 0) -> list[dict]:
    """Assign consecutive offsets in partition 0. Values already set on a row take precedence."""
    defaults = {"partition_id": 0, "appended_at": parse_utc("2024-03-01")}
    return [
        defaults | {"log_offset": offset} | row
        for offset, row in enumerate(rows, first_offset)
    ]


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, to_ddl(INPUT_SCHEMAS[name]), assign_offsets(rows))


def make_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return event_facts(make_input_df(spark, "event_changes", rows))


def make_user_versions_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return user_versions(make_input_df(spark, "user_changes", rows))


def add_input_file(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Write the next Parquet file for input ``name``, with offsets after those of earlier files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.glob("*.parquet")))
    path = folder / f"part-{file_index:03d}.parquet"
    pq.write_table(
        _to_arrow_table(
            to_ddl(INPUT_SCHEMAS[name]), assign_offsets(rows, 10_000 * file_index)
        ),
        path,
    )
    mtime = path.stat().st_mtime + file_index
    os.utime(path, (mtime, mtime))


def create_landing_folder(folder: Path, **inputs: Iterable[dict]) -> str:
    """Create a landing folder with the given rows, leaving unspecified inputs empty."""
    for name in INPUT_SCHEMAS:
        add_input_file(folder / f"{name}.parquet", name, inputs.get(name, []))
    return str(folder)


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
