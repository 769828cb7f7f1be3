"""Versioned JSON Lines exports with schema metadata."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changewake.schemas import Columns, to_ddl
from changewake.sources.files import Folder

_VERSION_PREFIX = "edition-"
_DESCRIPTION_FILE = "_description"


def export_json(
    df: DataFrame, path: str, order_by: Sequence[str] = (), fraction_digits: int = 6
) -> str:
    """Export ``df`` as JSON Lines and return the output directory.

    Rows are sorted by ``order_by`` within and across files. A ``_description`` JSON sidecar holds
    the schema and row count. Timestamps have ``fraction_digits`` fractional-second digits.

    Each run publishes the next numbered version under ``path``, and readers use the latest one.
    A rerun therefore replaces the export atomically, and a failed run leaves it unchanged.
    """
    folder = Folder(df.sparkSession, path)
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    timestamp_format = f"yyyy-MM-dd'T'HH:mm:ss.{'S' * fraction_digits}"
    formats = {
        "timestampFormat": f"{timestamp_format}XXX",
        "timestampNTZFormat": timestamp_format,
    }
    sorted_df = df.orderBy(*order_by) if order_by else df
    sorted_df.write.options(**formats, ignoreNullFields=False).json(
        f"{folder.location}/{staging_dir}"
    )
    metadata = {
        "columns": [{"name": name, "type": dtype} for name, dtype in df.dtypes],
        "row_count": df.sparkSession.read.text(
            f"{folder.location}/{staging_dir}/*.json"
        ).count(),
        "spark_schema": df.schema.jsonValue(),
        "formats": formats,
    }
    folder.publish_text(f"{staging_dir}/{_DESCRIPTION_FILE}", json.dumps(metadata))
    while True:
        latest = folder.last_name(f"{_VERSION_PREFIX}*") or "0"
        version_dir = (
            f"{_VERSION_PREFIX}{int(latest.removeprefix(_VERSION_PREFIX)) + 1:08d}"
        )
        if folder.publish(staging_dir, version_dir):
            return f"{folder.location}/{version_dir}"


def describe_export(spark: SparkSession, path: str) -> dict:
    """Return the latest export's metadata, with its ``columns``, ``row_count`` and ``location``."""
    folder = Folder(spark, path)
    version_dir = folder.last_name(f"{_VERSION_PREFIX}*")
    if version_dir is None:
        raise FileNotFoundError(f"Nothing has been exported to {path}")
    metadata = json.loads(folder.read_text(f"{version_dir}/{_DESCRIPTION_FILE}"))
    return metadata | {"location": f"{folder.location}/{version_dir}"}


def read_export(
    spark: SparkSession, path: str, columns: Columns | None = None
) -> DataFrame:
    """Read the latest export using ``columns`` or its stored schema; fail on malformed records."""
    metadata = describe_export(spark, path)
    schema = (
        to_ddl(columns) if columns else StructType.fromJson(metadata["spark_schema"])
    )
    reader = spark.read.schema(schema).options(**metadata["formats"])
    return reader.json(metadata["location"], mode="FAILFAST")
