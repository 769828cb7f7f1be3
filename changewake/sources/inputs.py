"""Readers for raw landing inputs, each a Parquet file or directory with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changewake import schemas
from changewake.schemas import Columns, to_ddl
from changewake.session import configure

INPUT_SCHEMAS = {
    "change_envelopes": schemas.ENVELOPE_SCHEMA,
    "event_changes": schemas.DELIVERY_SCHEMA | schemas.EVENT_FIELDS,
    "event_documents": schemas.EVENT_DOCUMENT_SCHEMA,
    "event_messages": schemas.MESSAGE_SCHEMA,
    "handover_messages": schemas.MESSAGE_SCHEMA,
    "source_users": schemas.SOURCE_USER_SCHEMA,
    "stored_activity": schemas.ACTIVITY_SCHEMA | schemas.COMPUTATION_METADATA_SCHEMA,
    "user_changes": schemas.DELIVERY_SCHEMA | schemas.USER_FIELDS,
    "user_edits": schemas.USER_EDIT_SCHEMA,
    "user_messages": schemas.MESSAGE_SCHEMA,
}

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# By default, Spark skips files over a week older than the newest file, such as restored files.
_UNLIMITED_FILE_AGE = "1000000d"


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input in the landing directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input from the landing directory."""
    return read_files(spark, get_input_path(data_dir, name), name)


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the schema of the input ``name``."""
    return configure(spark).read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input from the landing directory as a stream."""
    return stream_files(spark, get_input_path(data_dir, name), INPUT_SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory in bounded micro-batches, oldest files first.

    Without ``files_per_batch``, each batch reads about one input split per core.
    """
    reader = (
        configure(spark)
        .readStream.schema(to_ddl(columns))
        .option("recursiveFileLookup", True)
    )
    reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch is None:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob. Use a glob so that single files also work.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    null_exprs = ", ".join(
        f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")
