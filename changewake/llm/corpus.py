"""Corpus table schemas and helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, make_valid_utf8

from changewake.session import configure, materialize
from changewake.sources.inputs import get_input_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Broadcast up to this many ids; larger sets fall back to a join that shuffles the documents.
MAX_BROADCAST_IDS = 1_000_000

# Spark's default Arrow batch size suits short rows and would use far more memory for documents.
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` from ``<data_dir>/<name>.parquet``."""
    conf_key, default_size = _ARROW_BATCH_BYTES
    spark.conf.set(conf_key, spark.conf.get(conf_key, default_size))
    return (
        configure(spark)
        .read.schema(TABLES[name])
        .parquet(get_input_path(data_dir, name))
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, `sanitize_text` and ``extra_columns`` from rows with a non-null id."""
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_columns,
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the holdout fold, one of ``num_folds`` stable hash folds."""
    return crc32(col("doc_id").cast("string")) % num_folds == 1


def materialize_ids(df: DataFrame, column: str) -> DataFrame:
    """Materialize an integer id column, adding a broadcast hint if it has few enough rows."""
    ids = materialize(df.select(column))
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, dropping rows with a null id too."""
    ids = materialize_ids(excluded_docs, "doc_id")
    valid_docs = docs.filter("doc_id IS NOT NULL")
    return valid_docs.join(ids, valid_docs["doc_id"] == ids["doc_id"], "left_anti")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
