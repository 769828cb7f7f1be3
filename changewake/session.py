"""Spark session configuration, shared temporary storage and checkpointing."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Results depend on these settings: dates are in UTC, duplicate JSON keys resolve to the last
# value, and timestamps are written as a Parquet type that supports statistics.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# In local mode, listing directories on the driver is cheaper than launching a job, and small
# results should have one partition per core, cached or not. Clusters keep their own tuning.
LOCAL_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# During a sort, rows take 10-20x their Parquet size in memory.
SORTABLE_SPLIT_BYTES = 24 * 1024 * 1024

_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_SIZE_LOCK = threading.Lock()
_PREVIOUS_SPLIT_SIZES: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library relies on to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if _is_local(spark):
        for key, value in LOCAL_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "changewake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured session. The master comes from ``settings`` or from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Every micro-batch reruns the same plans, and they exceed the default codegen cache size.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return configure(builder.getOrCreate())


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputation if an executor is lost."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, giving later plans column pruning and accurate size stats."""
    spark = rows.sparkSession
    path = new_temp_path(spark, "materialized")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several outputs, and unpersist on exit.

    Lineage is preserved, so cached blocks are recomputed if an executor is lost.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that tasks can sort without spilling.

    Use this when a file scan feeds a sorted write with no shuffle in between. Contexts may
    overlap across threads: the last one to exit restores the session's original split size.
    """
    with _SPLIT_SIZE_LOCK:
        size = min(
            _parse_byte_size(spark.conf.get(_SPLIT_SIZE_SETTING)), SORTABLE_SPLIT_BYTES
        )
        previous_sizes = _PREVIOUS_SPLIT_SIZES.setdefault(spark, [])
        previous_sizes.append(spark.conf.get(_SPLIT_SIZE_SETTING, None))
        spark.conf.set(_SPLIT_SIZE_SETTING, size)
    try:
        yield
    finally:
        with _SPLIT_SIZE_LOCK:
            if (previous_size := previous_sizes.pop()) is None:
                spark.conf.unset(_SPLIT_SIZE_SETTING)
            else:
                spark.conf.set(_SPLIT_SIZE_SETTING, previous_size)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="changewake-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")
