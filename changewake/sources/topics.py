"""CDC topics, backed by Kafka or by a folder of Parquet files with the same message schema."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from changewake.schemas import BLOCK_SIZE, MESSAGE_SCHEMA, to_ddl
from changewake.session import configure
from changewake.sources.files import Folder
from changewake.sources.inputs import create_empty_df, stream_files

Offsets = Mapping[int, int]
"""A position in a topic: the last offset of each partition."""

# The sentinel that Spark's Kafka connector uses for the earliest offset of a partition.
_EARLIEST_OFFSET = -2


class Topic(Protocol):
    """A log of keyed messages. Reads return the columns of `changewake.schemas.MESSAGE_SCHEMA`."""

    def read(self, spark: SparkSession, after: Offsets | None = None) -> DataFrame:
        """Batch-read all available messages, or only those past the ``after`` offsets."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest offset, in bounded micro-batches."""

    def publish(self, messages: DataFrame, segment: str) -> None:
        """Publish ``(topic, msg_key, msg_value, sequence)`` rows, ordered by ``sequence`` per key.

        ``segment`` identifies this set of messages, so that a retry can be detected.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic. Each segment is published atomically and exactly once."""

    path: str
    partitions: int = 6
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, after: Offsets | None = None) -> DataFrame:
        if not Folder(configure(spark), self.path).exists():
            return create_empty_df(spark, MESSAGE_SCHEMA)
        messages = spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            self.path, recursiveFileLookup=True
        )
        return filter_after_offsets(messages, after)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def publish(self, messages: DataFrame, segment: str) -> None:
        """Write a segment, using ``sequence`` as the offset to preserve order without a shuffle."""
        folder = Folder(messages.sparkSession, self.path)
        if folder.exists(segment):
            return
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        messages.selectExpr(
            f"pmod(xxhash64(msg_key), {self.partitions}) AS partition_id",
            "sequence AS log_offset",
            "current_timestamp() AS appended_at",
            "topic",
            "msg_key",
            "msg_value",
        ).write.parquet(f"{folder.location}/{staging_dir}")
        folder.publish(staging_dir, segment)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic with at-least-once publishing. Requires Spark's Kafka connector."""

    servers: str
    name: str
    messages_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, after: Offsets | None = None) -> DataFrame:
        options = self.source_options(after, self.partition_ids(spark) if after else ())
        return from_kafka_records(
            configure(spark).read.format("kafka").options(**options).load()
        )

    def partition_ids(self, spark: SparkSession) -> list[int]:
        """Fetch all partition IDs from the broker, using the connector's bundled admin client."""
        admin_config = {
            key.removeprefix("kafka."): value
            for key, value in self.source_options().items()
            if key.startswith("kafka.")
        }
        admin = getattr(
            spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        ).create(admin_config)
        try:
            description = (
                admin.describeTopics([self.name]).allTopicNames().get()[self.name]
            )
            return [partition.partition() for partition in description.partitions()]
        finally:
            admin.close()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream with one offset range per core, so a hot partition is split across tasks."""
        num_cores = spark.sparkContext.defaultParallelism
        reader = configure(spark).readStream.format("kafka")
        reader.option("minPartitions", num_cores)
        reader.option(
            "maxOffsetsPerTrigger", self.messages_per_batch or BLOCK_SIZE * num_cores
        )
        return from_kafka_records(reader.options(**self.source_options()).load())

    def publish(self, messages: DataFrame, segment: str) -> None:
        writer = (
            to_kafka_records(messages).write.format("kafka").options(**self.options)
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def source_options(
        self, after: Offsets | None = None, partitions: Iterable[int] = ()
    ) -> dict[str, str]:
        """Build the connector options to read the whole topic, or only offsets past ``after``.

        Any ``partitions`` missing from ``after`` are read from their earliest offset.
        """
        if after:
            starting_offsets = dict.fromkeys(partitions, _EARLIEST_OFFSET)
            starting_offsets |= {
                partition: offset + 1 for partition, offset in after.items()
            }
            read_options = {
                "assign": json.dumps({self.name: list(starting_offsets)}),
                "startingOffsets": json.dumps({self.name: starting_offsets}),
            }
        else:
            read_options = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers} | read_options | self.options


def open_topic(uri: str) -> Topic:
    """Return a `KafkaTopic` for ``kafka://host:port/name``, or a `FolderTopic` for other URIs."""
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name)
    return FolderTopic(uri)


def last_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the highest offset in each partition."""
    return dict(messages.groupBy("partition_id").max("log_offset").collect())


def filter_after_offsets(messages: DataFrame, offsets: Offsets | None) -> DataFrame:
    """Keep the messages after ``offsets``. Partitions without an offset are not filtered."""
    skip_conditions = [
        f"partition_id = {partition} AND log_offset <= {offset}"
        for partition, offset in (offsets or {}).items()
    ]
    return (
        messages.filter(f"NOT ({' OR '.join(skip_conditions)})")
        if skip_conditions
        else messages
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.selectExpr(
        "cast(`partition` AS bigint) AS partition_id",
        "`offset` AS log_offset",
        "`timestamp` AS appended_at",
        "topic",
        "cast(key AS string) AS msg_key",
        "cast(value AS string) AS msg_value",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records.

    The broker orders by arrival, so one producer must send all of a batch's messages for a key.
    """
    return (
        messages.repartition("msg_key")
        .sortWithinPartitions("sequence")
        .selectExpr("msg_key AS key", "msg_value AS value")
    )
