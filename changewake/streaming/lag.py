"""Consumer lag monitoring and alerting for ingest streams."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros

from changewake.plans.maintenance import merge_small_loads
from changewake.schemas import Feed
from changewake.sources.topics import Topic
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import CONSUMER_LAG, INGEST_LOG

log = logging.getLogger(__name__)

MAX_LAG_MESSAGES = 10_000


def log_alert(reading: Row) -> None:
    """Log the consumer lag as an error. This is the default alert handler."""
    log.error("The %s stream is %d messages behind", reading.feed, reading.lag_messages)


class _PartitionProgress(NamedTuple):
    """A partition offset, the cumulative message count up to it, and an arrival timestamp."""

    offset: int
    messages: int
    arrival: int | None


@dataclass(frozen=True)
class LagMonitor:
    """Measures consumer lag by comparing a topic with what the warehouse has ingested.

    An ingest stream with a monitor measures lag before each batch. The monitor is independent
    of the running stream, so a scheduled call can also detect a stream that has failed.
    """

    topic: Topic
    feed: Feed
    warehouse: Warehouse
    max_lag: int = MAX_LAG_MESSAGES
    on_alert: Callable[[Row], None] = log_alert
    _heads: dict[int, _PartitionProgress] = field(
        default_factory=dict, init=False, repr=False
    )

    def measure(self) -> Row:
        """Record a lag reading, and alert if the lag exceeds ``max_lag`` messages.

        Lag is a message count, because offsets have gaps and their difference would overstate it.
        Counting is incremental: later readings add new messages and subtract consumed ones.
        ``oldest_waiting`` is a lower bound on the arrival time of unconsumed messages.
        """
        consumed = self._consumed()
        self._count_arrivals(consumed)
        partition_lags, arrival_times = [], []
        for partition, head in self._heads.items():
            committed = consumed.get(partition, _PartitionProgress(0, 0, None))
            if head.messages > committed.messages:
                partition_lags.append(head.messages - committed.messages)
                arrival_times.append(
                    max(head.arrival, committed.arrival or head.arrival)
                )
        lag_df = self.warehouse.spark.range(1).selectExpr(
            f"'{self.feed.name}' AS feed",
            "current_timestamp() AS measured_at",
            f"{sum(partition_lags)} AS lag_messages",
            f"{len(partition_lags)} AS lagging_partitions",
            f"{max(partition_lags, default=0)} AS worst_partition_lag",
            f"timestamp_micros(bigint({min(arrival_times, default='NULL')})) AS oldest_waiting",
            f"{sum(partition_lags) > self.max_lag} AS is_alert",
        )
        lag_table = self.warehouse[CONSUMER_LAG]
        reading = lag_table.append(lag_df).first()
        if reading.is_alert:
            self.on_alert(reading)
        merge_small_loads(lag_table)
        return reading

    def _consumed(self) -> dict[int, _PartitionProgress]:
        log_entries = self.warehouse[INGEST_LOG].read([self.feed.name])
        progress_df = (
            log_entries.selectExpr(
                "explode(last_offsets) AS (partition_id, log_offset)", "*"
            )
            .groupBy("partition_id")
            .agg(
                expr("max(log_offset)"),
                expr("coalesce(sum(message_counts[partition_id]), 0)"),
                expr("max(last_arrivals[partition_id])"),
            )
        )
        start_offsets = self.warehouse.start_position(self.feed)
        initial = {
            partition: _PartitionProgress(offset, 0, None)
            for partition, offset in start_offsets.items()
        }
        return initial | {
            partition: _PartitionProgress(*rest)
            for partition, *rest in progress_df.collect()
        }

    def _count_arrivals(self, consumed: dict[int, _PartitionProgress]) -> None:
        """Advance each partition head past new messages. Its ``arrival`` is the backlog start."""
        for partition, committed in consumed.items():
            if committed.offset >= self._heads.get(partition, committed).offset:
                self._heads[partition] = committed._replace(arrival=None)
        head_offsets = {
            partition: head.offset for partition, head in self._heads.items()
        }
        new_message_stats = (
            self.topic.read(self.warehouse.spark, after=head_offsets)
            .groupBy("partition_id")
            .agg(F.max("log_offset"), F.count("*"), unix_micros(F.min("appended_at")))
        )
        for partition, offset, count, first_arrival in new_message_stats.collect():
            head = self._heads.get(partition, _PartitionProgress(0, 0, None))
            backlog_start = first_arrival if head.arrival is None else head.arrival
            self._heads[partition] = _PartitionProgress(
                offset, head.messages + count, backlog_start
            )
