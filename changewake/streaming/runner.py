"""Helpers for running streaming queries with exactly-once table writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changewake.sources.table import Batch


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` for every micro-batch of ``stream_df``.

    On restart, Spark replays the unfinished batch with the same ID. Handlers pass the `Batch` to
    each table they write, and tables that have already committed it skip it. The stream is
    identified by its checkpoint's query ID, so batch IDs from a new checkpoint never collide.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if stream_id is None:
            raise RuntimeError(
                "Batches cannot be told apart without PySpark's pinned threads"
            )
        batch_handler(batch_df, Batch(stream_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
