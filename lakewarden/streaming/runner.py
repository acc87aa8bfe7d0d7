"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 5

BatchHandler = Callable[[DataFrame, str], None]


def start(writer: DataStreamWriter, work_dir: str, every: str | None) -> StreamingQuery:
    """Start a streaming query with its checkpoint in the job's working directory."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    work_dir: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and a delivery ID that is stable across replays."""
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
    )
    return start(writer, work_dir, every)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others before raising its error."""
    try:
        running = list(queries)
        while running:
            # Poll round-robin so that a long-running query cannot mask another query's failure.
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
