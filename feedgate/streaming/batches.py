"""Helpers for idempotent micro-batch processing with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location, which must be on shared storage, and its trigger.

    With an `interval` such as "1 minute" the stream keeps running. Without one it processes the
    available data and stops, which suits scheduled jobs.
    """

    folder: str
    interval: str | None = None


def get_query_id(batch_df: DataFrame) -> str:
    """Return the query id, which is stable across restarts. Only valid inside a batch handler."""
    return batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)


def for_each_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `handler` with each micro-batch and its write id.

    After a failure Spark replays a batch under the same id, and `Table` skips the writes that
    have already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{get_query_id(batch_df)}-{batch_id}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", config.folder).trigger(**trigger).start()
