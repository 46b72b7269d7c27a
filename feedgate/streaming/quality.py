"""Streaming data quality monitoring for a feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from feedgate.columns import INGEST_TS
from feedgate.functions.instants import micros_between
from feedgate.functions.names import column
from feedgate.operators.validation import IS_VALID, Validator
from feedgate.session import scoped_settings
from feedgate.storage.tables import Table
from feedgate.streaming.batches import StreamConfig, for_each_batch

# Few partitions suffice: state is one row per day, and rows are pre-aggregated before the shuffle.
_STATE_PARTITIONS = 2


def track_daily_quality(
    stream_df: DataFrame,
    validator: Validator,
    event_time_col: str,
    metrics_table: Table,
    config: StreamConfig,
    late_threshold: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Maintain a table of total, invalid and late row counts per UTC day of event time.

    No watermark is set, because late rows must be counted rather than dropped.
    """
    event_time = column(event_time_col)
    is_late = micros_between(event_time, INGEST_TS) > late_threshold // timedelta(
        microseconds=1
    )
    daily_df = (
        validator.with_verdict(stream_df)
        .groupBy(window(event_time, "1 day"))
        .agg(
            expr("count(1) AS row_count"),
            expr(f"count_if(NOT {IS_VALID}) AS invalid_count"),
            count_if(is_late).alias("late_count"),
        )
        .selectExpr(
            "window.start AS window_start", "row_count", "invalid_count", "late_count"
        )
    )
    state_conf = {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    with scoped_settings(stream_df.sparkSession, state_conf):
        # No write id: the overwrite is idempotent, and a replayed batch must run to save its state.
        return for_each_batch(
            daily_df, config, lambda df, _: metrics_table.replace(df), "complete"
        )
