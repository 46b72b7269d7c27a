"""Streaming upserts of Bronze rows into a current-state table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from feedgate.errors import ContractError
from feedgate.plans.layers import Layers
from feedgate.session import run_concurrently
from feedgate.streaming.batches import StreamConfig, for_each_batch

VERSIONS_SEEN = "versions_seen"


def upsert_rows(
    stream_df: DataFrame, layers: Layers, config: StreamConfig
) -> StreamingQuery:
    """Upsert the latest valid row per dedup key into Silver, and quarantine invalid rows.

    `versions_seen` counts the valid rows per key. State is kept in the target table, so late rows
    are never dropped, and neither arrival order nor batch size affects the result.
    """
    contract = layers.contract
    if not contract.dedup_active:
        raise ContractError(
            f"{contract.dataset}: upserts need dedup_keys and dedup_order_col"
        )
    target = replace(layers.current, totals={VERSIONS_SEEN: F.sum(VERSIONS_SEEN)})

    def upsert_batch(batch_df: DataFrame, write_id: str) -> None:
        updates_df = layers.validator.valid(batch_df).withColumn(
            VERSIONS_SEEN, lit(1).cast("bigint")
        )
        writes = [
            partial(
                layers.quarantine.append, layers.validator.invalid(batch_df), write_id
            ),
            partial(target.merge, updates_df, write_id),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    return for_each_batch(stream_df, config, upsert_batch)
