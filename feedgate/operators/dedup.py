"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from feedgate.columns import RUN_ID, SOURCE_FILE
from feedgate.contracts.model import Contract
from feedgate.functions.names import quoted


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` per key. Nulls sort lowest; null keys are equal.

    Ties are broken by the greatest remaining columns, so the result does not depend on
    partitioning or task retries. `aggregates` are computed over all rows of the key; each adds a
    column, or replaces the column with the same name.

    Uses an aggregation rather than a window to handle skew: with map-side partial aggregation,
    even a hot key sends only one row per task to the shuffle.
    """
    excluded_cols = {name.lower() for name in (*keys, *order_by, *aggregates)}
    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name.lower() not in excluded_cols),
    ]
    latest_struct = expr(f"max(struct({', '.join(map(quoted, sort_cols))})) AS _winner")
    aggregated = rows.groupBy(*map(quoted, keys)).agg(
        latest_struct,
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    top_level_cols = {name.lower() for name in (*keys, *aggregates)}
    return aggregated.selectExpr(
        *[
            (
                quoted(name)
                if name.lower() in top_level_cols
                else f"_winner.{quoted(name)}"
            )
            for name in dict.fromkeys([*rows.columns, *aggregates])
        ]
    )


def dedup_by_contract(rows: DataFrame, contract: Contract) -> DataFrame:
    """Deduplicate valid rows if the contract enables it. The rows must have lineage columns."""
    if not contract.dedup_active:
        return rows
    keys = list(dict.fromkeys([*contract.dedup_keys, RUN_ID, SOURCE_FILE]))
    return latest_per_key(rows, keys, [contract.dedup_order_col])
