"""Incremental maintenance of an SCD Type 1 table (latest row per key)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from feedgate.operators.dedup import latest_per_key
from feedgate.operators.frames import add_missing_columns
from feedgate.operators.merge import upsert_latest
from feedgate.storage.scratch import checkpoint_with_metrics
from feedgate.storage.tables import Table


@dataclass(frozen=True)
class CurrentTable:
    """An SCD Type 1 table. See `upsert` for `keys`, `order_by` and `totals`."""

    table: Table
    keys: Sequence[str]
    order_by: Sequence[str]
    totals: Mapping[str, Column] = field(default_factory=dict)

    def merge(self, changes: DataFrame, write_id: str | None = None) -> None:
        """Upsert a batch in a single write, so an interruption leaves the table unchanged.

        An empty batch writes nothing, except to create the table if it does not exist.
        """
        latest = checkpoint_with_metrics(
            latest_per_key(changes, self.keys, self.order_by, **self.totals)
        )

        def apply_upsert(existing: DataFrame) -> DataFrame:
            target = add_missing_columns(existing, changes.schema)
            return upsert_latest(
                target, latest, self.keys, self.order_by, **self.totals
            )

        if latest.rows or not self.table.exists():
            self.table.rewrite(latest.select(*self.keys).frame, apply_upsert, write_id)
