"""A dataset's Bronze, Silver and Quarantine tables."""

from __future__ import annotations

from enum import StrEnum
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedgate.columns import INGEST_TS, RUN_ID
from feedgate.contracts.model import Contract, SilverMode, WriteMode
from feedgate.operators.dedup import dedup_by_contract, latest_per_key
from feedgate.operators.frames import empty_frame, add_missing_columns
from feedgate.operators.history import HistorySpec, build_history
from feedgate.operators.merge import get_rows_to_insert
from feedgate.operators.registry import (
    committed_attempts,
    filter_committed_rows,
    get_last_committed_run_id,
)
from feedgate.operators.validation import Validator
from feedgate.plans.current import CurrentTable
from feedgate.plans.history import HistoryTable
from feedgate.session import run_concurrently
from feedgate.storage.ledger import REGISTRY_TABLE, Ledger
from feedgate.storage.scratch import CheckpointedFrame
from feedgate.storage.tables import Store


class Layer(StrEnum):
    BRONZE = "bronze"
    SILVER = "silver"
    QUARANTINE = "quarantine"


class Layers:
    """A dataset's Bronze (all parsed rows), Silver (valid) and Quarantine (invalid, with errors)."""

    def __init__(self, contract: Contract, store: Store):
        self.contract = contract
        self.store = store
        self.bronze = store.table(contract.bronze_table)
        self.silver = store.table(contract.silver_table)
        self.quarantine = store.table(contract.quarantine_table)
        self._tables = dict(
            zip(Layer, (self.bronze, self.silver, self.quarantine), strict=True)
        )

    @cached_property
    def validator(self) -> Validator:
        return Validator(self.contract.rules)

    @property
    def current(self) -> CurrentTable:
        """Silver as an SCD Type 1 table (latest row per dedup key), for feeds in upsert mode."""
        return CurrentTable(self.silver, self.contract.dedup_keys, self._merge_order)

    def check_rules(self) -> None:
        """Raise `ContractError` if Spark cannot apply the contract's rules to its schema."""
        self.validator.check_fits(self.contract, self.store.spark)

    def stored(self, layer: Layer, all_columns: bool = False) -> DataFrame:
        """Read all rows of a layer, committed or not. The result is empty if nothing was written.

        Uses the contract's schema. `all_columns` also includes columns from earlier contracts.
        """
        table = self._tables[layer]
        schema = self._columns(layer)
        if all_columns and table.exists():
            return add_missing_columns(table.read(), schema)
        return table.read(schema)

    def committed(self) -> dict[Layer, DataFrame]:
        """Return the committed view of each layer, with each file's rows exactly once.

        A merged Silver table is not filtered, because merges are idempotent.
        """
        contract = self.contract
        attempts = self.committed_attempts()

        def read_committed(layer: Layer) -> DataFrame:
            if layer == Layer.BRONZE and contract.write_mode == WriteMode.OVERWRITE:
                last_run_id = get_last_committed_run_id(
                    Ledger(self.store).read(REGISTRY_TABLE), contract.dataset
                )
                return self.stored(layer).where(col(RUN_ID) == last_run_id)
            if layer == Layer.SILVER and contract.silver_mode != SilverMode.APPEND:
                return self.stored(layer)
            return filter_committed_rows(self.stored(layer), attempts)

        return {layer: read_committed(layer) for layer in Layer}

    def committed_attempts(self) -> CheckpointedFrame:
        """Return `_source_file` and `_run_id` for attempts whose rows are visible to readers."""
        ledger = Ledger(self.store)
        return committed_attempts(
            ledger.read(REGISTRY_TABLE), self.contract.dataset, ledger.deliveries()
        )

    def distribute(
        self, bronze_df: DataFrame, write_id: str | None = None
    ) -> DataFrame:
        """Validate Bronze rows, write them to Silver or Quarantine, and return the rejected rows."""
        writes = [
            partial(
                self.quarantine.append, self.validator.invalid(bronze_df), write_id
            ),
            partial(self.add_to_silver, self.validator.valid(bronze_df), write_id),
        ]
        rejected_df, _ = run_concurrently(self.store.spark, writes)
        return rejected_df

    def add_to_silver(self, valid_df: DataFrame, write_id: str | None = None) -> None:
        """Write valid rows to Silver using the contract's `silver_mode` and dedup settings."""
        match self.contract.silver_mode:
            case SilverMode.APPEND:
                self.silver.append(dedup_by_contract(valid_df, self.contract), write_id)
            case SilverMode.INSERT_NEW:
                existing_df = self.stored(Layer.SILVER)
                inserts_df = get_rows_to_insert(
                    existing_df, valid_df, self.contract.dedup_keys, self._merge_order
                )
                self.silver.append(inserts_df, write_id)
            case SilverMode.UPSERT:
                self.current.merge(valid_df, write_id)
            case SilverMode.HISTORY:
                self._history.merge(valid_df)

    def replace_silver(self, valid_df: DataFrame) -> None:
        """Rebuild Silver from scratch using only the given valid rows."""
        match self.contract.silver_mode:
            case SilverMode.APPEND:
                self.silver.replace(dedup_by_contract(valid_df, self.contract))
            case SilverMode.INSERT_NEW | SilverMode.UPSERT:
                latest_df = latest_per_key(
                    valid_df, self.contract.dedup_keys, self._merge_order
                )
                self.silver.replace(latest_df)
            case SilverMode.HISTORY:
                self._history.replace(valid_df)

    @property
    def _merge_order(self) -> list[str]:
        """The ordering columns that determine the latest row per key."""
        order_cols = [
            self.contract.dedup_order_col,
            INGEST_TS,
            *self.contract.attributes,
        ]
        return list(dict.fromkeys(order_cols))

    @property
    def _history(self) -> HistoryTable:
        contract = self.contract
        spec = HistorySpec(
            contract.dedup_keys, contract.dedup_order_col, contract.attributes
        )
        return HistoryTable(self.store, contract.silver_table, spec)

    def _columns(self, layer: Layer) -> StructType:
        if layer == Layer.QUARANTINE:
            return self.contract.quarantine_schema
        if layer == Layer.SILVER and self.contract.silver_mode == SilverMode.HISTORY:
            empty_df = empty_frame(self.store.spark, self.contract.bronze_schema)
            return build_history(empty_df, self._history.spec).schema
        return self.contract.bronze_schema
