"""Reprocess stored rows. No other run may write to the dataset concurrently."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from feedgate.columns import ERRORS, RUN_ID
from feedgate.contracts.model import SilverMode, WriteMode
from feedgate.errors import WriteRefused
from feedgate.functions.names import quoted
from feedgate.operators.joins import lookup_join
from feedgate.operators.registry import get_abandoned_attempts, filter_committed_rows
from feedgate.plans.layers import Layer, Layers
from feedgate.session import run_concurrently
from feedgate.storage.ledger import REGISTRY_TABLE, Ledger
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics
from feedgate.storage.tables import Table


def rebuild(layers: Layers) -> DataFrame:
    """Rebuild Silver and Quarantine from committed Bronze rows using the current contract.

    The source files are not needed. Rows keep their lineage, and Bronze and the registry are
    unchanged. Also use this to migrate a dataset to another `silver_mode`; in insert_new mode,
    the latest row per key is kept. Returns the Bronze rows that were reprocessed.
    """
    contract = layers.contract
    if contract.write_mode != WriteMode.APPEND:
        raise WriteRefused(
            f"Under write mode {contract.write_mode}, Bronze lacks loaded rows"
        )
    committed_df = filter_committed_rows(
        layers.stored(Layer.BRONZE), layers.committed_attempts()
    )
    write_tasks = [
        partial(layers.replace_silver, layers.validator.valid(committed_df)),
        partial(layers.quarantine.replace, layers.validator.invalid(committed_df)),
    ]
    run_concurrently(layers.store.spark, write_tasks)
    return committed_df


def replay_quarantine(layers: Layers) -> None:
    """Revalidate quarantined rows and move those that now pass to Silver.

    Valid rows keep their lineage and are appended as is or merged, depending on `silver_mode`.
    The rest stay quarantined with updated errors. Silver is written first and rows it already
    contains are skipped, so an interrupted replay is safe to rerun.
    """
    quarantined_df = layers.stored(Layer.QUARANTINE, all_columns=True).drop(ERRORS)
    valid_df = layers.validator.valid(quarantined_df)
    if layers.contract.silver_mode == SilverMode.APPEND:
        layers.silver.append(_exclude_existing_silver_rows(valid_df, layers))
    else:
        layers.add_to_silver(valid_df)
    layers.quarantine.replace(layers.validator.invalid(quarantined_df))


def purge_abandoned(layers: Layers) -> None:
    """Delete rows from attempts that failed, were interrupted, lost a race or were superseded.

    Afterwards, even readers that do not check the registry see each file only once. Rows whose run
    id is not in the registry are kept. A merged Silver table is left unchanged, because a retry
    adds nothing to it and the abandoned attempt's row may be the only one for its key.
    """
    contract = layers.contract
    ledger = Ledger(layers.store)
    abandoned_attempts = get_abandoned_attempts(
        ledger.read(REGISTRY_TABLE), contract.dataset, ledger.deliveries()
    )
    tables = [layers.bronze, layers.quarantine]
    if contract.silver_mode == SilverMode.APPEND:
        tables.append(layers.silver)
    purge_tasks = [
        partial(_purge_abandoned_rows, table, abandoned_attempts)
        for table in tables
        if table.exists()
    ]
    run_concurrently(layers.store.spark, purge_tasks)


def _purge_abandoned_rows(table: Table, abandoned_attempts: CheckpointedFrame) -> None:
    df = table.read()
    if not lookup_join(
        df.select(RUN_ID), abandoned_attempts, [RUN_ID], "left_semi"
    ).isEmpty():
        table.replace(lookup_join(df, abandoned_attempts, [RUN_ID], "left_anti"))


def _exclude_existing_silver_rows(valid_df: DataFrame, layers: Layers) -> DataFrame:
    # Duplicate rows within an attempt pass or fail together, so Silver has all copies or none.
    if not layers.silver.exists():
        return valid_df
    join_keys = layers.contract.bronze_schema.names
    candidates = checkpoint_with_metrics(
        valid_df.selectExpr(*map(quoted, join_keys)).distinct()
    )
    existing_df = lookup_join(
        layers.stored(Layer.SILVER), candidates, join_keys, "left_semi"
    )
    return lookup_join(
        valid_df,
        checkpoint_with_metrics(existing_df.distinct()),
        join_keys,
        "left_anti",
    )
