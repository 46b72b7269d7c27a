"""Recovery scenarios showing the store's state after repeated, interrupted or failed runs."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedgate.contracts.model import Contract, ReadMode
from feedgate.operators.frames import count_by, union_all, union_with_label
from feedgate.operators.registry import IS_FAILED, IS_PROCESSED, get_pending_files
from feedgate.plans.batch import iter_pending_batches
from feedgate.plans.ingest import ingest
from feedgate.plans.layers import Layer, Layers
from feedgate.plans.results import IngestionError
from feedgate.queries.snapshot import Snapshot
from feedgate.queries.views import count_rows_per_file, with_counts
from feedgate.storage.ledger import (
    AUDIT_TABLE,
    ERROR_LOG_TABLE,
    FAILED,
    PROCESSED,
    REGISTRY_TABLE,
    SUCCESS,
    Ledger,
)

logger = logging.getLogger(__name__)

FIRST_RUN_AT = datetime(2026, 6, 23, tzinfo=UTC)


def ingest_incremental_runs(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Ingest the event feed in three incremental runs and report which run loaded each file.

    The first run sees the files that had landed by `first_run_at`, the second sees all files,
    and the third is a no-op. Run 0 represents all loads before the snapshot.
    """
    snapshot = Snapshot(spark, data_dir)
    contract = snapshot.contracts["events"]
    landing = snapshot.landing
    layers = Layers(contract, snapshot.new_store())
    registry_states = [_get_registry_events(layers)]
    for landing_state in (landing.as_of(first_run_at), landing, landing):
        ingest([contract], landing_state, layers.store)
        registry_states.append(_get_registry_events(layers))
    files_df = landing.data_files([contract]).select("file_path")
    file_runs_df = files_df.join(
        _find_first_processed_run(registry_states), "file_path", "left"
    )
    audit_counts_df = count_by(
        "file_path", new_audit_rows=Ledger(layers.store).read(AUDIT_TABLE)
    )
    return with_counts(
        with_counts(file_runs_df, audit_counts_df), _count_stored_rows(layers)
    )


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a customer run that wrote its rows but never committed them.

    Returns committed row counts per file. These match an uninterrupted run, with no duplicates
    from the restart.
    """
    snapshot = Snapshot(spark, data_dir)
    contract = snapshot.contracts["customer"]
    layers = Layers(contract, snapshot.new_store())
    for batch in iter_pending_batches([layers], snapshot.landing):
        batch.store()
    ingest([contract], snapshot.landing, layers.store)
    row_counts_df = with_counts(
        _get_initial_pending_files(snapshot, contract),
        count_rows_per_file(layers.committed()),
    )
    commit_counts_df = count_by(
        "file_path", processed_events=_get_registry_events(layers).where(IS_PROCESSED)
    )
    return with_counts(row_counts_df, commit_counts_df)


def ingest_stop_on_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the FAILFAST feed up to the first failed file, leaving later files pending."""
    snapshot = Snapshot(spark, data_dir)
    contract = snapshot.contracts["customer_strict"]
    store = snapshot.new_store()
    try:
        ingest([contract], snapshot.landing, store, stop_on_failure=True)
    except IngestionError as error:
        logger.warning("The run stopped: %s", error)
    outcome_expr = f"decode(status, '{SUCCESS}', '{PROCESSED}', '{FAILED}', '{FAILED}', 'NOT_ATTEMPTED')"
    count_columns = ("record_count", "valid_count", "invalid_count")
    return (
        _get_initial_pending_files(snapshot, contract)
        .join(Ledger(store).read(AUDIT_TABLE), "file_path", "left")
        .selectExpr("file_path", f"{outcome_expr} AS outcome", *count_columns)
    )


def ingest_isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the FAILFAST feed with per-file failure isolation and return the run's log entries."""
    snapshot = Snapshot(spark, data_dir)
    ledger = Ledger(snapshot.ingest(snapshot.contracts["customer_strict"]).store)
    audit_df = ledger.read(AUDIT_TABLE)
    registry_df = ledger.read(REGISTRY_TABLE).join(audit_df, "run_id", "left_semi")
    errors_df = ledger.read(ERROR_LOG_TABLE).withColumnRenamed(
        "error_message", "message"
    )
    logs_by_table = {
        "registry": registry_df.select(
            "file_path", "status", "file_size", "processed_at"
        ),
        "audit": audit_df.select("file_path", "status", "record_count", "message"),
        "errors": errors_df.selectExpr("file_path", "error_type AS status", "message"),
    }
    return union_with_label("log_table", logs_by_table).selectExpr(
        "file_path",
        "log_table",
        "status AS entry",
        "file_size",
        "record_count",
        "processed_at IS NOT NULL AS has_processed_at",
        "message IS NOT NULL AS has_message",
    )


def ingest_retry_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the FAILFAST feed, then rerun in PERMISSIVE mode to retry only the failed files."""
    snapshot = Snapshot(spark, data_dir)
    strict_contract = snapshot.contracts["customer_strict"]
    layers = Layers(strict_contract, snapshot.new_store())
    registry_states = [_get_registry_events(layers)]
    for contract in (
        strict_contract,
        replace(strict_contract, mode=ReadMode.PERMISSIVE),
    ):
        ingest([contract], snapshot.landing, layers.store)
        registry_states.append(_get_registry_events(layers))
    file_runs_df = _get_initial_pending_files(snapshot, strict_contract).join(
        _find_first_processed_run(registry_states), "file_path", "left"
    )
    failure_counts_df = count_by(
        "file_path", failed_events=registry_states[-1].where(IS_FAILED)
    )
    return with_counts(
        with_counts(file_runs_df, failure_counts_df), _count_stored_rows(layers)
    )


def _get_initial_pending_files(snapshot: Snapshot, contract: Contract) -> DataFrame:
    files_df = snapshot.landing.data_files([contract])
    return get_pending_files(files_df, snapshot.table(REGISTRY_TABLE)).select(
        "file_path"
    )


def _get_registry_events(layers: Layers) -> DataFrame:
    """Return the dataset's registry events as of this call."""
    return (
        Ledger(layers.store)
        .read(REGISTRY_TABLE)
        .where(col("dataset") == layers.contract.dataset)
    )


def _find_first_processed_run(registry_states: list[DataFrame]) -> DataFrame:
    """Return, for each file, the index of the first registry state that marks it PROCESSED."""
    processed_df = union_all(
        registry_df.where(IS_PROCESSED).selectExpr("file_path", f"{run_number} AS run")
        for run_number, registry_df in enumerate(registry_states)
    )
    return processed_df.groupBy("file_path").agg(F.min("run").alias("loaded_in_run"))


def _count_stored_rows(layers: Layers) -> DataFrame:
    return count_rows_per_file({layer: layers.stored(layer) for layer in Layer})
