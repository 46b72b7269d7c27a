"""Operational reports on loads, failures and backlog, built from the system tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgate.monitoring import failures, loads, volumes
from feedgate.queries.snapshot import Snapshot
from feedgate.storage.ledger import AUDIT_TABLE, ERROR_LOG_TABLE, REGISTRY_TABLE

TRAIN_UNTIL = datetime(2026, 5, 1, tzinfo=UTC)


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files loaded and failed, and rows read and quarantined, per dataset and day."""
    return loads.daily_summary(Snapshot(spark, data_dir).table(AUDIT_TABLE))


def audit_bronze_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze row counts with the audit table for each attempt."""
    snapshot = Snapshot(spark, data_dir)
    return loads.reconcile(snapshot.table(AUDIT_TABLE), snapshot.bronze_tables())


def quarantine_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads whose quarantine rate is 100% or over three times the prior four weeks' rate."""
    return loads.detect_error_rate_spikes(Snapshot(spark, data_dir).table(AUDIT_TABLE))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dataset's backlog and load history to diagnose why nothing was ingested."""
    snapshot = Snapshot(spark, data_dir)
    log_dfs = map(snapshot.table, (REGISTRY_TABLE, AUDIT_TABLE))
    return loads.summarize_dataset_health(
        list(snapshot.contracts), snapshot.data_files(), *log_dfs
    )


def system_table_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file loads and mismatches between the registry, audit table and error log."""
    log_dfs = map(
        Snapshot(spark, data_dir).table, (REGISTRY_TABLE, AUDIT_TABLE, ERROR_LOG_TABLE)
    )
    return failures.find_inconsistencies(*log_dfs)


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures by dataset and cause, with counts and first and last occurrence."""
    return failures.summarize_failure_causes(
        Snapshot(spark, data_dir).table(ERROR_LOG_TABLE)
    )


def failure_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to recovery for each failed file, or null if it never loaded."""
    return failures.compute_recovery_times(
        Snapshot(spark, data_dir).table(REGISTRY_TABLE)
    )


def registry_unfinished_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts interrupted by a crash and count their orphaned Bronze rows."""
    snapshot = Snapshot(spark, data_dir)
    return failures.find_unfinished_attempts(
        snapshot.table(REGISTRY_TABLE), snapshot.bronze_tables().values()
    )


def learn_expected_row_counts(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Estimate rows per byte from earlier loads and flag later loads with abnormally few rows."""
    snapshot = Snapshot(spark, data_dir)
    loads_df = volumes.get_loads_with_file_size(
        snapshot.table(AUDIT_TABLE), snapshot.table(REGISTRY_TABLE)
    )
    is_training = col("ingested_at") < train_until
    rows_per_byte_df = volumes.estimate_rows_per_byte(loads_df.where(is_training))
    flagged_df = volumes.flag_low_volume_loads(
        loads_df.where(~is_training), rows_per_byte_df
    )
    return flagged_df.select(
        "run_id", "dataset", "record_count", "expected_rows", "is_suspect"
    )
