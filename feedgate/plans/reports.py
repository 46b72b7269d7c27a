"""Refresh a deployment's monitoring report tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from feedgate.contracts.model import Contract, FileFormat
from feedgate.monitoring import drift, failures, loads
from feedgate.operators.frames import union_with_label
from feedgate.operators.registry import get_backlog, find_redelivered_files
from feedgate.plans.layers import Layer, Layers
from feedgate.session import run_concurrently
from feedgate.sources.landing import LandingZone
from feedgate.storage.ledger import AUDIT_TABLE, ERROR_LOG_TABLE, REGISTRY_TABLE, Ledger
from feedgate.storage.tables import Store

REPORT_SCHEMA = "reports"


def write_reports(
    contracts: Sequence[Contract], landing: LandingZone, store: Store
) -> dict[str, DataFrame]:
    """Overwrite the `reports.<name>` tables for dashboards and alerts, and return them by name."""
    reports = _build_operational_reports(
        contracts, landing, store
    ) | _build_drift_reports(contracts, landing)
    reports_by_table = {
        f"{REPORT_SCHEMA}.{name}": report_df for name, report_df in reports.items()
    }
    write_tasks = [
        partial(store.table(name).replace, report_df)
        for name, report_df in reports_by_table.items()
    ]
    return dict(
        zip(reports_by_table, run_concurrently(store.spark, write_tasks), strict=True)
    )


def _build_operational_reports(
    contracts: Sequence[Contract], landing: LandingZone, store: Store
) -> dict[str, DataFrame]:
    registry_df, audit_df, error_log_df = map(
        Ledger(store).read, (REGISTRY_TABLE, AUDIT_TABLE, ERROR_LOG_TABLE)
    )
    files_df = landing.data_files(contracts)
    bronze_by_dataset = {
        c.dataset: Layers(c, store).stored(Layer.BRONZE) for c in contracts
    }
    return {
        "feed_health": loads.summarize_dataset_health(
            list(bronze_by_dataset), files_df, registry_df, audit_df
        ),
        "pending_files": get_backlog(files_df, registry_df),
        "redelivered_files": find_redelivered_files(files_df, registry_df),
        "daily_loads": loads.daily_summary(audit_df),
        "rate_alerts": loads.detect_error_rate_spikes(audit_df),
        "reconciliation": loads.reconcile(audit_df, bronze_by_dataset),
        "failure_causes": failures.summarize_failure_causes(error_log_df),
        "recovery_times": failures.compute_recovery_times(registry_df),
        "unfinished_attempts": failures.find_unfinished_attempts(
            registry_df, bronze_by_dataset.values()
        ),
        "disagreements": failures.find_inconsistencies(
            registry_df, audit_df, error_log_df, Ledger(store).deliveries()
        ),
    }


def _build_drift_reports(
    contracts: Sequence[Contract], landing: LandingZone
) -> dict[str, DataFrame]:
    reports = {}
    if header_contracts := [c for c in contracts if c.has_header]:
        reports["header_drift"] = drift.header_drift(landing, header_contracts)
    if fixed_width_contracts := [
        c for c in contracts if c.file_format == FileFormat.FIXED
    ]:
        reports["record_length_drift"] = drift.detect_record_length_drift(
            landing, fixed_width_contracts
        )
    if jsonl_contracts := [
        c for c in contracts if c.file_format == FileFormat.JSON and not c.multiline
    ]:
        drift_by_dataset = {
            c.dataset: drift.detect_json_key_drift(landing, c) for c in jsonl_contracts
        }
        reports["json_key_drift"] = union_with_label("dataset", drift_by_dataset)
    return reports
