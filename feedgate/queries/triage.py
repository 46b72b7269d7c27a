"""Data quality reports: rejected rows, schema drift and silent cast failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.columns import SOURCE_FILE
from feedgate.contracts.model import FileFormat
from feedgate.contracts.starters import get_starter_contract
from feedgate.monitoring import drift, quarantine
from feedgate.monitoring.cast_loss import summarize_cast_failures
from feedgate.monitoring.impact import compare_validation_results
from feedgate.operators.validation import Validator
from feedgate.queries.snapshot import Snapshot
from feedgate.queries.views import joined_errors, plain


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze rows and files affected by each quarantine reason, per dataset."""
    snapshot = Snapshot(spark, data_dir)
    return quarantine.reason_breakdown(
        {
            dataset: Validator(snapshot.contracts[dataset].rules).with_errors(bronze_df)
            for dataset, bronze_df in snapshot.bronze_tables().items()
        }
    )


def quarantine_unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose latest delivery was rejected and has not been corrected since."""
    snapshot = Snapshot(spark, data_dir)
    validated_df = Validator(get_starter_contract("customer").rules).with_verdict(
        snapshot.bronze("customer")
    )
    return quarantine.find_unresolved_keys(
        validated_df, snapshot.table("customer_silver"), "customer_id"
    )


def quarantine_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, deterministic sample of 20 rejected transfers per reason for review."""
    rejected_df = _get_rejected_transfers(Snapshot(spark, data_dir))
    return quarantine.sample_per_reason(
        rejected_df, [SOURCE_FILE, "transfer_id"]
    ).select(
        "error_text",
        "sample_no",
        "error_rows",
        plain(SOURCE_FILE),
        "transfer_id",
        joined_errors(),
    )


def rule_fix_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize transfer rejection reasons so that fixes release quarantined rows soonest."""
    return quarantine.prioritize_fixes(
        _get_rejected_transfers(Snapshot(spark, data_dir))
    )


def contract_change_impact(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "customer",
    draft: str = "drafts/customer_next.json",
) -> DataFrame:
    """Count Bronze rows a draft contract would release, quarantine or reject for other reasons."""
    snapshot = Snapshot(spark, data_dir)
    changes_df = compare_validation_results(
        snapshot.bronze(dataset),
        snapshot.contracts[dataset],
        snapshot.metadata.draft(draft),
    )
    error_cols = map(joined_errors, ("old_errors", "new_errors"))
    return changes_df.select("effect", *error_cols, "row_count", "file_count")


def schema_drift_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer files whose header differs from their contract."""
    snapshot = Snapshot(spark, data_dir)
    datasets = ("customer", "customer_agency", "customer_strict")
    return drift.header_drift(
        snapshot.landing, [snapshot.contracts[name] for name in datasets]
    )


def schema_drift_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys in event files that are undeclared, always missing or sometimes missing."""
    snapshot = Snapshot(spark, data_dir)
    return drift.detect_json_key_drift(snapshot.landing, snapshot.contracts["events"])


def schema_drift_record_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fixed-width files whose most common line length differs from their layout width."""
    snapshot = Snapshot(spark, data_dir)
    fixed_width_contracts = [
        c for c in snapshot.contracts.values() if c.file_format == FileFormat.FIXED
    ]
    return drift.detect_record_length_drift(snapshot.landing, fixed_width_contracts)


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize non-empty values that were cast to null in customer, transfer and account files."""
    snapshot = Snapshot(spark, data_dir)
    datasets = ("customer", "transfer", "account")
    return summarize_cast_failures(
        snapshot.landing, [snapshot.contracts[name] for name in datasets]
    )


def _get_rejected_transfers(snapshot: Snapshot) -> DataFrame:
    return Validator(snapshot.contracts["transfer"].rules).invalid(
        snapshot.bronze("transfer")
    )
