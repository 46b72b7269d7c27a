"""Check that every snapshot query expressible in SQL exactly matches its reference SQL result."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgate.queries import (
    bronze,
    bronze_sql,
    contracts,
    contracts_sql,
    files,
    files_sql,
    ingestion,
    ingestion_sql,
    onboarding,
    onboarding_sql,
    operations,
    operations_sql,
    recovery,
    recovery_sql,
    rules,
    rules_sql,
    scans,
    scans_sql,
    silver,
    silver_sql,
    triage,
    triage_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    bronze.ingest_snapshot_overwrite: bronze_sql.ROWS_AFTER_OVERWRITE,
    bronze.bronze_append_lineage: bronze_sql.LINEAGE_PER_FILE,
    bronze.bronze_append_new_column: bronze_sql.WIDENED_CUSTOMERS,
    bronze.bronze_write_guards: bronze_sql.ROWS_UNDER_GUARDS,
    bronze.bronze_committed_rows: bronze_sql.COMMITTED_EVENTS,
    bronze.bronze_purge_abandoned: bronze_sql.ROWS_AFTER_PURGE,
    bronze.rebuild_from_bronze: bronze_sql.REBUILT_COUNTS,
    contracts.setup_system_tables: contracts_sql.SYSTEM_TABLE_COLUMNS,
    contracts.load_contracts: contracts_sql.CONTRACT_SETTINGS,
    contracts.contract_fields: contracts_sql.DECLARED_FIELDS,
    contracts.check_contracts: contracts_sql.CONTRACT_PROBLEMS,
    files.discover_landing_files: files_sql.LANDED_FILES,
    files.pending_files: files_sql.PENDING_FILES,
    files.redelivered_files: files_sql.REDELIVERED_FILES,
    files.duplicate_file_content: files_sql.DUPLICATE_FILES,
    files.registry_state: files_sql.FILE_STATES,
    files.archive_manifest: files_sql.ARCHIVE_MOVES,
    ingestion.ingest_all_datasets: ingestion_sql.ALL_FILE_COUNTS,
    ingestion.ingest_catalog_tables: ingestion_sql.CATALOG_TABLE_COUNTS,
    ingestion.ingest_one_dataset: ingestion_sql.TRANSFER_COUNTS,
    ingestion.ingest_customer_delimited: ingestion_sql.CUSTOMER_OUTCOMES,
    ingestion.ingest_account_fixed: ingestion_sql.ACCOUNT_OUTCOMES,
    ingestion.ingest_events_json: ingestion_sql.EVENT_OUTCOMES,
    ingestion.ingest_strict_cells: ingestion_sql.STRICT_ACCOUNT_OUTCOMES,
    ingestion.ingest_by_header_names: ingestion_sql.CUSTOMER_OUTCOMES_BY_HEADER,
    ingestion.ingest_redelivered_files: ingestion_sql.CUSTOMER_COUNTS_WITH_REDELIVERIES,
    onboarding.column_profile: onboarding_sql.TRANSFER_PROFILE,
    onboarding.infer_column_types: onboarding_sql.INFERRED_TYPES,
    onboarding.learn_allowed_values: onboarding_sql.LEARNED_VALUE_SETS,
    operations.registry_unfinished_attempts: operations_sql.UNFINISHED_ATTEMPTS,
    operations.audit_daily_summary: operations_sql.DAILY_LOADS,
    operations.audit_bronze_reconcile: operations_sql.AUDIT_BRONZE_RECONCILIATION,
    operations.system_table_consistency: operations_sql.SYSTEM_TABLE_MISMATCHES,
    operations.error_summary: operations_sql.FAILURE_CAUSES,
    operations.failure_recovery_times: operations_sql.RECOVERY_TIMES,
    operations.feed_health: operations_sql.FEED_HEALTH,
    operations.quarantine_rate_alerts: operations_sql.RATE_ALERTS,
    recovery.ingest_incremental_runs: recovery_sql.FILES_BY_LOADING_RUN,
    recovery.ingest_restart_after_stop: recovery_sql.ROWS_AFTER_RESTART,
    recovery.ingest_stop_on_failure: recovery_sql.OUTCOMES_UNTIL_FIRST_FAILURE,
    recovery.ingest_isolate_failures: recovery_sql.FAILURE_AUDIT_TRAIL,
    recovery.ingest_retry_failed_files: recovery_sql.ROWS_AFTER_RETRY,
    rules.rule_not_null: rules_sql.MISSING_VALUE_ERRORS,
    rules.rule_regex: rules_sql.PATTERN_ERRORS,
    rules.rule_range: rules_sql.RANGE_ERRORS,
    rules.rule_in_set: rules_sql.ALLOWED_VALUE_ERRORS,
    rules.rule_expr_cross_field: rules_sql.CROSS_FIELD_ERRORS,
    rules.rule_expr_payload: rules_sql.PAYLOAD_ERRORS,
    rules.rule_when_not_null: rules_sql.GUARDED_ERRORS,
    rules.rule_custom_kind: rules_sql.CHECK_DIGIT_ERRORS,
    rules.rule_lookup: rules_sql.ORPHAN_TRANSFERS,
    rules.validate_by_contract: rules_sql.CONTRACT_ERRORS,
    scans.scan_delimited: scans_sql.CUSTOMER_RECORDS,
    scans.scan_pipe_typed: scans_sql.TRANSFER_RECORDS,
    scans.scan_tsv_drop_malformed: scans_sql.WELL_FORMED_AGENCY_RECORDS,
    scans.scan_delimited_corrupt_records: scans_sql.CUSTOMER_RECORDS_WITH_PARSE_ERRORS,
    scans.scan_latin1: scans_sql.LEGACY_RECORDS,
    scans.scan_multiline_delimited: scans_sql.NOTE_RECORDS,
    scans.scan_json_lines: scans_sql.EVENT_RECORDS,
    scans.scan_json_corrupt_records: scans_sql.MALFORMED_EVENT_LINES,
    scans.scan_json_documents: scans_sql.EVENT_BATCH_RECORDS,
    scans.scan_fixed_width: scans_sql.ACCOUNT_RECORDS,
    scans.scan_fixed_typed: scans_sql.CARD_AUTH_RECORDS,
    silver.dedup_latest_per_file: silver_sql.LATEST_CUSTOMERS_PER_LOAD,
    silver.dedup_composite_keys: silver_sql.LATEST_TRANSFERS_PER_REFERENCE,
    silver.dedup_across_files: silver_sql.LATEST_EVENTS,
    silver.silver_upsert: silver_sql.UPSERTED_CUSTOMERS,
    silver.silver_merge_new_events: silver_sql.INSERTED_EVENTS,
    silver.silver_scd2: silver_sql.ACCOUNT_HISTORY,
    silver.silver_scd2_merge: silver_sql.CUSTOMER_HISTORY,
    silver.quarantine_replay: silver_sql.REPLAYED_CUSTOMERS,
    triage.schema_drift_headers: triage_sql.HEADER_DRIFT,
    triage.schema_drift_json_keys: triage_sql.JSON_KEY_DRIFT,
    triage.schema_drift_record_length: triage_sql.RECORD_LENGTH_DRIFT,
    triage.error_breakdown: triage_sql.REASON_BREAKDOWN,
    triage.contract_change_impact: triage_sql.VALIDATION_CHANGES,
    triage.cast_loss_report: triage_sql.CAST_FAILURES,
    triage.quarantine_unresolved_keys: triage_sql.UNRESOLVED_CUSTOMERS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.fixture(scope="module")
def empty_snapshot(data_dir, tmp_path_factory):
    """Create a snapshot of a new deployment, with every table empty except feed_contracts."""
    snapshot_dir = tmp_path_factory.mktemp("empty_snapshot")
    for path in Path(data_dir).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "feed_contracts" else table[:0],
            snapshot_dir / path.name,
        )
    return str(snapshot_dir)


@pytest.mark.parametrize(
    "query",
    [
        bronze.bronze_append_new_column,
        bronze.bronze_write_guards,
        files.duplicate_file_content,
        ingestion.ingest_all_datasets,
        onboarding.column_profile,
        operations.feed_health,
        triage.cast_loss_report,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_on_empty_snapshot(spark, empty_snapshot, query):
    assert_matches_sql(
        query(spark, empty_snapshot), REFERENCE_SQL[query], empty_snapshot
    )
