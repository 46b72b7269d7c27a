"""The system tables: audit, error log and file registry.

All three are append-only, and a run id links the rows of one attempt to ingest one file. The
registry's PROCESSED event is an attempt's last write and its commit point.

A path usually corresponds to one delivery. When a path is deliberately reloaded, a fourth table
records which delivery each attempt belongs to, and whether it replaces earlier deliveries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedgate.operators.frames import empty_frame
from feedgate.session import run_concurrently
from feedgate.storage.tables import Store

AUDIT_TABLE = "ingestion_audit"
ERROR_LOG_TABLE = "ingestion_errors"
REGISTRY_TABLE = "ingestion_file_registry"
DELIVERIES_TABLE = "ingestion_deliveries"

# Values of `status` in the registry and audit tables, and of `error_type` in the error log.
DISCOVERED = "DISCOVERED"
PROCESSED = "PROCESSED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
INGESTION_FAILURE = "INGESTION_FAILURE"

ATTEMPT_COLUMNS = ("run_id", "dataset", "file_path", "file_name", "file_size")

_TEXT = StringType()
_COUNT = LongType()
_INSTANT = TimestampType()

# Columns of the system tables, in stored order.
_SYSTEM_TABLE_COLUMNS = {
    AUDIT_TABLE: {
        "run_id": _TEXT,
        "dataset": _TEXT,
        "file_path": _TEXT,
        "ingested_at": _INSTANT,
        "record_count": _COUNT,
        "valid_count": _COUNT,
        "invalid_count": _COUNT,
        "status": _TEXT,
        "message": _TEXT,
    },
    ERROR_LOG_TABLE: {
        "run_id": _TEXT,
        "dataset": _TEXT,
        "file_path": _TEXT,
        "error_ts": _INSTANT,
        "error_type": _TEXT,
        "error_message": _TEXT,
    },
    REGISTRY_TABLE: {
        "dataset": _TEXT,
        "file_path": _TEXT,
        "file_name": _TEXT,
        "file_size": _COUNT,
        "discovered_at": _INSTANT,
        "processed_at": _INSTANT,
        "run_id": _TEXT,
        "status": _TEXT,
    },
}
SYSTEM_SCHEMAS = {
    table: StructType([StructField(*column) for column in columns.items()])
    for table, columns in _SYSTEM_TABLE_COLUMNS.items()
}
DELIVERY_COLUMNS = (
    "run_id string, dataset string, file_path string, delivery bigint, fingerprint string, "
    "replaces boolean"
)


class Ledger:
    """Reads and writes a store's system tables, one batch of files at a time.

    An *attempt* is a row of `ATTEMPT_COLUMNS`. An *outcome* adds record_count, invalid_count and
    `failure`, an error message that is null on success.
    """

    def __init__(self, store: Store):
        self._store = store

    def read(self, table_name: str) -> DataFrame:
        """Read a system table, returning an empty DataFrame if nothing has been logged yet."""
        return self._store.table(table_name).read(SYSTEM_SCHEMAS[table_name])

    def deliveries(self) -> DataFrame:
        """Read the deliveries table. Attempts without an entry belong to delivery 0."""
        return self._store.table(DELIVERIES_TABLE).read(
            StructType.fromDDL(DELIVERY_COLUMNS)
        )

    def record_deliveries(self, attempts: DataFrame) -> None:
        """Record the delivery of each attempt. This has no effect until the attempt commits."""
        schema = StructType.fromDDL(DELIVERY_COLUMNS)
        self._store.table(DELIVERIES_TABLE).append(attempts.to(schema))

    def create_missing(self) -> list[str]:
        """Create any missing system tables as empty tables and return their names."""
        missing = [
            name for name in SYSTEM_SCHEMAS if not self._store.table(name).exists()
        ]
        for name in missing:
            self._store.table(name).append(
                empty_frame(self._store.spark, SYSTEM_SCHEMAS[name])
            )
        return missing

    def record_start(self, attempts: DataFrame, write_id: str | None = None) -> None:
        """Register attempts as DISCOVERED before any of their rows are written."""
        self._append(
            REGISTRY_TABLE,
            attempts,
            write_id,
            status=f"'{DISCOVERED}'",
            discovered_at="now()",
            processed_at="NULL",
        )

    def record_outcomes(
        self, outcomes: DataFrame, any_failed: bool, write_id: str | None = None
    ) -> None:
        """Write audit and error records, and only then commit the attempts in the registry."""
        writers = (
            [self.record_audit, self.record_errors]
            if any_failed
            else [self.record_audit]
        )
        run_concurrently(
            self._store.spark, [partial(fn, outcomes, write_id) for fn in writers]
        )
        self.record_end(outcomes, write_id)

    def record_end(self, outcomes: DataFrame, write_id: str | None = None) -> None:
        """Append each attempt's final status, PROCESSED or FAILED, to the registry."""
        self._append(
            REGISTRY_TABLE,
            outcomes,
            write_id,
            status=f"if(failure IS NULL, '{PROCESSED}', '{FAILED}')",
            discovered_at="now()",
            processed_at="if(failure IS NULL, now(), NULL)",
        )

    def record_audit(self, outcomes: DataFrame, write_id: str | None = None) -> None:
        """Append each attempt's record counts and status to the audit table."""
        self._append(
            AUDIT_TABLE,
            outcomes,
            write_id,
            ingested_at="now()",
            valid_count="record_count - invalid_count",
            status=f"if(failure IS NULL, '{SUCCESS}', '{FAILED}')",
            message="failure",
        )

    def record_errors(self, outcomes: DataFrame, write_id: str | None = None) -> None:
        """Append failed attempts to the error log."""
        self._append(
            ERROR_LOG_TABLE,
            outcomes.where("failure IS NOT NULL"),
            write_id,
            error_ts="now()",
            error_type=f"'{INGESTION_FAILURE}'",
            error_message="failure",
        )

    def _append(
        self,
        table_name: str,
        df: DataFrame,
        write_id: str | None = None,
        **column_exprs: str,
    ) -> None:
        """Cast to the table schema and append, selecting columns by SQL expression or by name."""
        columns = [
            f"CAST({column_exprs.get(name, name)} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in _SYSTEM_TABLE_COLUMNS[table_name].items()
        ]
        self._store.table(table_name).append(df.selectExpr(*columns), write_id)
