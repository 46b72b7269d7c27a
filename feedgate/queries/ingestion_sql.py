"""DuckDB reference SQL for the queries in `ingestion`."""

from __future__ import annotations

from feedgate.queries import rules_sql as rules
from feedgate.queries import scans_sql as scans
from feedgate.queries.files_sql import PENDING_FILES, REDELIVERED_FILES


def pending_paths_sql(dataset: str, files: str = PENDING_FILES) -> str:
    return f"SELECT file_path FROM ({files}) WHERE dataset = '{dataset}'"


def pending_rows_sql(dataset: str, records_sql: str, errors_expr: str = "''") -> str:
    """Build a query for the records in a dataset's pending files, with an `errors` column."""
    return f"""
    SELECT *, {errors_expr} AS errors FROM ({records_sql}) WHERE source_file IN ({pending_paths_sql(dataset)})"""


def file_counts_sql(
    dataset: str,
    records_sql: str,
    errors_expr: str,
    dedup_key: str | None = None,
    files: str = PENDING_FILES,
) -> str:
    """Build a query for the expected row counts of a dataset's `files`, assuming none fail.

    The Silver count is deduplicated by `dedup_key`, if given.
    """
    silver_count_arg = f"DISTINCT {dedup_key}" if dedup_key else "*"
    return f"""
    SELECT '{dataset}' AS dataset, file_path, 'SUCCESS' AS status, count(errors) AS record_count,
           count(*) FILTER (errors = '') AS valid_count,
           count(*) FILTER (errors <> '') AS invalid_count,
           count({silver_count_arg}) FILTER (errors = '') AS silver_count
    FROM ({pending_paths_sql(dataset, files)})
    LEFT JOIN (SELECT *, {errors_expr} AS errors FROM ({records_sql})) ON source_file = file_path
    GROUP BY file_path"""


def _with_layer_sql(rows_sql: str) -> str:
    return (
        f"SELECT if(errors = '', 'silver', 'quarantine') AS layer, * FROM ({rows_sql})"
    )


def _customer_outcomes_sql(records_sql: str) -> str:
    return f"""
    {_with_layer_sql(pending_rows_sql("customer", records_sql, rules.CUSTOMER_ERRORS))}
    QUALIFY errors <> '' OR 1 = row_number() OVER (
        PARTITION BY errors, source_file, customer_id
        ORDER BY created_ts DESC, name DESC, email DESC, age DESC)"""


ACCOUNT_OUTCOMES = _with_layer_sql(
    pending_rows_sql("account", scans.ACCOUNT_RECORDS, rules.ACCOUNT_ERRORS)
)
EVENT_OUTCOMES = _with_layer_sql(
    pending_rows_sql("events", scans.EVENT_RECORDS, rules.EVENT_ERRORS)
)
CUSTOMER_OUTCOMES = _customer_outcomes_sql(scans.CUSTOMER_RECORDS)
CUSTOMER_OUTCOMES_BY_HEADER = _customer_outcomes_sql(scans.CUSTOMER_RECORDS_BY_HEADER)

_BLANKS_AS_NULLS = f"""
SELECT * REPLACE (nullif(account_id, '') AS account_id, nullif(status, '') AS status)
FROM ({scans.ACCOUNT_RECORDS})
"""
_STRICT_ACCOUNT_ERRORS = rules.errors_sql(
    *rules.not_null("account_id", "status"),
    (
        "_corrupt_record:PARSE_ERROR",
        f"""(balance IS NULL AND {scans.line_slice_sql(12, 23, "raw_line")} <> '')
         OR (as_of_date IS NULL AND {scans.line_slice_sql(24, 31, "raw_line")} <> '')""",
    ),
    rules.ACCOUNT_STATUS_CHECK,
)
STRICT_ACCOUNT_OUTCOMES = _with_layer_sql(
    pending_rows_sql("account", _BLANKS_AS_NULLS, _STRICT_ACCOUNT_ERRORS)
)

_LEGACY_ERRORS = rules.errors_sql(
    *rules.not_null("customer_id", "name"),
    ("_corrupt_record:PARSE_ERROR", "malformed"),
    *rules.CUSTOMER_CHECKS,
)
_CARD_AUTH_ERRORS = rules.errors_sql(
    *rules.not_null("auth_id", "merchant", "auth_ts"),
    ("amount:RANGE", "amount < 0"),
    ("installments:RANGE", "installments NOT BETWEEN 1 AND 12"),
)
_NOTE_ERRORS = rules.errors_sql(*rules.not_null("note_id", "customer_id"))

ACCOUNT_COUNTS = file_counts_sql("account", scans.ACCOUNT_RECORDS, rules.ACCOUNT_ERRORS)
EVENT_COUNTS = file_counts_sql("events", scans.EVENT_RECORDS, rules.EVENT_ERRORS)
TRANSFER_COUNTS = file_counts_sql(
    "transfer", scans.TRANSFER_CELLS, rules.TRANSFER_ERRORS, "transfer_id"
)

_CUSTOMER_FEED = (
    "customer",
    scans.CUSTOMER_CELLS,
    rules.CUSTOMER_ERRORS,
    "customer_id",
)
CUSTOMER_COUNTS = file_counts_sql(*_CUSTOMER_FEED)
CUSTOMER_COUNTS_WITH_REDELIVERIES = file_counts_sql(
    *_CUSTOMER_FEED, files=f"({PENDING_FILES}) UNION ALL BY NAME ({REDELIVERED_FILES})"
)

RELAXED_STRICT_COUNTS = f"""
SELECT *, file_path IN (SELECT source_file FROM ({scans.STRICT_CELLS}) WHERE malformed) AS fails
FROM ({file_counts_sql("customer_strict", scans.STRICT_CELLS, rules.CUSTOMER_ERRORS, "customer_id")})
"""
STRICT_COUNTS = f"""
SELECT * EXCLUDE (fails) FROM ({RELAXED_STRICT_COUNTS}) WHERE NOT fails
UNION ALL
SELECT dataset, file_path, 'FAILED', 0, 0, 0, 0 FROM ({RELAXED_STRICT_COUNTS}) WHERE fails
"""

ALL_FILE_COUNTS = " UNION ALL ".join(
    [
        ACCOUNT_COUNTS,
        CUSTOMER_COUNTS,
        EVENT_COUNTS,
        STRICT_COUNTS,
        TRANSFER_COUNTS,
        file_counts_sql("card_auth", scans.CARD_AUTH_RECORDS, _CARD_AUTH_ERRORS),
        file_counts_sql("case_notes", scans.NOTE_RECORDS, _NOTE_ERRORS),
        file_counts_sql(
            "customer_agency", scans.WELL_FORMED_AGENCY_RECORDS, rules.CUSTOMER_ERRORS
        ),
        file_counts_sql("customer_legacy", scans.LEGACY_CELLS, _LEGACY_ERRORS),
        file_counts_sql("events_batch", scans.EVENT_BATCH_RECORDS, rules.EVENT_ERRORS),
    ]
)

CATALOG_TABLE_COUNTS = f"""
WITH loads AS ({CUSTOMER_COUNTS} UNION ALL {ACCOUNT_COUNTS} UNION ALL {EVENT_COUNTS}),
entries AS (
    SELECT dataset || '_' || layer AS table_name, file_path,
           CASE layer WHEN 'bronze' THEN record_count WHEN 'silver' THEN silver_count
                      ELSE invalid_count END AS stored
    FROM (VALUES ('customer'), ('account'), ('events')) AS feeds(dataset)
    LEFT JOIN loads USING (dataset), (VALUES ('bronze'), ('silver'), ('quarantine')) AS l(layer)
    UNION ALL SELECT 'ingestion_audit', file_path, 1 FROM loads
    UNION ALL SELECT 'ingestion_file_registry', file_path, 2 FROM loads
    UNION ALL SELECT 'ingestion_file_registry', file_path, 1 FROM ingestion_file_registry
    UNION ALL SELECT 'ingestion_errors', NULL, 0
)
SELECT table_name, CAST(coalesce(sum(stored), 0) AS bigint) AS row_count,
       count(DISTINCT file_path) FILTER (stored > 0) AS file_count
FROM entries GROUP BY table_name
"""
