"""DuckDB SQL equivalents of the queries in `recovery`."""

from feedgate.queries.files_sql import DATA_FILES
from feedgate.queries.ingestion_sql import (
    CUSTOMER_COUNTS,
    EVENT_COUNTS,
    RELAXED_STRICT_COUNTS,
    STRICT_COUNTS,
)

_LAYER_ROWS = """
    coalesce(record_count, 0) AS bronze_rows, coalesce(silver_count, 0) AS silver_rows,
    coalesce(invalid_count, 0) AS quarantine_rows"""

FILES_BY_LOADING_RUN = f"""
SELECT file_path,
       CASE WHEN status IS NULL THEN 0 WHEN modified_at < '2026-06-23 00:00:00+00' THEN 1
            ELSE 2 END AS loaded_in_run,
       CAST(status IS NOT NULL AS bigint) AS new_audit_rows, {_LAYER_ROWS}
FROM ({DATA_FILES}) LEFT JOIN ({EVENT_COUNTS}) USING (dataset, file_path)
WHERE dataset = 'events'
"""

ROWS_AFTER_RESTART = f"""
SELECT file_path, {_LAYER_ROWS}, CAST(1 AS bigint) AS processed_events FROM ({CUSTOMER_COUNTS})
"""

OUTCOMES_UNTIL_FIRST_FAILURE = f"""
WITH files AS ({STRICT_COUNTS}), attempted AS (
    SELECT * FROM files
    WHERE (file_path > (SELECT min(file_path) FROM files WHERE status = 'FAILED')) IS NOT TRUE
)
SELECT file_path,
       coalesce(replace(attempted.status, 'SUCCESS', 'PROCESSED'), 'NOT_ATTEMPTED') AS outcome,
       attempted.record_count, attempted.valid_count, attempted.invalid_count
FROM files LEFT JOIN attempted USING (file_path)
"""

FAILURE_AUDIT_TRAIL = f"""
WITH files AS (
    SELECT *, status = 'FAILED' AS failed
    FROM ({STRICT_COUNTS}) JOIN landing_files USING (file_path)
)
SELECT file_path, 'audit' AS log_table, status AS entry, CAST(NULL AS bigint) AS file_size,
       record_count, false AS has_processed_at, failed AS has_message
FROM files
UNION ALL
SELECT file_path, 'registry', 'DISCOVERED', file_size, NULL, false, false FROM files
UNION ALL
SELECT file_path, 'registry', if(failed, 'FAILED', 'PROCESSED'), file_size, NULL, NOT failed, false
FROM files
UNION ALL
SELECT file_path, 'errors', 'INGESTION_FAILURE', NULL, NULL, false, true FROM files WHERE failed
"""

ROWS_AFTER_RETRY = f"""
SELECT file_path, if(fails, 2, 1) AS loaded_in_run,
       if(fails, 1, 0) + (SELECT count(*) FROM ingestion_file_registry AS earlier
                          WHERE earlier.status = 'FAILED' AND earlier.dataset = files.dataset
                            AND earlier.file_path = files.file_path) AS failed_events,
       {_LAYER_ROWS}
FROM ({RELAXED_STRICT_COUNTS}) AS files
"""
