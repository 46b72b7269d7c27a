"""DuckDB SQL equivalents of the queries in `operations`."""

from feedgate.queries.contracts_sql import ACTIVE_CONTRACTS
from feedgate.queries.files_sql import (
    DATA_FILES,
    FIRST_COMMITS,
    PENDING_FILES,
    PROCESSED_EVENTS,
)

_BRONZE_RUNS = """
SELECT dataset, _run_id AS run_id, count(*) AS stored_rows
FROM (SELECT 'customer' AS dataset, _run_id FROM customer_bronze
      UNION ALL SELECT 'account', _run_id FROM account_bronze
      UNION ALL SELECT 'events', _run_id FROM events_bronze
      UNION ALL SELECT 'transfer', _run_id FROM transfer_bronze)
GROUP BY ALL
"""
_SUCCESSFUL_LOADS = """
SELECT *, CAST(ingested_at AS date) AS load_date FROM ingestion_audit WHERE status = 'SUCCESS'
"""

DAILY_LOADS = """
SELECT *, invalid_count / nullif(record_count, 0) AS invalid_share
FROM (SELECT dataset, CAST(ingested_at AS date) AS load_date,
             count(*) FILTER (status = 'SUCCESS') AS success_attempts,
             count(*) FILTER (status = 'FAILED') AS failed_attempts,
             count(DISTINCT file_path) AS file_count,
             CAST(sum(if(status = 'SUCCESS', record_count, 0)) AS bigint) AS record_count,
             CAST(sum(if(status = 'SUCCESS', valid_count, 0)) AS bigint) AS valid_count,
             CAST(sum(if(status = 'SUCCESS', invalid_count, 0)) AS bigint) AS invalid_count
      FROM ingestion_audit GROUP BY 1, 2)
"""

AUDIT_BRONZE_RECONCILIATION = f"""
SELECT dataset, run_id, record_count AS audited_rows, coalesce(stored_rows, 0) AS bronze_rows,
       CASE WHEN audited_rows IS NULL THEN 'NOT_AUDITED'
            WHEN audited_rows = bronze_rows THEN 'MATCH'
            WHEN bronze_rows = 0 THEN 'NOT_IN_BRONZE' ELSE 'COUNT_DIFFERS' END AS verdict
FROM ({_SUCCESSFUL_LOADS}) FULL JOIN ({_BRONZE_RUNS}) USING (dataset, run_id)
WHERE dataset IN ('customer', 'account', 'events', 'transfer')
"""

RATE_ALERTS = f"""
WITH loads AS (
    SELECT *, sum(invalid_count) OVER past AS past_invalid,
           sum(record_count) OVER past AS past_records
    FROM ({_SUCCESSFUL_LOADS}) WHERE record_count > 0
    WINDOW past AS (PARTITION BY dataset ORDER BY load_date
                    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT run_id, dataset, file_path, invalid_count / record_count AS invalid_share,
       past_invalid / past_records AS baseline_share,
       CASE WHEN invalid_count = record_count THEN 'ALL_QUARANTINED'
            WHEN invalid_count >= 5
             AND invalid_count * past_records > 3 * past_invalid * record_count
            THEN 'SPIKE' END AS alert
FROM loads WHERE alert IS NOT NULL
"""

FEED_HEALTH = f"""
WITH backlog AS (
    SELECT dataset, count(files.file_path) AS data_files, count(pending.file_size) AS pending_files,
           CAST(coalesce(sum(pending.file_size), 0) AS bigint) AS pending_bytes,
           min(modified_at) FILTER (pending.file_size IS NOT NULL) AS oldest_pending_at
    FROM ({ACTIVE_CONTRACTS}) LEFT JOIN ({DATA_FILES}) AS files USING (dataset)
    LEFT JOIN ({PENDING_FILES}) AS pending USING (dataset, file_path)
    GROUP BY dataset
), gaps AS (
    SELECT dataset, max(ingested_at) AS last_success_at,
           CAST(nullif(max(gap), 0) AS int) AS longest_gap_days
    FROM (SELECT *, load_date - lag(load_date) OVER (PARTITION BY dataset ORDER BY load_date) AS gap
          FROM ({_SUCCESSFUL_LOADS}))
    GROUP BY dataset
)
SELECT *, CASE WHEN data_files = 0 THEN 'NO_FILES' WHEN pending_files = 0 THEN 'ALL_PROCESSED'
               ELSE 'BACKLOG' END AS diagnosis
FROM backlog LEFT JOIN gaps USING (dataset)
"""

SYSTEM_TABLE_MISMATCHES = f"""
WITH processed AS ({PROCESSED_EVENTS}), succeeded AS ({_SUCCESSFUL_LOADS}),
     failed AS (SELECT run_id FROM ingestion_file_registry WHERE status = 'FAILED')
SELECT run_id, 'SUCCESS_NOT_REGISTERED' AS finding FROM succeeded ANTI JOIN processed USING (run_id)
UNION ALL
SELECT run_id, 'PROCESSED_NOT_AUDITED' FROM processed ANTI JOIN succeeded USING (run_id)
UNION ALL
SELECT run_id, 'FAILURE_HALF_LOGGED'
FROM (SELECT run_id FROM failed UNION ALL SELECT run_id FROM ingestion_errors
      UNION ALL SELECT run_id FROM ingestion_audit WHERE status = 'FAILED')
GROUP BY run_id HAVING count(*) < 3
UNION ALL
SELECT run_id, 'FAILED_AFTER_PROCESSED' FROM processed SEMI JOIN failed USING (run_id)
UNION ALL
SELECT run_id, 'LOADED_AGAIN' FROM processed ANTI JOIN ({FIRST_COMMITS}) USING (run_id)
"""

FAILURE_CAUSES = """
SELECT dataset, error_type,
       regexp_replace(replace(split_part(error_message, chr(10), 1), file_path, '<file>'),
                      '[0-9]+', '#', 'g') AS signature,
       count(*) AS failures, count(DISTINCT file_path) AS file_count,
       min(error_ts) AS first_at, max(error_ts) AS last_at
FROM ingestion_errors GROUP BY ALL
"""

RECOVERY_TIMES = """
SELECT dataset, file_path, count(*) AS failures, min(discovered_at) AS first_failed_at,
       recovered_at,
       (epoch_us(recovered_at) - epoch_us(min(discovered_at))) // 1000000 AS delay_seconds
FROM (SELECT *, min(discovered_at) FILTER (status = 'PROCESSED')
                    OVER (PARTITION BY dataset, file_path) AS recovered_at
      FROM ingestion_file_registry)
WHERE status = 'FAILED' AND (recovered_at IS NULL OR discovered_at < recovered_at)
GROUP BY dataset, file_path, recovered_at
"""

UNFINISHED_ATTEMPTS = f"""
SELECT run_id, dataset, file_path, discovered_at AS started_at,
       EXISTS (SELECT 1 FROM ({PROCESSED_EVENTS}) AS loads
               WHERE loads.dataset = started.dataset AND loads.file_path = started.file_path)
           AS is_recovered,
       (SELECT CAST(coalesce(sum(stored_rows), 0) AS bigint) FROM ({_BRONZE_RUNS}) AS runs
        WHERE runs.run_id = started.run_id) AS orphan_rows
FROM ingestion_file_registry AS started
WHERE status = 'DISCOVERED' AND run_id NOT IN (
    SELECT run_id FROM ingestion_file_registry WHERE status IN ('PROCESSED', 'FAILED'))
"""
