"""DuckDB reference SQL for the queries in `bronze`."""

from feedgate.queries import rules_sql as rules
from feedgate.queries.files_sql import FIRST_COMMITS
from feedgate.queries.ingestion_sql import (
    ACCOUNT_COUNTS,
    EVENT_COUNTS,
    pending_rows_sql,
)
from feedgate.queries.scans_sql import CUSTOMER_CELLS, TRANSFER_RECORDS

LINEAGE_PER_FILE = f"""
SELECT source_file, count(*) AS row_count, count(DISTINCT run_id) AS run_ids,
       count(DISTINCT ingest_time) AS ingest_times,
       CAST(sum(amount) AS decimal(22, 2)) AS amount_total
FROM (SELECT _source_file AS source_file, _run_id AS run_id,
             CAST(_ingest_ts AS text) AS ingest_time, amount
      FROM transfer_bronze
      UNION ALL
      SELECT source_file, 'new', 'new', amount FROM ({pending_rows_sql("transfer", TRANSFER_RECORDS)}))
GROUP BY source_file
"""

WIDENED_CUSTOMERS = f"""
SELECT source_file, customer_id, name, email, age, created_ts, nullif(cells[6], '') AS loyalty_tier
FROM ({pending_rows_sql("customer", CUSTOMER_CELLS)})
UNION ALL
SELECT _source_file, customer_id, name, email, age, created_ts, NULL FROM customer_bronze
"""

ROWS_AFTER_OVERWRITE = f"""
WITH files AS ({ACCOUNT_COUNTS})
SELECT file_path AS source_file,
       if(file_path = (SELECT max(file_path) FROM files), record_count, 0) AS bronze_rows,
       silver_count AS silver_rows, invalid_count AS quarantine_rows
FROM files WHERE record_count > 0
UNION ALL
SELECT _source_file, count(*), 0, 0 FROM account_bronze
WHERE NOT EXISTS (SELECT 1 FROM files) GROUP BY _source_file
"""

ROWS_UNDER_GUARDS = f"""
WITH totals AS (
    SELECT (SELECT count(*) FROM events_bronze) AS bronze_rows,
           CAST(coalesce(sum(silver_count), 0) AS bigint) AS silver_rows,
           CAST(coalesce(sum(invalid_count), 0) AS bigint) AS quarantine_rows,
           count(*) AS processed_files
    FROM ({EVENT_COUNTS})
)
SELECT 'ignore' AS write_mode, *, false AS run_failed FROM totals
UNION ALL
SELECT 'error', bronze_rows, 0, 0, 0, processed_files > 0 FROM totals
"""


def _committed_rows_sql(dataset: str) -> str:
    return f"""
    SELECT * FROM {dataset}_bronze SEMI JOIN ({FIRST_COMMITS})
        ON dataset = '{dataset}' AND file_path = _source_file AND run_id = _run_id"""


def _rebuild_counts_sql(dataset: str, errors_expr: str, silver_count_arg: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, _source_file AS source_file, count(*) AS bronze_rows,
           count({silver_count_arg}) FILTER (errors = '') AS silver_rows,
           count(*) FILTER (errors <> '') AS quarantine_rows
    FROM (SELECT *, {errors_expr} AS errors FROM ({_committed_rows_sql(dataset)})) GROUP BY _source_file"""


COMMITTED_EVENTS = f"""
SELECT _source_file AS source_file, _run_id AS run_id, event_id, event_type, event_ts, payload
FROM ({_committed_rows_sql("events")})
"""

REBUILT_COUNTS = " UNION ALL ".join(
    [
        _rebuild_counts_sql("customer", rules.CUSTOMER_ERRORS, "DISTINCT customer_id"),
        _rebuild_counts_sql("account", rules.ACCOUNT_ERRORS, "*"),
        _rebuild_counts_sql("events", rules.EVENT_ERRORS, "*"),
        _rebuild_counts_sql("transfer", rules.TRANSFER_ERRORS, "DISTINCT transfer_id"),
    ]
)


def _purge_counts_sql(dataset: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, _source_file AS source_file, count(*) AS rows_before,
           count(*) FILTER (run_id IS NULL) AS rows_after
    FROM {dataset}_bronze LEFT JOIN (
        SELECT run_id FROM ingestion_file_registry WHERE dataset = '{dataset}'
        EXCEPT SELECT run_id FROM ({FIRST_COMMITS}) WHERE dataset = '{dataset}'
    ) ON run_id = _run_id
    GROUP BY _source_file"""


ROWS_AFTER_PURGE = " UNION ALL ".join(
    map(_purge_counts_sql, ("customer", "account", "events", "transfer"))
)
