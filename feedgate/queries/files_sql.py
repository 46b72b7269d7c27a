"""DuckDB reference SQL for the queries in `files`."""

from feedgate.queries.contracts_sql import ACTIVE_CONTRACTS

LANDED_FILES = f"""
SELECT dataset, file_path, file_name, file_size, file_name[1] IN ('_', '.') AS is_hidden
FROM landing_files JOIN ({ACTIVE_CONTRACTS}) ON folder = landing_path
WHERE NOT is_dir
"""

DATA_FILES = f"""
SELECT dataset, landing_files.*
FROM landing_files JOIN ({ACTIVE_CONTRACTS}) ON folder = landing_path
WHERE NOT is_dir AND file_name[1] NOT IN ('_', '.')
"""

PROCESSED_EVENTS = "SELECT * FROM ingestion_file_registry WHERE status = 'PROCESSED'"

FIRST_COMMITS = f"""
SELECT dataset, file_path, run_id FROM ({PROCESSED_EVENTS})
QUALIFY row_number() OVER (PARTITION BY dataset, file_path ORDER BY discovered_at, run_id) = 1
"""

PENDING_FILES = f"""
SELECT dataset, file_path, files.file_size, count(DISTINCT run_id) AS earlier_attempts
FROM ({DATA_FILES}) AS files LEFT JOIN ingestion_file_registry USING (dataset, file_path)
GROUP BY ALL
HAVING count(*) FILTER (status = 'PROCESSED') = 0
"""

REDELIVERED_FILES = f"""
WITH last_loads AS (
    SELECT * FROM ({PROCESSED_EVENTS})
    QUALIFY row_number() OVER (
        PARTITION BY dataset, file_path ORDER BY discovered_at DESC, file_size DESC) = 1
)
SELECT dataset, file_path, files.file_size AS listed_size, last_loads.file_size AS processed_size,
       listed_size <> processed_size AS size_changed, modified_at > discovered_at AS modified_later
FROM ({DATA_FILES}) AS files JOIN last_loads USING (dataset, file_path)
WHERE size_changed OR modified_later
"""

DUPLICATE_FILES = """
WITH contents AS (
    SELECT file_path, folder, modified_at, list(line_text ORDER BY line_no) AS content
    FROM landing_files JOIN landing_lines USING (file_path)
    WHERE NOT is_dir AND file_name[1] NOT IN ('_', '.')
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT file_path,
       first_value(file_path) OVER (PARTITION BY folder, content ORDER BY modified_at, file_path)
           AS original_path,
       len(content) AS line_count
FROM contents QUALIFY file_path <> original_path
"""

FILE_STATES = """
SELECT dataset, file_path, bool_or(status = 'PROCESSED') AS is_processed,
       first(status ORDER BY discovered_at DESC, status DESC) AS last_status,
       count(DISTINCT run_id) AS attempts,
       count(*) FILTER (status = 'PROCESSED') AS processed_events,
       count(*) FILTER (status = 'FAILED') AS failed_events,
       min(discovered_at) AS first_seen_at,
       min(processed_at) FILTER (status = 'PROCESSED') AS first_processed_at
FROM ingestion_file_registry GROUP BY ALL
"""

ARCHIVE_MOVES = f"""
SELECT run_id, dataset, file_path,
       rtrim(body ->> 'archive_path', '/') || '/' || file_name || '.' || run_id AS archive_target,
       EXISTS (SELECT 1 FROM landing_files AS landed
               WHERE landed.file_path = loads.file_path AND landed.file_size = loads.file_size
                 AND NOT is_dir AND modified_at <= discovered_at) AS move_due
FROM ({PROCESSED_EVENTS}) AS loads JOIN ({ACTIVE_CONTRACTS}) USING (dataset)
WHERE (body ->> 'archive_path') <> ''
"""
