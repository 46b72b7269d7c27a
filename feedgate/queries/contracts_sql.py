"""DuckDB reference SQL for the queries in `contracts`."""

ACTIVE_CONTRACTS = """
SELECT file_path AS contract_path, try_cast(body_text AS json) AS body,
       body ->> 'dataset' AS dataset, body ->> 'landing_path' AS landing_path,
       lower(body ->> 'file_format') AS file_format,
       CAST(if(file_format = 'fixed', body -> 'fixed_layout', body -> 'schema') AS json[]) AS fields
FROM feed_contracts
WHERE regexp_full_match(file_path, '/metadata/[^/]*(?i:[.]json)')
"""

CONTRACT_SETTINGS = f"""
WITH placed AS (
    SELECT *, (body ->> '$.target.catalog') || '.' || (body ->> '$.target.schema') || '.' AS home
    FROM ({ACTIVE_CONTRACTS})
)
SELECT contract_path, dataset, file_format, landing_path, body ->> 'archive_path' AS archive_path,
       home || (body ->> '$.target.bronze_table') AS bronze_table,
       home || (body ->> '$.target.silver_table') AS silver_table,
       home || (body ->> '$.target.quarantine_table') AS quarantine_table,
       coalesce(body ->> 'delimiter', ',') AS field_delimiter,
       coalesce(CAST(body ->> 'header' AS boolean), true) AS has_header,
       coalesce(body ->> 'encoding', 'UTF-8') AS file_encoding,
       coalesce(CAST(body ->> 'multiline' AS boolean), false) AS is_multiline,
       coalesce(body ->> 'mode', 'PERMISSIVE') AS read_mode,
       coalesce(body ->> '$.ingestion.write_mode', 'append') AS write_mode,
       CAST(coalesce(json_array_length(body, '$.validations'), 0) AS int) AS rule_count,
       (json_array_length(body, '$.ingestion.dedup_keys') > 0 AND list_contains(
           [field ->> 'name' FOR field IN fields] || ['_source_file', '_ingest_ts', '_run_id'],
           body ->> '$.ingestion.dedup_order_col')) IS TRUE AS dedup_active
FROM placed
"""

DECLARED_FIELDS = f"""
SELECT dataset, CAST(ordinal AS int) AS ordinal, field ->> 'name' AS field_name,
       replace(replace(lower(field ->> 'type'), ' ', ''), 'integer', 'int') AS field_type,
       coalesce(CAST(field ->> 'nullable' AS boolean), true) AS is_nullable,
       CASE WHEN is_fixed THEN CAST(field ->> 'start' AS int) END AS start_pos,
       CASE WHEN is_fixed THEN CAST(field ->> 'length' AS int) END AS width,
       CASE WHEN is_fixed THEN coalesce(CAST(field ->> 'trim' AS boolean), false) END AS is_trimmed,
       CASE WHEN is_fixed THEN field ->> 'format' END AS time_format
FROM (SELECT dataset, file_format = 'fixed' AS is_fixed, unnest(fields) AS field,
             generate_subscripts(fields, 1) AS ordinal
      FROM ({ACTIVE_CONTRACTS}))
"""

CONTRACT_PROBLEMS = r"""
WITH files AS (
    SELECT file_path AS contract_path,
           CASE WHEN json_valid(body_text) AND regexp_matches(body_text, '^\s*\{')
                THEN body_text END AS body
    FROM feed_contracts WHERE lower(file_path) LIKE '%.json'
), fields AS (
    SELECT contract_path,
           unnest(list_concat(body -> '$.schema[*]', body -> '$.fixed_layout[*]')) AS field
    FROM files
), rules AS (
    SELECT contract_path, unnest(body -> '$.validations[*]') AS rule FROM files
), needed AS (
    SELECT contract_path, body, unnest([
        'dataset', 'file_format', 'landing_path', 'target.catalog', 'target.schema',
        'target.bronze_table', 'target.silver_table', 'target.quarantine_table',
        if(lower(body ->> 'file_format') = 'fixed', 'fixed_layout', 'schema')]) AS key
    FROM files WHERE body IS NOT NULL
), problems AS (
    SELECT contract_path, 'NOT_JSON' AS problem, '' AS detail FROM files WHERE body IS NULL
    UNION
    SELECT contract_path, 'MISSING_KEY', key FROM needed WHERE (body ->> ('$.' || key)) IS NULL
    UNION
    SELECT contract_path, 'UNKNOWN_FORMAT', body ->> 'file_format' FROM files
    WHERE lower(body ->> 'file_format') NOT IN ('delimited', 'json', 'fixed')
    UNION
    SELECT contract_path, 'UNKNOWN_TYPE', field ->> 'name' FROM fields
    WHERE NOT regexp_full_match(lower(trim(field ->> 'type')),
        'string|int|integer|bigint|double|float|boolean|date|timestamp|decimal\(\d+, *\d+\)')
    UNION
    SELECT contract_path, 'UNKNOWN_RULE', rule ->> 'rule' FROM rules
    WHERE (rule ->> 'rule') NOT IN ('not_null', 'regex', 'range', 'in', 'expr')
    UNION
    SELECT contract_path, 'UNKNOWN_COLUMN', rule ->> 'col' FROM rules
    WHERE (rule ->> 'col') IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM fields WHERE fields.contract_path = rules.contract_path
                               AND lower(field ->> 'name') = lower(rule ->> 'col'))
    UNION
    SELECT contract_path, 'MISSING_SETTING', setting
    FROM rules JOIN (VALUES ('regex', 'pattern'), ('in', 'values'), ('expr', 'expression'))
        AS settings(kind, setting) ON kind = (rule ->> 'rule')
    WHERE (rule ->> setting) IS NULL
)
SELECT * FROM problems
UNION ALL
SELECT contract_path, 'OK', '' FROM files ANTI JOIN problems USING (contract_path)
"""


def _table_columns_sql(table_name: str, rows: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, CAST(row_number() OVER () AS int) AS ordinal, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                            ELSE 'timestamp' END AS column_type,
           (SELECT count(*) FROM {table_name} WHERE {rows}) AS row_count
    FROM (DESCRIBE {table_name})"""


SYSTEM_TABLE_COLUMNS = " UNION ALL ".join(
    [
        _table_columns_sql("ingestion_audit", rows="true"),
        _table_columns_sql("ingestion_errors", rows="false"),
        _table_columns_sql("ingestion_file_registry", rows="true"),
    ]
)
