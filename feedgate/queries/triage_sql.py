"""DuckDB SQL for the queries in `triage`."""

from __future__ import annotations

from collections.abc import Mapping

from feedgate.queries import rules_sql as rules
from feedgate.queries import scans_sql as scans
from feedgate.queries.contracts_sql import CONTRACT_SETTINGS, DECLARED_FIELDS
from feedgate.queries.files_sql import DATA_FILES


def _reason_breakdown_sql(dataset: str, errors_expr: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, error_text, count(*) AS row_count,
           count(*) FILTER (errors = error_text) AS sole_count,
           count(DISTINCT _source_file) AS file_count,
           count(*) / (SELECT count(*) FROM {dataset}_bronze) AS row_share
    FROM (SELECT *, unnest(string_split(errors, '|')) AS error_text
          FROM (SELECT _source_file, {errors_expr} AS errors FROM {dataset}_bronze) WHERE errors <> '')
    GROUP BY error_text"""


REASON_BREAKDOWN = " UNION ALL ".join(
    [
        _reason_breakdown_sql("customer", rules.CUSTOMER_ERRORS),
        _reason_breakdown_sql("account", rules.ACCOUNT_ERRORS),
        _reason_breakdown_sql("events", rules.EVENT_ERRORS),
        _reason_breakdown_sql("transfer", rules.TRANSFER_ERRORS),
    ]
)

UNRESOLVED_CUSTOMERS = f"""
WITH judged AS (
    SELECT customer_id, _ingest_ts, {rules.CUSTOMER_ERRORS} = '' AS is_valid
    FROM customer_bronze WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS unresolved_rows, min(_ingest_ts) AS unresolved_since,
       customer_id IN (SELECT customer_id FROM judged WHERE is_valid
                       UNION SELECT customer_id FROM customer_silver) AS has_older_version
FROM judged AS rejected
WHERE NOT is_valid AND NOT EXISTS (
    SELECT 1 FROM judged AS fix
    WHERE fix.is_valid AND fix.customer_id = rejected.customer_id
      AND fix._ingest_ts >= rejected._ingest_ts)
GROUP BY customer_id
"""

HEADER_DRIFT = f"""
WITH headers AS (
    SELECT dataset, file_path,
           string_split(regexp_replace(arg_min(line_text, line_no), '^' || chr(65279), ''),
                        field_delimiter) AS cells
    FROM landing_lines JOIN ({DATA_FILES}) USING (file_path)
    JOIN ({CONTRACT_SETTINGS}) USING (dataset)
    WHERE dataset IN ('customer', 'customer_agency', 'customer_strict')
      AND trim(line_text, ' ') <> ''
    GROUP BY dataset, file_path, field_delimiter
), found AS (
    SELECT dataset, file_path, lower(trim(cell, ' "')) AS column_name,
           CAST(min(place) AS int) AS header_ordinal
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM headers)
    GROUP BY ALL
), declared AS (
    SELECT dataset, file_path, lower(field_name) AS column_name, ordinal AS schema_ordinal
    FROM headers JOIN ({DECLARED_FIELDS}) USING (dataset)
)
SELECT dataset, file_path, column_name,
       CASE WHEN schema_ordinal IS NULL THEN 'ADDED' WHEN header_ordinal IS NULL THEN 'MISSING'
            ELSE 'MOVED' END AS drift,
       header_ordinal, schema_ordinal
FROM found FULL JOIN declared USING (dataset, file_path, column_name)
WHERE header_ordinal IS DISTINCT FROM schema_ordinal
"""

JSON_KEY_DRIFT = f"""
WITH objects AS (SELECT * FROM ({scans.EVENT_OBJECTS}) WHERE event IS NOT NULL),
files AS (
    SELECT file_path, count(*) AS object_count,
           (SELECT list(field_name) FROM ({DECLARED_FIELDS}) WHERE dataset = 'events') AS declared
    FROM objects GROUP BY file_path
), sightings AS (
    SELECT file_path, unnest(list_distinct(json_keys(event))) AS key_name, 1 AS seen FROM objects
    UNION ALL
    SELECT file_path, unnest(declared), NULL FROM files
)
SELECT file_path, key_name, object_count, count(seen) AS present_count,
       CASE WHEN NOT list_contains(declared, key_name) THEN 'ADDED'
            WHEN present_count = 0 THEN 'MISSING'
            WHEN present_count < object_count THEN 'SOMETIMES' ELSE 'NONE' END AS drift
FROM sightings JOIN files USING (file_path)
GROUP BY file_path, key_name, object_count, declared
"""

RECORD_LENGTH_DRIFT = f"""
WITH layouts AS (
    SELECT dataset, max(start_pos + width - 1) AS layout_width
    FROM ({DECLARED_FIELDS}) WHERE start_pos IS NOT NULL GROUP BY dataset
), measured AS (
    SELECT dataset, file_path, layout_width, CAST(length(line_text) AS int) AS width,
           count(*) OVER (PARTITION BY file_path, length(line_text)) AS frequency
    FROM landing_lines JOIN ({DATA_FILES}) USING (file_path) JOIN layouts USING (dataset)
)
SELECT dataset, file_path, layout_width, count(*) FILTER (width < layout_width) AS short_lines,
       count(*) FILTER (width = layout_width) AS exact_lines,
       count(*) FILTER (width > layout_width) AS long_lines,
       first(width ORDER BY frequency DESC, width) AS usual_width,
       usual_width <> layout_width AS is_drifted
FROM measured GROUP BY dataset, file_path, layout_width
"""


def _unpivot_cells_sql(
    dataset: str, records_sql: str, cell_exprs: Mapping[str, str]
) -> str:
    cell_structs = ", ".join(
        f"{{field_name: '{name}', text: coalesce({expr}, ''), is_null: {name} IS NULL}}"
        for name, expr in cell_exprs.items()
    )
    return f"""
    SELECT '{dataset}' AS dataset, source_file, unnest([{cell_structs}], recursive := true)
    FROM (SELECT 1) LEFT JOIN ({records_sql}) ON true"""


def _typed_cell_exprs(columns: Mapping[str, str]) -> dict[str, str]:
    ordinals = {name: ordinal for ordinal, name in enumerate(columns, start=1)}
    return {
        name: f"cells[{ordinals[name]}]"
        for name, dtype in columns.items()
        if dtype != "text"
    }


_ACCOUNT_SLICES = {
    "balance": scans.line_slice_sql(12, 23, "raw_line"),
    "as_of_date": scans.line_slice_sql(24, 31, "raw_line"),
}

CAST_FAILURES = f"""
WITH cells AS (
    {_unpivot_cells_sql("customer", scans.CUSTOMER_CELLS, _typed_cell_exprs(scans.CUSTOMER_COLUMNS))}
    UNION ALL {_unpivot_cells_sql("transfer", scans.TRANSFER_CELLS, _typed_cell_exprs(scans.TRANSFER_COLUMNS))}
    UNION ALL {_unpivot_cells_sql("account", scans.ACCOUNT_RECORDS, _ACCOUNT_SLICES)}
)
SELECT dataset, field_name, count(source_file) AS record_count,
       count(source_file) FILTER (text = '') AS empty_count,
       count(*) FILTER (is_lost) AS lost_count,
       first(text ORDER BY frequency DESC, text) FILTER (is_lost) AS top_lost_text
FROM (SELECT *, is_null AND text <> '' AS is_lost,
             count(*) OVER (PARTITION BY dataset, field_name, text) AS frequency
      FROM cells)
GROUP BY dataset, field_name
"""

VALIDATION_CHANGES = f"""
SELECT CASE WHEN new_errors = '' THEN 'RELEASED' WHEN old_errors = '' THEN 'QUARANTINED'
            ELSE 'OTHER_REASONS' END AS effect,
       array_to_string(list_sort(string_split(old_errors, '|')), '|') AS old_errors,
       array_to_string(list_sort(string_split(new_errors, '|')), '|') AS new_errors,
       count(*) AS row_count, count(DISTINCT _source_file) AS file_count
FROM (SELECT _source_file, {rules.CUSTOMER_ERRORS} AS old_errors,
             {rules.DRAFT_CUSTOMER_ERRORS} AS new_errors
      FROM customer_bronze) AS judged
WHERE judged.old_errors <> judged.new_errors
GROUP BY judged.old_errors, judged.new_errors
"""
