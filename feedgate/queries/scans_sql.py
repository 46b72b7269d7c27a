"""DuckDB SQL equivalents of the queries in `scans`.

Fields are parsed with an explicit regex and cast to keep these statements independent of
Spark's parsers.
"""

from __future__ import annotations

from collections.abc import Mapping

from feedgate.queries.files_sql import DATA_FILES

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "boolean": "(?i)true|false",
    "date": _DATE_PATTERN,
    "timestamptz": _DATE_PATTERN + r"([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?",
}

CUSTOMER_COLUMNS = {
    "customer_id": "text",
    "name": "text",
    "email": "text",
    "age": "int",
    "created_ts": "timestamptz",
}
TRANSFER_COLUMNS = {
    "transfer_id": "bigint",
    "from_account": "text",
    "to_account": "text",
    "amount": "decimal(12,2)",
    "currency": "text",
    "fx_rate": "double",
    "risk_score": "float",
    "attempts": "int",
    "is_instant": "boolean",
    "value_date": "date",
    "booked_ts": "timestamptz",
    "settled_ts": "timestamptz",
    "channel": "text",
    "pay_ref": "text",
}
NOTE_COLUMNS = {
    "note_id": "bigint",
    "customer_id": "text",
    "note": "text",
    "written_ts": "timestamptz",
}


def data_file_rows_sql(table: str, dataset: str) -> str:
    """Build SQL that filters a landing table to rows from a dataset's data files."""
    files_query = f"SELECT file_path FROM ({DATA_FILES}) WHERE dataset = '{dataset}'"
    return f"SELECT * FROM {table} WHERE file_path IN ({files_query})"


def _read(cell_expr: str, type_name: str) -> str:
    if type_name == "text":
        return f"nullif({cell_expr}, '')"
    pattern = _TYPE_PATTERNS.get(type_name, _NUMBER_PATTERN)
    return f"if(regexp_full_match({cell_expr}, '{pattern}'), try_cast({cell_expr} AS {type_name}), NULL)"


def _parse_delimited_sql(
    lines_query: str, delimiter: str, schema: Mapping[str, str], header: bool = True
) -> str:
    """Build SQL that parses lines into typed records with `line_text`, `cells` and `malformed`."""
    cell_exprs = {
        name: f"cells[{position}]" for position, name in enumerate(schema, start=1)
    }
    select_list = ", ".join(
        f"{_read(cell_exprs[name], type_name)} AS {name}"
        for name, type_name in schema.items()
    )
    any_cast_failed = " OR ".join(
        f"({cell_expr} <> '' AND {name} IS NULL)"
        for name, cell_expr in cell_exprs.items()
    )
    cell_pattern = rf'(?s)("(?:[^"\\]|\\.)*"|[^{delimiter}]*)[{delimiter}]'
    return rf"""
    SELECT file_path AS source_file, {select_list}, line_text, cells,
           len(cells) <> {len(schema)} OR {any_cast_failed} AS malformed
    FROM (SELECT *, [if(cell[1] = '"', replace(cell[2:-2], '\"', '"'), cell) FOR cell
                     IN regexp_extract_all(line_text || '{delimiter}', '{cell_pattern}', 1)]
                    AS cells
          FROM ({lines_query}) WHERE NOT regexp_full_match(line_text, ' *')
          QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) > {int(header)})"""


def _blob_lines_sql(dataset: str, split_expr: str) -> str:
    return f"""
    SELECT file_path, unnest(parts) AS line_text, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_path, {split_expr} AS parts FROM ({data_file_rows_sql("landing_blobs", dataset)}))"""


def _select_fields_sql(records_query: str) -> str:
    return f"SELECT * EXCLUDE (line_text, cells, malformed) FROM ({records_query})"


CUSTOMER_CELLS = _parse_delimited_sql(
    data_file_rows_sql("landing_lines", "customer"), ",", CUSTOMER_COLUMNS
)
STRICT_CELLS = _parse_delimited_sql(
    data_file_rows_sql("landing_lines", "customer_strict"), ",", CUSTOMER_COLUMNS
)
AGENCY_CELLS = _parse_delimited_sql(
    data_file_rows_sql("landing_lines", "customer_agency"), "\t", CUSTOMER_COLUMNS
)
TRANSFER_CELLS = _parse_delimited_sql(
    data_file_rows_sql("landing_lines", "transfer"), "|", TRANSFER_COLUMNS, header=False
)

_LATIN1_LINES = r"""string_split_regex(array_to_string(
    [chr(CAST('0x' || byte AS int)) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], ''),
    '\r\n|\r|\n')"""
LEGACY_CELLS = _parse_delimited_sql(
    _blob_lines_sql("customer_legacy", _LATIN1_LINES), ";", CUSTOMER_COLUMNS
)

_QUOTED_LINES = (
    r"""regexp_extract_all(decode(file_bytes), '(?s)("([^"\\]|\\.)*"|[^"\n])+')"""
)
_NOTE_CELLS = _parse_delimited_sql(
    _blob_lines_sql("case_notes", _QUOTED_LINES), ",", NOTE_COLUMNS
)

CUSTOMER_RECORDS = _select_fields_sql(CUSTOMER_CELLS)
TRANSFER_RECORDS = _select_fields_sql(TRANSFER_CELLS)
WELL_FORMED_AGENCY_RECORDS = f"{_select_fields_sql(AGENCY_CELLS)} WHERE NOT malformed"
LEGACY_RECORDS = _select_fields_sql(LEGACY_CELLS)
NOTE_RECORDS = _select_fields_sql(_NOTE_CELLS)

_FIELDS_BY_NAME = ", ".join(
    _read(f"cells[list_position(names, '{name}')]", type_name) + f" AS {name}"
    for name, type_name in CUSTOMER_COLUMNS.items()
)
CUSTOMER_RECORDS_BY_HEADER = f"""
WITH headers AS (
    SELECT file_path AS source_file, ltrim(arg_min(line_text, line_no), chr(65279)) AS header,
           [lower(trim(cell, ' "')) FOR cell IN string_split(header, ',')] AS names
    FROM landing_lines WHERE NOT regexp_full_match(line_text, ' *') GROUP BY file_path
)
SELECT source_file, {_FIELDS_BY_NAME}
FROM ({CUSTOMER_CELLS}) JOIN headers USING (source_file)
WHERE ltrim(line_text, chr(65279)) <> header AND list_has_any(names, {list(CUSTOMER_COLUMNS)})
"""

CUSTOMER_RECORDS_WITH_PARSE_ERRORS = f"""
SELECT * EXCLUDE (line_text, cells, malformed), if(malformed, line_text, NULL) AS corrupt_record,
       concat_ws('|', if(customer_id IS NULL, 'customer_id:NOT_NULL', NULL),
                      if(name IS NULL, 'name:NOT_NULL', NULL),
                      if(malformed, '_corrupt_record:PARSE_ERROR', NULL)) AS errors
FROM ({CUSTOMER_CELLS})
"""


def json_object_sql(text_expr: str) -> str:
    """Build SQL that returns the text if it is a valid JSON object, otherwise null."""
    return rf"if(json_valid({text_expr}) AND regexp_matches({text_expr}, '^\s*\{{'), {text_expr}, NULL)"


_EVENT_FIELDS = f"""
    file_path AS source_file,
    event ->> 'event_id' AS event_id, event ->> 'event_type' AS event_type,
    CASE WHEN json_type(event, '$.event_ts') IN ('BIGINT', 'UBIGINT')
         THEN to_timestamp(try_cast(event ->> 'event_ts' AS bigint))
         ELSE {_read("(event ->> 'event_ts')", "timestamptz")} END AS event_ts,
    event ->> 'payload' AS payload"""

EVENT_OBJECTS = rf"""
SELECT *, {json_object_sql("line_text")} AS event FROM ({data_file_rows_sql("landing_lines", "events")})
WHERE regexp_matches(line_text, '\S')
"""

EVENT_RECORDS = f"SELECT {_EVENT_FIELDS} FROM ({EVENT_OBJECTS})"

MALFORMED_EVENT_LINES = f"""
SELECT source_file, event_id, event_type, line_text AS corrupt_record
FROM (SELECT {_EVENT_FIELDS}, event, line_text FROM ({EVENT_OBJECTS}))
WHERE event IS NULL OR (event_ts IS NULL AND (event ->> 'event_ts') IS NOT NULL)
"""

EVENT_BATCH_RECORDS = f"""
WITH documents AS (
    SELECT file_path, if(json_valid(decode(file_bytes)), decode(file_bytes), '{{}}') AS document
    FROM ({data_file_rows_sql("landing_blobs", "events_batch")}) WHERE octet_length(file_bytes) > 0
)
SELECT {_EVENT_FIELDS}
FROM (SELECT file_path, unnest(CAST(
          if(json_type(document) = 'ARRAY', document, '[' || document || ']') AS json[])) AS event
      FROM documents)
"""


def line_slice_sql(start: int, end: int, line_expr: str = "line_text") -> str:
    """Build SQL for the space-trimmed substring from `start` to `end` (1-based, inclusive)."""
    return f"trim({line_expr}[{start}:{end}], ' ')"


def _integer_part_sql(cell_expr: str, type_name: str) -> str:
    return _read(rf"regexp_replace({cell_expr}, '\.\d*$', '')", type_name)


ACCOUNT_RECORDS = rf"""
SELECT file_path AS source_file, line_text AS raw_line, {line_slice_sql(1, 10)} AS account_id,
       {line_slice_sql(11, 11)} AS status, {_read(line_slice_sql(12, 23), "decimal(18,2)")} AS balance,
       if(regexp_full_match(line_text[24:31], '\d{{8}}'),
          CAST(try_strptime(line_text[24:31], '%Y%m%d') AS date), NULL) AS as_of_date
FROM ({data_file_rows_sql("landing_lines", "account")})
"""

CARD_AUTH_RECORDS = f"""
SELECT file_path AS source_file, {_integer_part_sql(line_slice_sql(1, 12), "bigint")} AS auth_id,
       line_text[13:28] AS merchant, {_read(line_slice_sql(29, 39), "decimal(9,2)")} AS amount,
       {_integer_part_sql(line_slice_sql(40, 43), "int")} AS installments,
       CASE WHEN lower({line_slice_sql(44, 48)}) IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN lower({line_slice_sql(44, 48)}) IN ('f', 'false', 'n', 'no', '0') THEN false
       END AS is_approved,
       {_read(line_slice_sql(49, 57), "double")} AS fx_rate,
       {_read(line_slice_sql(58, 63), "float")} AS score,
       {_read(line_slice_sql(64, 73), "date")} AS settle_date,
       CAST(try_strptime({line_slice_sql(74, 89)}, '%d/%m/%Y %H:%M') AS timestamptz) AS auth_ts
FROM ({data_file_rows_sql("landing_lines", "card_auth")})
"""
