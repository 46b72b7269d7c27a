"""DuckDB SQL equivalents of the queries in `onboarding`."""

from feedgate.queries.scans_sql import TRANSFER_CELLS, TRANSFER_COLUMNS


def _column_profile_sql(name: str, is_text: bool) -> str:
    text_expr = name if is_text else "CAST(NULL AS text)"
    padded_count_expr = (
        f"count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ')" if is_text else "NULL"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, CAST(min(length({text_expr})) AS int) AS min_length,
           CAST(max(length({text_expr})) AS int) AS max_length, {padded_count_expr} AS padded_count
    FROM transfer_bronze"""


TRANSFER_PROFILE = " UNION ALL ".join(
    _column_profile_sql(name, type_name == "text")
    for name, type_name in TRANSFER_COLUMNS.items()
)

INFERRED_TYPES = rf"""
WITH filled AS (
    SELECT * FROM (SELECT unnest(cells) AS cell,
                          CAST(generate_subscripts(cells, 1) AS int) AS ordinal
                   FROM ({TRANSFER_CELLS}))
    WHERE cell <> ''
), tests AS (
    SELECT ordinal, unnest(range(7)) AS preference,
           unnest(['boolean', 'int', 'bigint', 'double', 'date', 'timestamp', 'string'])
               AS candidate,
           unnest([
               lower(cell) IN ('true', 'false'),
               regexp_full_match(cell, '[+-]?(0|[1-9]\d*)') AND try_cast(cell AS int) IS NOT NULL,
               regexp_full_match(cell, '[+-]?(0|[1-9]\d*)')
                   AND try_cast(cell AS bigint) IS NOT NULL,
               regexp_full_match(cell, '[+-]?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
               strftime(try_cast(cell AS date), '%Y-%m-%d') = cell,
               strftime(try_cast(cell AS timestamp), '%Y-%m-%d %H:%M:%S') = cell,
               true]) AS fits
    FROM filled
)
SELECT ordinal, count(*) AS filled_count, candidate AS proposed_type,
       count(*) FILTER (fits) AS fit_count
FROM tests GROUP BY ordinal, preference, candidate
HAVING 100 * fit_count >= 95 * filled_count
QUALIFY row_number() OVER (PARTITION BY ordinal ORDER BY preference) = 1
"""

LEARNED_VALUE_SETS = """
WITH cells AS (
    SELECT column_name, value, _ingest_ts < '2026-05-01 00:00:00+00' AS is_training
    FROM transfer_bronze
    UNPIVOT (value FOR column_name IN (from_account, to_account, currency, channel, pay_ref))
), ranked AS (
    SELECT column_name, value, count(*) AS frequency,
           sum(count(*)) OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS covered,
           sum(count(*)) OVER (PARTITION BY column_name) AS total
    FROM cells WHERE is_training GROUP BY column_name, value
), learned AS (
    SELECT column_name, list(value ORDER BY covered) AS allowed, max(covered) / total AS coverage
    FROM ranked WHERE 100 * (covered - frequency) < 98 * total
    GROUP BY column_name, total HAVING count(*) <= 20
)
SELECT column_name, array_to_string(allowed, ',') AS allowed_values, coverage AS train_coverage,
       count(value) AS test_values,
       count(*) FILTER (NOT list_contains(allowed, value)) AS test_rejects
FROM learned LEFT JOIN (SELECT * FROM cells WHERE NOT is_training) USING (column_name)
GROUP BY column_name, allowed, coverage
"""
