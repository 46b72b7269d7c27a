"""DuckDB SQL for the queries in `silver`. Nulls sort last, so DESC ranks non-null values first."""

from feedgate.queries.ingestion_sql import EVENT_OUTCOMES
from feedgate.queries.rules_sql import (
    CUSTOMER_ERRORS,
    CUSTOMER_CHECKS,
    errors_sql,
    not_null,
)

VALID_CUSTOMERS = f"SELECT * FROM customer_bronze WHERE {CUSTOMER_ERRORS} = ''"
LATEST_CUSTOMER_FIRST = (
    "created_ts DESC, _ingest_ts DESC, name DESC, email DESC, age DESC"
)

_VALID_EVENTS = (
    "SELECT * FROM events_bronze WHERE event_id IS NOT NULL AND event_type IS NOT NULL"
)
_LATEST_EVENT_FIRST = "event_ts DESC, event_type DESC, payload DESC"

LATEST_CUSTOMERS_PER_LOAD = f"""
SELECT _run_id AS run_id, customer_id, name, email, age, created_ts, count(*) OVER same AS versions
FROM ({VALID_CUSTOMERS})
WINDOW same AS (PARTITION BY _run_id, customer_id)
QUALIFY row_number() OVER (same ORDER BY created_ts DESC, name DESC, email DESC, age DESC) = 1
"""

LATEST_TRANSFERS_PER_REFERENCE = """
SELECT _run_id AS run_id, from_account, pay_ref, booked_ts, transfer_id, amount,
       count(*) OVER same AS versions
FROM transfer_bronze
WINDOW same AS (PARTITION BY _run_id, from_account, pay_ref)
QUALIFY row_number() OVER (same ORDER BY booked_ts DESC, transfer_id DESC, amount DESC) = 1
"""

LATEST_EVENTS = f"""
SELECT event_id, event_type, event_ts, payload, count(*) OVER same AS copies,
       count(DISTINCT _source_file) OVER same AS file_count
FROM ({_VALID_EVENTS})
WINDOW same AS (PARTITION BY event_id)
QUALIFY row_number() OVER (same ORDER BY {_LATEST_EVENT_FIRST}) = 1
"""

UPSERTED_CUSTOMERS = f"""
SELECT customer_id, name, email, age, created_ts,
       CASE WHEN is_stored THEN 'KEEP' WHEN bool_or(is_stored) OVER same THEN 'UPDATE'
            ELSE 'INSERT' END AS merge_action
FROM (SELECT *, true AS is_stored FROM customer_silver
      UNION ALL SELECT *, false FROM ({VALID_CUSTOMERS}))
WINDOW same AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (same ORDER BY {LATEST_CUSTOMER_FIRST}, is_stored DESC) = 1
"""

INSERTED_EVENTS = f"""
SELECT event_id, event_type, event_ts, payload
FROM ({EVENT_OUTCOMES}) ANTI JOIN ({_VALID_EVENTS}) USING (event_id)
WHERE layer = 'silver'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_LATEST_EVENT_FIRST}) = 1
"""

ACCOUNT_HISTORY = """
WITH counted AS (
    SELECT * FROM account_bronze
    WHERE status IN ('A', 'I') AND account_id <> '' AND as_of_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, as_of_date ORDER BY _ingest_ts DESC, balance DESC, status DESC) = 1
), changes AS (
    SELECT * FROM counted
    WINDOW by_date AS (PARTITION BY account_id ORDER BY as_of_date)
    QUALIFY status IS DISTINCT FROM lag(status) OVER by_date
         OR balance IS DISTINCT FROM lag(balance) OVER by_date
)
SELECT account_id, CAST(row_number() OVER by_date AS int) AS version_no, status, balance,
       as_of_date AS effective_from, lead(as_of_date) OVER by_date AS effective_to,
       effective_to IS NULL AS is_current
FROM changes
WINDOW by_date AS (PARTITION BY account_id ORDER BY as_of_date)
"""

CUSTOMER_HISTORY = f"""
WITH counted AS (
    SELECT * FROM (SELECT * FROM customer_silver UNION ALL {VALID_CUSTOMERS})
    WHERE created_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, created_ts ORDER BY {LATEST_CUSTOMER_FIRST}) = 1
), changes AS (
    SELECT * FROM counted
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY created_ts)
    QUALIFY name IS DISTINCT FROM lag(name) OVER by_time
         OR email IS DISTINCT FROM lag(email) OVER by_time
         OR age IS DISTINCT FROM lag(age) OVER by_time
)
SELECT customer_id, created_ts AS effective_from,
       lead(created_ts) OVER (PARTITION BY customer_id ORDER BY created_ts) AS effective_to,
       name, email, age, effective_to IS NULL AS is_current
FROM changes
"""

_RELAXED_ERRORS = errors_sql(
    *not_null("customer_id"), CUSTOMER_CHECKS[0], ("age:RANGE", "age < 0 OR age > 130")
)
REPLAYED_CUSTOMERS = f"""
SELECT _run_id AS run_id, customer_id, name, email, age, created_ts,
       {CUSTOMER_ERRORS} AS old_errors, {_RELAXED_ERRORS} AS new_errors,
       if(new_errors = '', 'silver', 'quarantine') AS layer
FROM customer_bronze WHERE old_errors <> ''
"""
