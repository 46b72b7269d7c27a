"""DuckDB SQL equivalents of the queries in `rules` and of the contracts' validation rules."""

from __future__ import annotations

from feedgate.queries.scans_sql import json_object_sql

Check = tuple[str, str]


def errors_sql(*checks: Check) -> str:
    """Build SQL for a row's '|'-separated errors from (message, failure condition) pairs."""
    error_exprs = ", ".join(
        f"if({failure_condition}, $${message}$$, NULL)"
        for message, failure_condition in checks
    )
    return f"concat_ws('|', {error_exprs})"


def not_null(*columns: str) -> list[Check]:
    return [(f"{column}:NOT_NULL", f"{column} IS NULL") for column in columns]


def _regex_check(column: str, pattern: str) -> Check:
    # In Java regexes, unlike DuckDB's, $ also matches before a trailing newline.
    return (
        f"{column}:REGEX",
        f"""NOT regexp_matches({column}, '{pattern.replace("$", _LINE_END)}')""",
    )


_LINE_END = r"\n?$"
_ACCOUNT_PATTERN = "^K[0-9]{9}$"
_ATTEMPTS_CHECK = ("attempts:RANGE", "attempts NOT BETWEEN 1 AND 5")
_RISK_SCORE_CHECK = ("risk_score:RANGE", "risk_score NOT BETWEEN 0 AND 1")
_AMOUNT_CHECK = ("amount:RANGE", "amount NOT BETWEEN 0.01 AND 50000")
_VALUE_DATE_CHECK = (
    "value_date:RANGE",
    "value_date NOT BETWEEN '2025-01-01' AND '2026-12-31'",
)
_ALLOWED_VALUE_CHECKS = [
    ("currency:IN_SET", "currency NOT IN ('EUR', 'USD', 'GBP', 'CHF', 'JPY')"),
    ("channel:IN_SET", "channel NOT IN ('app', 'web', 'branch', 'batch', 'phone')"),
]
_CONSISTENCY_CHECKS = [
    ("SAME_ACCOUNT", "from_account = to_account"),
    (
        "DATES_OUT_OF_ORDER",
        "settled_ts < booked_ts OR value_date < CAST(booked_ts AS date)",
    ),
]
_EURO_RATE_CHECK = (
    "EXPR_FAIL:currency <> 'EUR' OR fx_rate = 1",
    "currency = 'EUR' AND fx_rate <> 1",
)

CUSTOMER_CHECKS = [
    _regex_check("email", r"^[^@]+@[^@]+\.[^@]+$"),
    ("age:RANGE", "age < 0 OR age > 120"),
]
CUSTOMER_ERRORS = errors_sql(*not_null("customer_id", "name"), *CUSTOMER_CHECKS)
DRAFT_CUSTOMER_ERRORS = errors_sql(
    *not_null("customer_id", "name"),
    CUSTOMER_CHECKS[0],
    ("age:RANGE", "age < 0 OR age > 130"),
)
ACCOUNT_STATUS_CHECK = ("status:IN_SET", "status NOT IN ('A', 'I')")
ACCOUNT_ERRORS = errors_sql(*not_null("account_id", "status"), ACCOUNT_STATUS_CHECK)
EVENT_ERRORS = errors_sql(*not_null("event_id", "event_type"))
TRANSFER_ERRORS = errors_sql(
    *not_null(
        "transfer_id", "from_account", "amount", "to_account", "currency", "booked_ts"
    ),
    _regex_check("from_account", _ACCOUNT_PATTERN),
    _regex_check("to_account", _ACCOUNT_PATTERN),
    _regex_check("currency", "^[A-Z]{3}$"),
    _regex_check("pay_ref", "[0-9]{10}"),
    _regex_check("channel", "^[a-z]+$"),
    _AMOUNT_CHECK,
    ("fx_rate:RANGE", "fx_rate NOT BETWEEN 0.0001 AND 1000"),
    _RISK_SCORE_CHECK,
    _ATTEMPTS_CHECK,
    _VALUE_DATE_CHECK,
    *_ALLOWED_VALUE_CHECKS,
    *_CONSISTENCY_CHECKS,
    ("SETTLED_LATE", "settled_ts > booked_ts + INTERVAL 30 DAY"),
    ("INSTANT_TOO_SLOW", "is_instant AND settled_ts > booked_ts + INTERVAL 1 MINUTE"),
    _EURO_RATE_CHECK,
    ("RATE_MISSING", "currency <> 'EUR' AND fx_rate IS NULL"),
    ("SETTLED_WITHOUT_DATE", "settled_ts IS NOT NULL AND value_date IS NULL"),
    ("INSTANT_OVER_LIMIT", "is_instant AND amount > 15000"),
    ("EXPR_FAIL:length(pay_ref) <= 35", "length(pay_ref) > 35"),
)


def _transfer_validation_sql(select_list: str, *checks: Check) -> str:
    return f"SELECT {select_list}, {errors_sql(*checks)} AS errors FROM transfer_bronze"


CONTRACT_ERRORS = f"""
SELECT *, CAST(if(errors = '', 0, len(string_split(errors, '|'))) AS int) AS error_count
FROM (SELECT _run_id AS run_id, transfer_id, {TRANSFER_ERRORS} AS errors FROM transfer_bronze)
"""

MISSING_VALUE_ERRORS = _transfer_validation_sql(
    "_run_id AS run_id, transfer_id",
    *not_null(
        "transfer_id", "from_account", "amount", "to_account", "currency", "booked_ts"
    ),
)

PATTERN_ERRORS = _transfer_validation_sql(
    "transfer_id, from_account, currency, pay_ref",
    _regex_check("from_account", _ACCOUNT_PATTERN),
    _regex_check("currency", "^[A-Z]{3}$"),
    _regex_check("pay_ref", "[0-9]{10}"),
)

RANGE_ERRORS = _transfer_validation_sql(
    "transfer_id, amount, attempts, value_date",
    _AMOUNT_CHECK,
    ("fx_rate:RANGE", "fx_rate < 0.0001"),
    _RISK_SCORE_CHECK,
    ("attempts:RANGE", "attempts > 5"),
    _VALUE_DATE_CHECK,
)

ALLOWED_VALUE_ERRORS = _transfer_validation_sql(
    "transfer_id, currency, channel, attempts",
    *_ALLOWED_VALUE_CHECKS,
    ("pay_ref:IN_SET", "pay_ref IS NOT NULL"),
)

CROSS_FIELD_ERRORS = _transfer_validation_sql(
    "_run_id AS run_id, transfer_id", *_CONSISTENCY_CHECKS, _EURO_RATE_CHECK
)

_LUHN_TOTAL = """list_sum([
    if(place % 2 = 0, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(digit) - 47], ascii(digit) - 48)
    FOR digit, place IN string_split(reverse(pay_ref), '')])"""

CHECK_DIGIT_ERRORS = _transfer_validation_sql(
    "transfer_id, pay_ref",
    *not_null("pay_ref"),
    (
        "pay_ref:LUHN",
        f"NOT regexp_full_match(pay_ref, '[0-9]+') OR {_LUHN_TOTAL} % 10 <> 0",
    ),
    _ATTEMPTS_CHECK,
)

_UNCONDITIONAL_ERRORS = errors_sql(
    ("SETTLED_WITHOUT_DATE", "value_date IS NULL"),
    ("BAD_REFERENCE", "pay_ref IS NULL OR length(pay_ref) > 35"),
    *not_null("channel"),
    _ATTEMPTS_CHECK,
)
_CONDITIONAL_ERRORS = errors_sql(
    ("SETTLED_WITHOUT_DATE", "settled_ts IS NOT NULL AND value_date IS NULL"),
    ("BAD_REFERENCE", "length(pay_ref) > 35"),
    _ATTEMPTS_CHECK,
)
GUARDED_ERRORS = f"""
SELECT _run_id AS run_id, transfer_id, {_UNCONDITIONAL_ERRORS} AS errors_always, {_CONDITIONAL_ERRORS} AS errors_guarded
FROM transfer_bronze
"""

_PAYLOAD_ERRORS_EXPR = errors_sql(
    ("PAYLOAD_NOT_JSON", "parsed IS NULL"),
    (
        "PAYLOAD_NO_ACCOUNT",
        "event_type IN ('funds_moved', 'fee_charged') AND (parsed ->> 'account_id') IS NULL",
    ),
    (
        "PAYLOAD_OVER_LIMIT",
        "abs(try_cast(parsed ->> 'amount' AS decimal(38, 10))) > 200",
    ),
)
PAYLOAD_ERRORS = f"""
SELECT * FROM (
    SELECT _run_id AS run_id, event_id, event_type, {_PAYLOAD_ERRORS_EXPR} AS errors
    FROM (SELECT *, {json_object_sql("payload")} AS parsed FROM events_bronze WHERE payload IS NOT NULL)
) WHERE errors <> ''
"""

_VALID_ACCOUNT_IDS = "SELECT account_id FROM account_bronze WHERE status IN ('A', 'I') AND account_id <> ''"
_LOOKUP_ERRORS = _transfer_validation_sql(
    "_run_id AS run_id, transfer_id, from_account, to_account",
    *[
        (
            f"{column}:LOOKUP",
            f"{column} IS NOT NULL AND {column} NOT IN ({_VALID_ACCOUNT_IDS})",
        )
        for column in ("from_account", "to_account")
    ],
)
ORPHAN_TRANSFERS = f"SELECT * FROM ({_LOOKUP_ERRORS}) WHERE errors <> ''"
