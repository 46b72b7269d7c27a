"""Queries that validate stored Bronze rows with each kind of rule.

Rules use the same syntax as in a contract. Errors are listed in rule order, joined by '|'.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from feedgate.columns import ERRORS, RUN_ID
from feedgate.contracts.rules import Rule, parse_rules, build_not_null_rules
from feedgate.contracts.starters import get_starter_contract
from feedgate.operators.custom_rules import LUHN, make_lookup_rule_kind
from feedgate.operators.validation import Validator
from feedgate.queries.snapshot import Snapshot
from feedgate.queries.views import joined_errors, plain

ATTEMPTS_IN_RANGE = {"col": "attempts", "rule": "range", "min": 1, "max": 5}


def validate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transfers against all contract rules and return every row with its errors."""
    snapshot = Snapshot(spark, data_dir)
    validator = Validator(snapshot.contracts["transfer"].rules)
    return validator.with_errors(snapshot.bronze("transfer")).select(
        plain(RUN_ID), "transfer_id", joined_errors(), size(ERRORS).alias("error_count")
    )


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check transfers for nulls. A column required by both schema and rule is reported once."""
    required_columns = ("transfer_id", "to_account", "currency", "booked_ts")
    rules = build_not_null_rules("transfer_id", "from_account", "amount")
    rules += parse_rules({"col": name, "rule": "not_null"} for name in required_columns)
    return _validate_transfers(Snapshot(spark, data_dir), rules, RUN_ID, "transfer_id")


def rule_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transfer codes with regexes. An unanchored pattern may match anywhere."""
    patterns = {
        "from_account": "^K[0-9]{9}$",
        "currency": "^[A-Z]{3}$",
        "pay_ref": "[0-9]{10}",
    }
    rules = parse_rules(
        {"col": c, "rule": "regex", "pattern": p} for c, p in patterns.items()
    )
    return _validate_transfers(
        Snapshot(spark, data_dir), rules, "transfer_id", *patterns
    )


def rule_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate numeric and date columns of transfers against optional, inclusive bounds."""
    rules = parse_rules(
        [
            {"col": "amount", "rule": "range", "min": 0.01, "max": 50000},
            {"col": "fx_rate", "rule": "range", "min": 0.0001},
            {"col": "risk_score", "rule": "range", "min": 0, "max": 1},
            {"col": "attempts", "rule": "range", "max": 5},
            {
                "col": "value_date",
                "rule": "range",
                "min": "2025-01-01",
                "max": "2026-12-31",
            },
            {"col": "transfer_id", "rule": "range"},
        ]
    )
    output_columns = ("transfer_id", "amount", "attempts", "value_date")
    return _validate_transfers(Snapshot(spark, data_dir), rules, *output_columns)


def rule_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transfers against lists of allowed values.

    A list containing null rejects nothing; an empty list rejects every non-null value.
    """
    allowed_values = {
        "currency": ["EUR", "USD", "GBP", "CHF", "JPY"],
        "channel": ["app", "web", "branch", "batch", "phone"],
        "attempts": [1, 2, 3, None],
        "pay_ref": [],
    }
    rules = parse_rules(
        {"col": c, "rule": "in", "values": v} for c, v in allowed_values.items()
    )
    output_columns = ("transfer_id", "currency", "channel", "attempts")
    return _validate_transfers(Snapshot(spark, data_dir), rules, *output_columns)


def rule_expr_cross_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transfers with cross-field SQL conditions, using custom and default messages."""
    rules = parse_rules(
        [
            _build_expr_rule("from_account <> to_account", "SAME_ACCOUNT"),
            _build_expr_rule("settled_ts >= booked_ts", "DATES_OUT_OF_ORDER"),
            _build_expr_rule(
                "value_date >= CAST(booked_ts AS DATE)", "DATES_OUT_OF_ORDER"
            ),
            _build_expr_rule("currency <> 'EUR' OR fx_rate = 1"),
        ]
    )
    return _validate_transfers(Snapshot(spark, data_dir), rules, RUN_ID, "transfer_id")


def rule_expr_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with an invalid payload.

    A non-null payload is invalid if it is not a JSON object, lacks a required account ID, or has
    an absolute amount above 200.
    """
    # A plain cast would also accept Java numeric literals, such as 300d and 0x1p9.
    number_pattern = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"
    amount_expr = f"double(regexp_extract(get_json_object(payload, '$.amount'), r'{number_pattern}', 0))"
    conditions = {
        "PAYLOAD_NOT_JSON": "json_object_keys(payload) IS NOT NULL",
        "PAYLOAD_NO_ACCOUNT": (
            "event_type NOT IN ('funds_moved', 'fee_charged')"
            " OR get_json_object(payload, '$.account_id') IS NOT NULL"
        ),
        "PAYLOAD_OVER_LIMIT": f"abs({amount_expr}) <= 200",
    }
    rules = parse_rules(
        {
            **_build_expr_rule(condition, message),
            "col": "payload",
            "when_not_null": True,
        }
        for message, condition in conditions.items()
    )
    invalid_df = Validator(rules).invalid(Snapshot(spark, data_dir).bronze("events"))
    return invalid_df.select(plain(RUN_ID), "event_id", "event_type", joined_errors())


def rule_when_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same rules to transfers with and without the `when_not_null` guard."""
    base_validations = [
        {
            "col": "settled_ts",
            **_build_expr_rule("value_date IS NOT NULL", "SETTLED_WITHOUT_DATE"),
        },
        {
            "col": "pay_ref",
            **_build_expr_rule("(length(pay_ref) <= 35) IS TRUE", "BAD_REFERENCE"),
        },
        {"col": "channel", "rule": "not_null"},
        ATTEMPTS_IN_RANGE,
    ]
    variants = {
        "errors_always": base_validations,
        "errors_guarded": [
            {**rule, "when_not_null": True} for rule in base_validations
        ],
    }
    transfers_df = Snapshot(spark, data_dir).bronze("transfer")
    for error_column, validations in variants.items():
        transfers_df = Validator(parse_rules(validations)).with_errors(
            transfers_df, error_column
        )
    return transfers_df.select(
        plain(RUN_ID), "transfer_id", *map(joined_errors, variants)
    )


def rule_custom_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the payment reference with a custom Luhn rule, referenced like a built-in kind."""
    validations = [
        {"col": "pay_ref", "rule": "not_null"},
        {"col": "pay_ref", "rule": "luhn"},
        ATTEMPTS_IN_RANGE,
    ]
    rules = parse_rules(validations, extra_kinds={"luhn": LUHN})
    return _validate_transfers(
        Snapshot(spark, data_dir), rules, "transfer_id", "pay_ref"
    )


def rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine transfers that reference an account with no valid record in the account feed."""
    snapshot = Snapshot(spark, data_dir)
    valid_accounts_df = Validator(get_starter_contract("account").rules).valid(
        snapshot.bronze("account")
    )
    lookup_kind = make_lookup_rule_kind(
        {"accounts": valid_accounts_df.select("account_id").where("account_id <> ''")}
    )
    account_columns = ("from_account", "to_account")
    rules = parse_rules(
        (
            {"col": column, "rule": "lookup", "keys": "accounts"}
            for column in account_columns
        ),
        {"lookup": lookup_kind},
    )
    unmatched_df = Validator(rules).invalid(snapshot.bronze("transfer"))
    quarantine_df = (
        snapshot.new_store().table("transfer_quarantine").append(unmatched_df)
    )
    return quarantine_df.select(
        plain(RUN_ID), "transfer_id", *account_columns, joined_errors()
    )


def _build_expr_rule(
    expression: str, message: str | None = None
) -> dict[str, str | None]:
    return {"rule": "expr", "expression": expression, "message": message}


def _validate_transfers(
    snapshot: Snapshot, rules: Iterable[Rule], *output_columns: str
) -> DataFrame:
    validated_df = Validator(rules).with_errors(snapshot.bronze("transfer"))
    return validated_df.select(*map(plain, output_columns), joined_errors())
