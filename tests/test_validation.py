"""Tests for individual and combined validation rules."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedgate import ContractError, RuleKind, Validator, parse_rules
from feedgate.operators.custom_rules import LUHN, make_lookup_rule_kind
from feedgate.operators.frames import local_frame
from feedgate.session import run_concurrently
from tests.support import (
    utc_timestamp,
    collect_multiset,
    contract,
    get_executed_plan,
    session_settings,
)


def rejected(spark, data_type, values, rule, extra_kinds=None):
    """Apply a single rule to column x and return the rejected values in input order."""
    df = local_frame(spark, enumerate(values), f"place int, x {data_type}")
    invalid_df = Validator(parse_rules([{"col": "x", **rule}], extra_kinds)).invalid(df)
    return [
        values[index]
        for index in sorted(collect_multiset(invalid_df, "place").elements())
    ]


@pytest.mark.parametrize(
    ("rule", "type_name", "passing", "failing"),
    [
        ({"rule": "not_null"}, "string", ["", " "], [None]),
        ({"rule": "not_null", "when_not_null": True}, "string", ["", None], []),
        (
            {"rule": "regex", "pattern": "[0-9]{2}"},
            "string",
            ["a12b", None],
            ["", "1", "١٢"],
        ),
        (
            {"rule": "regex", "pattern": "^ab$"},
            "string",
            ["ab", "ab\n"],
            ["AB", " ab", "ab\nc"],
        ),
        (
            {"rule": "range", "min": 0, "max": 1},
            "double",
            [0.0, 1.0, None],
            [-0.1, float("nan")],
        ),
        ({"rule": "range", "min": 0}, "double", [float("inf"), float("nan")], [-1.0]),
        ({"rule": "range", "max": 5}, "int", [-9, 5], [6]),
        ({"rule": "range"}, "int", [-9, 9, None], []),
        (
            {"rule": "range", "min": "2026-01-01"},
            "date",
            [date(2026, 1, 1)],
            [date(2025, 12, 31)],
        ),
        ({"rule": "range", "max": 9}, "string", ["9", "9.7", "many"], ["10"]),
        ({"rule": "in", "values": ["A", "I"]}, "string", ["A", None], ["a", "A ", ""]),
        ({"rule": "in", "values": [1, None]}, "int", [1, 2, None], []),
        ({"rule": "in", "values": []}, "string", [None], ["", "A"]),
        ({"rule": "expr", "expression": "x > 1"}, "int", [2, None], [1]),
        (
            {"rule": "expr", "expression": "x <=> 2", "when_not_null": True},
            "int",
            [2, None],
            [1],
        ),
        (
            {"rule": "expr", "expression": "10 / int(x) > 1"},
            "string",
            ["0", "five", "5"],
            ["10"],
        ),
    ],
)
def test_rule_fails_only_when_predicate_is_false(
    spark, rule, type_name, passing, failing
):
    assert rejected(spark, type_name, passing + failing, rule) == failing


def test_errors_are_deduplicated_in_rule_order(spark):
    feed_contract = contract(
        "id:int! name:string! _corrupt_record:string",
        validations=[
            {"rule": "expr", "expression": "1 = 2", "message": "NEVER"},
            {
                "col": "id",
                "rule": "not_null",
                "message": "only expr rules have messages",
            },
            {"rule": "expr", "expression": "1 = 3"},
            {"rule": "expr", "expression": "1 = 4", "message": "NEVER"},
        ],
    )
    df = local_frame(
        spark, [(None, None, "x")], "id int, name string, _corrupt_record string"
    )
    assert list(
        collect_multiset(Validator(feed_contract.rules).with_errors(df), "_errors")
    ) == [
        (
            "id:NOT_NULL",
            "name:NOT_NULL",
            "_corrupt_record:PARSE_ERROR",
            "NEVER",
            "EXPR_FAIL:1 = 3",
        )
    ]


def test_all_rows_are_valid_without_rules(spark):
    df, validator = spark.range(3), Validator([])
    assert (validator.valid(df).count(), validator.invalid(df).count()) == (3, 0)
    assert collect_multiset(validator.with_errors(df), "_errors") == {(): 3}


MIXED_RULES = [
    {"col": "n", "rule": "not_null"},
    {"col": "n", "rule": "range", "min": 0, "max": 3},
    {"col": "s", "rule": "regex", "pattern": "^a"},
    {"col": "s", "rule": "in", "values": ["a", "b"]},
    {"rule": "expr", "expression": "length(s) <> n", "message": "SAME"},
]


def reference_errors(n, s):
    violations = {
        "n:NOT_NULL": n is None,
        "n:RANGE": n is not None and not 0 <= n <= 3,
        "s:REGEX": s is not None and not s.startswith("a"),
        "s:IN_SET": s not in (None, "a", "b"),
        "SAME": s is not None and len(s) == n,
    }
    return tuple(
        sorted(error for error, is_violated in violations.items() if is_violated)
    )


@given(
    st.lists(
        st.tuples(st.none() | st.integers(-1, 4), st.none() | st.text("ab", max_size=2))
    ),
    st.permutations(MIXED_RULES),
)
def test_valid_invalid_split_matches_reference_for_any_rule_order(spark, values, rules):
    df = local_frame(spark, values, "n int, s string")
    validator = Validator(parse_rules(rules))
    expected_rows = [(*row, reference_errors(*row)) for row in values]
    assert collect_multiset(
        validator.invalid(df), "n", "s", "sort_array(_errors)"
    ) == Counter(row for row in expected_rows if row[2])
    assert collect_multiset(validator.valid(df)) == Counter(
        row[:2] for row in expected_rows if not row[2]
    )


def test_rules_use_non_ansi_mode_and_utc_across_threads_without_changing_session_conf(
    spark,
):
    rule = {
        "rule": "expr",
        "expression": "int('many') IS NULL AND date(x) = '2026-01-01'",
    }
    timestamps = [utc_timestamp("2026-01-01 23:00"), utc_timestamp("2025-12-31 23:00")]
    conf_overrides = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    with session_settings(spark, conf_overrides):
        conf_before = spark.conf.getAll
        results = run_concurrently(
            spark, [lambda: rejected(spark, "timestamp", timestamps, rule)] * 4
        )
        assert spark.conf.getAll == conf_before
    assert results == [timestamps[1:]] * 4


def test_hundreds_of_rules_compile_to_one_projection_without_shuffle(spark):
    rules = [
        {"rule": "expr", "expression": f"id <> {n}", "message": f"IS_{n}"}
        for n in range(300)
    ]
    invalid_df = Validator(parse_rules(rules)).invalid(spark.range(298, 302))
    assert collect_multiset(invalid_df) == {
        (298, ("IS_298",)): 1,
        (299, ("IS_299",)): 1,
    }
    assert get_executed_plan(invalid_df).count("Project") == 1
    assert "Exchange" not in get_executed_plan(invalid_df)


def test_custom_rule_kind_can_be_defined_from_predicate(spark):
    def has_remainder(rule):
        return rule.value % rule.settings["of"] != 0

    rule_kinds = {"multiple": RuleKind("MULTIPLE", has_remainder, ("col", "of"))}
    assert rejected(
        spark, "int", [3, 4, None], {"rule": "multiple", "of": 3}, rule_kinds
    ) == [4]
    with pytest.raises(ContractError, match="lacks of"):
        parse_rules([{"col": "x", "rule": "multiple"}], rule_kinds)


def test_luhn_matches_reference_implementation(spark):
    def is_luhn_valid(text):
        digits = [int(digit) for digit in reversed(text)]
        return (
            sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        ) % 10 == 0

    digit_strings = [str(number) for number in range(1200)] + [
        "0" * 50 + "18",
        "7" * 41,
    ]
    malformed_strings = ["", " 18", "18\n", "1-8", "١٨"]
    values = [None, *digit_strings, *malformed_strings]
    rejected_values = rejected(
        spark, "string", values, {"rule": "luhn"}, {"luhn": LUHN}
    )
    assert (
        rejected_values
        == [number for number in digit_strings if not is_luhn_valid(number)]
        + malformed_strings
    )


def test_lookup_rejects_unmatched_values_regardless_of_duplicate_keys(
    spark, either_join
):
    lookup_df = local_frame(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    rule_kinds = {"lookup": make_lookup_rule_kind({"letters": lookup_df})}
    values = ["a", "a", "b", None, "A", "c", "c"]
    rejected_values = rejected(
        spark, "string", values, {"rule": "lookup", "keys": "letters"}, rule_kinds
    )
    assert rejected_values == values[4:]
    with pytest.raises(ContractError, match="unknown key set"):
        rejected(
            spark, "string", values, {"rule": "lookup", "keys": "digits"}, rule_kinds
        )


def test_invalid_row_filter_is_pushed_down_to_parquet(spark, site):
    stored_df = site.store.table("numbers").append(spark.range(3))
    rules = [
        {"col": "id", "rule": "not_null"},
        {"col": "id", "rule": "range", "min": 0, "max": 9},
    ]
    assert "PushedFilters: [Or(" in get_executed_plan(
        Validator(parse_rules(rules)).invalid(stored_df)
    )
