"""Tests for which payload amount formats are parsed as numbers."""

from __future__ import annotations

from feedgate.operators.frames import local_frame
from feedgate.queries.rules import rule_expr_payload


def test_limit_applies_only_to_decimal_and_scientific_notation_amounts(spark, tmp_path):
    over_limit = ["300", "-200.01", "3e2", '"300"', '"+300."', '".3E3"', '" 300 "']
    within_limit = ["200", '"-200.00"', "null"]
    unparseable = [
        '"300d"',
        '"300f"',
        '"0x1p9"',
        '"NaN"',
        '"Infinity"',
        '"3,000"',
        '""',
        "[300]",
    ]
    rows = [
        (amount, f'{{"amount":{amount}}}')
        for amount in over_limit + within_limit + unparseable
    ]
    local_frame(spark, rows, "event_id string, payload string").selectExpr(
        "event_id",
        "'login' AS event_type",
        "timestamp(NULL) AS event_ts",
        "payload",
        "'events.json' AS _source_file",
        "current_timestamp() AS _ingest_ts",
        "'run' AS _run_id",
    ).write.parquet(f"{tmp_path}/events_bronze.parquet")
    rejected_df = rule_expr_payload(spark, str(tmp_path)).select("event_id", "errors")
    assert dict(rejected_df.collect()) == dict.fromkeys(
        over_limit, "PAYLOAD_OVER_LIMIT"
    )
