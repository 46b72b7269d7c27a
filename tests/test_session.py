"""Tests for Spark session settings under concurrent use."""

import pytest

from feedgate.session import held_settings, run_concurrently, with_contract_semantics
from tests.support import utc_timestamp, collect_multiset, session_settings

ANSI_ENABLED_KEY = "spark.sql.ansi.enabled"


def test_contract_semantics_use_non_ansi_casts_while_session_stays_in_ansi_mode(spark):
    def transform(df):
        assert spark.conf.get(ANSI_ENABLED_KEY) == "true"
        return df.selectExpr("int('x' || id)", "timestamp('2026-01-0' || (id + 1))")

    def run_job():
        assert spark.conf.get(ANSI_ENABLED_KEY) == "true"
        return collect_multiset(with_contract_semantics(spark.range(1), transform))

    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            run_concurrently(spark, [run_job, run_job])
            == [{(None, utc_timestamp("2026-01-01")): 1}] * 2
        )


def test_settings_are_restored_only_after_last_overlapping_scope_exits(spark):
    first_scope, second_scope = (
        held_settings(spark, {ANSI_ENABLED_KEY: "false"}) for _ in range(2)
    )
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get(ANSI_ENABLED_KEY) == "false"
    assert spark.conf.get(ANSI_ENABLED_KEY) == "true"


def test_settings_are_restored_after_job_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
    assert spark.conf.getAll == original_conf
