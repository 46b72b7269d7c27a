"""Tests for monitoring reports, covering edge cases unlikely to appear in a snapshot."""

from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.monitoring import drift, failures, loads, quarantine, volumes
from feedgate.monitoring.cast_loss import summarize_cast_failures
from feedgate.operators.frames import local_frame
from feedgate.operators.registry import get_file_states, get_first_commits
from feedgate.queries import operations, triage
from feedgate.queries.rules_sql import TRANSFER_ERRORS
from tests.comparison import run_sql
from tests.support import (
    utc_timestamp,
    collect_multiset,
    make_captured_landing,
    contract,
)

NOON = utc_timestamp("2026-03-01 12:00")
CHECKED_TRANSFERS_SQL = f"""
SELECT _source_file, transfer_id, {TRANSFER_ERRORS} AS errors
FROM transfer_bronze WHERE errors <> ''
"""


def make_registry(spark, *events):
    """Build a single-dataset registry from (file_path, run_id, status, seconds after noon)."""
    rows = [
        ("feed", *event[:3], NOON + timedelta(seconds=event[3]), None)
        for event in events
    ]
    return local_frame(
        spark,
        rows,
        "dataset string, file_path string, run_id string, status string, "
        "discovered_at timestamp, processed_at timestamp",
    )


def reference_fix_order(rows):
    rows, fixed, steps = [set(row) for row in rows], set(), []

    def count_remaining(fixed_errors):
        return sum(not row <= fixed_errors for row in rows)

    while unfixed := set().union(*rows) - fixed:
        best_fix = min(
            unfixed,
            key=lambda e: (
                count_remaining(fixed | {e}),
                -sum(e in row for row in rows),
                e,
            ),
        )
        remaining = count_remaining(fixed | {best_fix})
        steps.append(
            (len(steps) + 1, best_fix, count_remaining(fixed) - remaining, remaining)
        )
        fixed.add(best_fix)
    return steps


def test_timestamp_ties_are_broken_by_status_precedence_and_run_id(spark):
    registry_df = make_registry(
        spark,
        ("a", "r2", "PROCESSED", 0),
        ("a", "r1", "PROCESSED", 0),
        ("a", "r1", "FAILED", 0),
        ("A", "r3", "FAILED", 0),
        ("A", "r3", "DISCOVERED", 0),
    )
    assert collect_multiset(
        get_file_states(registry_df), "file_path", "last_status"
    ) == Counter([("a", "PROCESSED"), ("A", "FAILED")])
    assert collect_multiset(get_first_commits(registry_df), "run_id") == {"r1": 1}


def test_recovery_times_ignore_post_load_failures(spark):
    registry_df = make_registry(
        spark,
        ("slow", "r1", "FAILED", 0.9),
        ("slow", "r2", "PROCESSED", 2.1),
        ("slow", "r2", "FAILED", 2.1),
        ("unmoved", "r3", "PROCESSED", 0),
        ("unmoved", "r3", "FAILED", 1),
        ("never", "r4", "FAILED", 0),
    )
    recoveries_df = failures.compute_recovery_times(registry_df)
    assert collect_multiset(
        recoveries_df, "file_path", "failures", "delay_seconds"
    ) == Counter([("slow", 1, 1), ("never", 1, None)])


def test_error_rate_spike_must_exceed_three_times_28_day_baseline(spark):
    history = [("too old", 29, 10, 9), ("baseline", 28, 100, 10)]
    today = [
        ("thrice", 0, 100, 30),
        ("spike", 0, 100, 31),
        ("few", 0, 5, 4),
        ("all", 0, 1, 1),
    ]
    audit_df = local_frame(
        spark,
        [
            (run_id, "feed", run_id, NOON - timedelta(days_ago), *counts, "SUCCESS")
            for run_id, days_ago, *counts in history + today
        ],
        "run_id string, dataset string, file_path string, ingested_at timestamp, "
        "record_count bigint, invalid_count bigint, status string",
    )
    assert collect_multiset(
        loads.detect_error_rate_spikes(audit_df), "run_id", "baseline_share", "alert"
    ) == Counter([("spike", 0.1, "SPIKE"), ("all", 0.1, "ALL_QUARANTINED")])


@pytest.mark.parametrize("max_local", [0, 3, 1000])
@settings(max_examples=4)
@given(
    st.lists(st.lists(st.sampled_from("abcD"), min_size=1, unique=True), max_size=25)
)
def test_local_and_distributed_fix_order_match_greedy_reference(spark, max_local, rows):
    rejected_df = local_frame(spark, [(row,) for row in rows], "_errors array<string>")
    assert sorted(
        collect_multiset(quarantine.prioritize_fixes(rejected_df, max_local))
    ) == reference_fix_order(rows)


def test_snapshot_fix_order_matches_reference(spark, data_dir):
    rows = [
        errors.split("|")
        for errors in run_sql(CHECKED_TRANSFERS_SQL, data_dir)["errors"].to_pylist()
    ]
    assert sorted(
        collect_multiset(triage.rule_fix_order(spark, data_dir))
    ) == reference_fix_order(rows)


def test_quarantine_sample_draws_snapshot_rows_without_replacement(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in run_sql(CHECKED_TRANSFERS_SQL, data_dir).to_pylist()
    ]
    sample = list(
        collect_multiset(triage.quarantine_sample(spark, data_dir)).elements()
    )
    reasons = {reason for *_, errors in rows for reason in errors.split("|")}
    assert {sample_row[0] for sample_row in sample} == reasons
    for reason in reasons:
        population = Counter(row for row in rows if reason in row[2].split("|"))
        reason_sample = [sample_row for sample_row in sample if sample_row[0] == reason]
        size = population.total()
        assert sorted(sample_row[1:3] for sample_row in reason_sample) == [
            (n + 1, size) for n in range(min(20, size))
        ]
        assert Counter(sample_row[3:] for sample_row in reason_sample) <= population


def test_sampling_is_unbiased_for_duplicate_rows_and_deterministic(spark):
    errors_expr = "transform(sequence(1, 200), n -> string(n)) AS _errors"
    rejected_df = spark.range(300).selectExpr("if(id < 100, 0, id) AS id", errors_expr)
    sample = collect_multiset(
        quarantine.sample_per_reason(rejected_df, ["id"], size=10).drop("_errors")
    )
    assert sample.total() == 2_000
    assert sum(sample_row[3] == 0 for sample_row in sample) / 2_000 == pytest.approx(
        1 / 3, abs=0.04
    )
    repartitioned_sample_df = quarantine.sample_per_reason(
        rejected_df.repartition(5), ["id"], size=10
    )
    assert collect_multiset(repartitioned_sample_df.drop("_errors")) == sample


def test_rows_per_byte_estimate_is_robust_to_low_volume_loads(spark):
    history = [("feed", 1000, 100)] * 3 + [
        ("feed", 1000, 10),
        ("feed", 1000, 0),
        ("feed", 0, 0),
    ]
    history += [("always empty", 50, 0), ("sizeless", 0, 7)]
    loads_df = local_frame(
        spark, history, "dataset string, file_size bigint, record_count bigint"
    )
    density_df = volumes.estimate_rows_per_byte(loads_df)
    assert dict(list(collect_multiset(density_df))) == pytest.approx(
        {"feed": 0.1, "always empty": 0.0}
    )
    low_volume_df = volumes.flag_low_volume_loads(loads_df, density_df).where(
        "is_suspect"
    )
    assert collect_multiset(low_volume_df, "record_count") == {10: 1, 0: 1}


def test_rows_per_byte_estimate_is_size_weighted_without_outliers(spark):
    history = [("feed", 1000, 95), ("feed", 1000, 95), ("feed", 98_000, 9_810)]
    loads_df = local_frame(
        spark, history, "dataset string, file_size bigint, record_count bigint"
    )
    assert collect_multiset(volumes.estimate_rows_per_byte(loads_df)) == {
        ("feed", 0.1): 1
    }


def test_expected_row_counts_match_or_beat_baseline_on_holdout_loads(spark, data_dir):
    baseline_sql = """
        WITH loads AS (
            SELECT run_id, audit.dataset, record_count, file_size,
                   ingested_at < '2026-05-01' AS early
            FROM ingestion_audit AS audit JOIN ingestion_file_registry AS events USING (run_id)
            WHERE audit.status = 'SUCCESS' AND events.status = 'PROCESSED')
        SELECT run_id, abs(file_size * density - record_count) AS error
        FROM loads JOIN (SELECT dataset, sum(record_count) / sum(file_size) AS density FROM loads
                         WHERE early GROUP BY dataset HAVING sum(file_size) > 0) USING (dataset)
        WHERE NOT early"""
    baseline = run_sql(baseline_sql, data_dir).to_pydict()
    predictions = operations.learn_expected_row_counts(spark, data_dir).collect()
    assert sorted(load.run_id for load in predictions) == sorted(baseline["run_id"])
    total_abs_error = sum(
        abs(load.expected_rows - load.record_count) for load in predictions
    )
    assert total_abs_error <= sum(baseline["error"])


def test_header_drift_ignores_bom_quotes_case_and_duplicates(spark):
    files = {"same": '\n\ufeff"ID", Name \n', "other": "name,name,id,extra\n"}
    files |= {"short": "id\n", "no": ""}
    drift_df = drift.header_drift(
        make_captured_landing(spark, files, "feed"), [contract()]
    )
    assert collect_multiset(
        drift_df, "substr(file_path, 15)", *drift_df.columns[2:]
    ) == Counter(
        [
            ("other", "name", "MOVED", 1, 2),
            ("other", "id", "MOVED", 3, 1),
            ("other", "extra", "ADDED", 4, None),
            ("short", "name", "MISSING", None, 2),
        ]
    )


def test_detects_cast_failures_in_json_files(site):
    # Synthetic values that cannot be cast to the declared type.
    site.land({"a": '{"id": "one"}\n{"id": "one"}\n{"id": "many"}\n{"id": 2}\n{}'})
    site.land({"a": "name\nAna"}, "only_text")
    feeds = [contract(file_format="json"), contract("name:string", "only_text")]
    assert collect_multiset(summarize_cast_failures(site.landing, feeds)) == {
        ("feed", "id", 5, 1, 3, "one"): 1
    }


def test_empty_dataset_has_no_cast_failures(site):
    assert collect_multiset(summarize_cast_failures(site.landing, [contract()])) == {
        ("feed", "id", 0, 0, 0, None): 1
    }
