"""Tests for join, dedup, merge and SCD2 operators against pure-Python reference implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgate import FolderStore
from feedgate.operators.dedup import latest_per_key
from feedgate.operators.frames import local_frame
from feedgate.operators.history import HistorySpec, build_history
from feedgate.operators.joins import lookup_join
from feedgate.operators.lines import find_duplicate_files
from feedgate.operators.merge import get_rows_to_insert, upsert
from feedgate.plans.current import CurrentTable
from feedgate.plans.history import HistoryTable
from feedgate.sources.landing import LINE_COLUMNS
from feedgate.storage.folders import FolderTable
from feedgate.storage.scratch import new_scratch_path, checkpoint_with_metrics
from tests.support import (
    utc_timestamp,
    collect_multiset,
    get_executed_plan,
    session_settings,
)

VERSION_SCHEMA = "key int, day int, note string"
VERSIONS_STRATEGY = st.lists(
    st.tuples(
        st.none() | st.integers(0, 4),
        st.none() | st.integers(0, 2),
        st.sampled_from([None, "", "a", "B", "é"]),
    ),
    min_size=5,
    max_size=30,
)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def nulls_lowest(values):
    return [(value is not None, value) for value in values]


def reference_latest_per_key(rows):
    return {row[0]: row for row in sorted(rows, key=nulls_lowest)}


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", {(1, "one"): 60, (None, "null"): 2}),
        ("left", {(1, "one"): 60, (None, "null"): 2, (2, None): 30, (3, None): 1}),
        ("left_semi", {1: 60, None: 2}),
        ("left_anti", {2: 30, 3: 1}),
    ],
)
def test_lookup_join_preserves_row_counts_for_skewed_keys(
    spark, either_join, how, expected
):
    df = local_frame(
        spark, [(1,)] * 60 + [(2,)] * 30 + [(3,), (None,), (None,)], "key int"
    )
    lookup_df = local_frame(
        spark, [(1, "one"), (None, "null"), (9, "unused")], "key int, name string"
    )
    assert (
        collect_multiset(
            lookup_join(df, checkpoint_with_metrics(lookup_df), ["key"], how)
        )
        == expected
    )


def test_lookup_join_shuffles_and_distributes_hot_key_above_broadcast_threshold(spark):
    df = spark.range(0, 24_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = checkpoint_with_metrics(spark.range(24_000).toDF("key"))
    assert "Exchange hashpartitioning" not in get_executed_plan(
        lookup_join(df, lookup_df, ["key"])
    )
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        partition_counts = collect_multiset(
            lookup_join(df, lookup_df, ["key"]), "key = 0", "spark_partition_id()"
        )
    assert partition_counts.total() == 24_000
    assert (
        max(count for (is_hot, _), count in partition_counts.items() if is_hot)
        < 8_000 / 2
    )


@given(VERSIONS_STRATEGY)
def test_latest_per_key_keeps_full_row_groups_null_keys_and_ranks_null_times_last(
    spark, versions
):
    df = local_frame(spark, versions, VERSION_SCHEMA)
    key_counts = Counter(key for key, *_ in versions)
    assert collect_multiset(
        latest_per_key(df, ["key"], ["day"], versions=F.count("*"))
    ) == Counter(
        (*row, key_counts[key])
        for key, row in reference_latest_per_key(versions).items()
    )


def test_dedup_uses_partial_aggregation_before_single_shuffle(spark):
    df = spark.range(9).selectExpr("id", "id % 2 AS key")
    plan = get_executed_plan(latest_per_key(df, ["key"], ["id"]))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


@given(VERSIONS_STRATEGY, VERSIONS_STRATEGY)
def test_upsert_updates_only_when_change_is_strictly_newer(
    spark, either_join, existing, changes
):
    target = reference_latest_per_key(existing)
    dfs = [
        local_frame(spark, rows, VERSION_SCHEMA) for rows in (target.values(), changes)
    ]
    assert collect_multiset(upsert(*dfs, ["key"], ["day", "note"])) == Counter(
        (
            *row,
            (
                "INSERT"
                if key not in target
                else "KEEP" if row == target[key] else "UPDATE"
            ),
        )
        for key, row in reference_latest_per_key(existing + changes).items()
    )


@given(VERSIONS_STRATEGY, VERSIONS_STRATEGY)
def test_insert_only_merge_adds_one_row_per_new_key(
    spark, either_join, existing, incoming
):
    dfs = [
        local_frame(spark, rows, VERSION_SCHEMA) for rows in (existing[:3], incoming)
    ]
    existing_keys = {key for key, *_ in existing[:3]}
    assert collect_multiset(get_rows_to_insert(*dfs, ["key"], ["day"])) == Counter(
        row
        for key, row in reference_latest_per_key(incoming).items()
        if key not in existing_keys
    )


def test_merge_rewrites_only_affected_buckets(spark, site, either_join):
    table = site.store.table("current")
    current_table = CurrentTable(
        table, ["key"], ["day"], totals={"seen": F.sum("seen")}
    )
    initial_rows = [(key, 1, "first") for key in range(20)]
    batches = [
        initial_rows,
        [(1, 2, "new"), (2, 0, "late")],
        [(1, 3, "newer")],
        [(None, 0, "add")],
        [],
    ]
    merged_rows, file_sets = [], []
    for batch_id, batch in enumerate(batches):
        merged_rows += batch
        changes_df = local_frame(spark, batch, VERSION_SCHEMA).selectExpr(
            "*", "1L AS seen"
        )
        for _ in range(2):
            current_table.merge(changes_df, f"batch-{batch_id}")
        key_counts = Counter(key for key, *_ in merged_rows)
        assert collect_multiset(table.read(), "key", "day", "note", "seen") == Counter(
            (*row, key_counts[key])
            for key, row in reference_latest_per_key(merged_rows).items()
        )
        file_sets.append(set(table.read().inputFiles()))
    assert len(file_sets[0]) > 8
    assert [
        len(after - before) for before, after in zip(file_sets[1:], file_sets[2:])
    ] == [1, 1, 0]


HISTORY_SPEC = HistorySpec(["key"], "time", ["state"], arrival="arrival")
REPORTS_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 1),
        st.integers(0, 40),
        st.integers(0, 1),
        st.none() | st.just("a"),
    ),
    min_size=20,
    max_size=80,
)


def reference_history(reports):
    timelines = defaultdict(dict)
    for key, time, _, state in sorted(reports, key=nulls_lowest):
        timelines[key][time] = state
    versions = []
    for key, timeline in timelines.items():
        starts = []
        for time, state in timeline.items():
            if not starts or state != starts[-1][1]:
                starts.append((time, state))
        ends = [time for time, _ in starts[1:]] + [None]
        versions += [
            (key, s, start, end, end is None) for (start, s), end in zip(starts, ends)
        ]
    return Counter(versions)


def with_timestamps(reports):
    """Map steps to timestamps ten minutes apart, so an hour can have zero, one or many reports."""
    start = utc_timestamp("1969-12-31 21:00")
    return [
        (key, start + timedelta(minutes=10 * step), *rest)
        for key, step, *rest in reports
    ]


def make_report_frame(spark, reports, time_type="timestamp"):
    return local_frame(
        spark, reports, f"key int, time {time_type}, arrival int, state string"
    )


@given(REPORTS_STRATEGY)
@example(
    [(0, 0, 0, "a"), (0, 6, 0, "a"), (0, 7, 0, "b"), (0, 8, 0, "a"), (0, 12, 0, "a")]
)
def test_timestamp_history_merges_versions_across_hour_boundaries(spark, reports):
    df = make_report_frame(spark, [*with_timestamps(reports), (0, None, 0, "untimed")])
    assert collect_multiset(build_history(df, HISTORY_SPEC)) == reference_history(
        with_timestamps(reports)
    )


@given(REPORTS_STRATEGY)
def test_date_history_assigns_version_numbers(spark, reports):
    dated_reports = [
        (key, date(2026, 1, 1) + timedelta(step), *rest) for key, step, *rest in reports
    ]
    history_df = build_history(
        make_report_frame(spark, dated_reports, "date"), HISTORY_SPEC
    )
    expected = list(reference_history(dated_reports))
    assert collect_multiset(history_df) == Counter(
        (key, 1 + sum(previous[0] == key for previous in expected[:index]), *rest)
        for index, (key, *rest) in enumerate(expected)
    )


def test_late_report_splits_existing_version_after_interrupted_merge(
    spark, either_join, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    initial_reports = with_timestamps(
        [(0, 0, 0, "a"), (0, 20, 0, "a"), (0, 30, 0, "b"), (1, 0, 0, "untouched")]
    )
    late_reports = with_timestamps(
        [(0, 10, 1, "late"), (0, 30, 1, "a"), (2, 5, 1, "new")]
    )
    store = FolderStore(spark, new_scratch_path(spark, "history"))
    history = HistoryTable(store, "history", HISTORY_SPEC)
    history.merge(make_report_frame(spark, initial_reports))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "rewrite", raise_interrupted)
        history.merge(make_report_frame(spark, late_reports))
    assert collect_multiset(history.read()) == reference_history(initial_reports)
    for _ in range(2):
        history.merge(make_report_frame(spark, late_reports))
        assert collect_multiset(history.read()) == reference_history(
            initial_reports + late_reports
        )
    assert store.table("history_observations").read().count() == len(
        initial_reports + late_reports
    )


def test_history_table_is_up_to_date_after_each_batch(spark, site):
    initial_reports = with_timestamps(
        [(key, step, 0, "a") for key in range(10) for step in (0, 20)]
    )
    history = HistoryTable(site.store, "history", HISTORY_SPEC)
    history.merge(make_report_frame(spark, initial_reports))
    late_reports = with_timestamps([(0, 10, 1, "late"), (10, 5, 1, "new")])
    for count, report in enumerate(late_reports, start=1):
        history.merge(make_report_frame(spark, [report]))
        assert collect_multiset(
            site.store.table("history").read()
        ) == reference_history(initial_reports + late_reports[:count])


@pytest.mark.parametrize("blocks", [1, 3, 1000])
def test_duplicate_files_match_on_line_content_and_order(spark, either_join, blocks):
    contents = {
        "x/z_oldest": ("abcabc", [1, 2, 3, 4, 5, 6]),
        "x/renumbered": ("abcabc", [-5, 0, 1, 2, 900, 10**12]),
        "x/again": ("abcabc", [1, 2, 3, 4, 5, 6]),
        "x/reordered": ("abccba", [1, 2, 3, 4, 5, 6]),
        "x/upper": ("abcabC", [1, 2, 3, 4, 5, 6]),
        "y/elsewhere": ("abcabc", [1, 2, 3, 4, 5, 6]),
        "x/single": ("a", [1]),
        "x/single_again": ("a", [1]),
    }
    file_rows = [
        (path, path[0], utc_timestamp("2026-01-01") + timedelta(n))
        for n, path in enumerate(contents)
    ]
    files_df = local_frame(
        spark, file_rows, "file_path string, folder string, modified_at timestamp"
    )
    line_rows = [
        (path, *line)
        for path, (text, line_numbers) in contents.items()
        for line in zip(line_numbers, text)
    ]
    duplicates_df = find_duplicate_files(
        files_df, local_frame(spark, line_rows, LINE_COLUMNS), 2, blocks
    )
    assert collect_multiset(duplicates_df) == {
        ("x/renumbered", "x/z_oldest", 6): 1,
        ("x/again", "x/z_oldest", 6): 1,
    }
