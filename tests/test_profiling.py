"""Tests for column profiling, approximate statistics, and type and allowed-value inference."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col

from feedgate.operators.frames import local_frame
from feedgate.profiling import allowed_values, columns, types
from feedgate.queries import onboarding
from feedgate.queries.snapshot import BRONZE_KEYS
from tests.comparison import run_sql
from tests.support import collect_multiset

NAN, INFINITY = float("nan"), float("inf")


def test_profile_counts_signed_zeros_and_nans_as_one_distinct_value_each(spark):
    rows = [(0.0, " a", None), (-0.0, "a", None), (NAN, "🌱 ", None), (NAN, "", None)]
    assert collect_multiset(
        columns.profile_columns(
            local_frame(spark, rows, "x double, text string, none string")
        )
    ) == {
        ("x", 4, 0, 2, None, None, None): 1,
        ("text", 4, 0, 4, 0, 2, 2): 1,
        ("none", 4, 4, 0, None, None, 0): 1,
    }


def test_key_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "decode(id, 0, NULL, 1, '', string(id)) AS key",
        "timestamp_seconds(if(id < 3, 0, 40 * 86400)) AS _ingest_ts",
    )

    def estimate_by_month(input_df):
        estimates_df = columns.estimate_key_cardinality(
            {"feed": input_df}, {"feed": "key"}
        )
        return dict(list(collect_multiset(estimates_df, "load_month", "approx_keys")))

    baseline = estimate_by_month(df.coalesce(1))
    assert baseline["1970-01"] == 2
    assert baseline["ALL"] == pytest.approx(199_999, rel=0.03)
    assert estimate_by_month(df.union(df).repartition(7)) == baseline


def test_snapshot_key_cardinality_is_within_tolerance(spark, data_dir):
    exact_counts_sql = " UNION ALL ".join(
        f"""SELECT '{dataset}', coalesce(strftime(_ingest_ts, '%Y-%m'), 'ALL'), count(*),
                   count(DISTINCT {key})
            FROM {dataset}_bronze GROUP BY ROLLUP (strftime(_ingest_ts, '%Y-%m'))"""
        for dataset, key in BRONZE_KEYS.items()
    )
    expected = [
        tuple(row.values()) for row in run_sql(exact_counts_sql, data_dir).to_pylist()
    ]
    actual = collect_multiset(onboarding.approx_key_cardinality(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        {row[:3]: row[3] for row in expected}, rel=0.03
    )


def test_quantiles_ignore_non_finite_values(spark):
    df = local_frame(
        spark, [(7.0, NAN), (INFINITY, None), (-INFINITY, NAN)], "x float, y double"
    )
    assert collect_multiset(columns.estimate_quantile_bounds(df, [5, 995])) == Counter(
        [("x", 5, 1, 7.0), ("x", 995, 1, 7.0), ("y", 5, 0, None), ("y", 995, 0, None)]
    )


def test_snapshot_quantile_rank_error_is_within_tolerance(spark, data_dir):
    bounds = collect_multiset(onboarding.approx_range_bounds(spark, data_dir))
    assert bounds.total() == 12
    for column_name, per_mille, count, bound in bounds:
        finite_values_sql = f"SELECT CAST({column_name} AS double) AS x FROM transfer_bronze WHERE isfinite(x)"
        values = sorted(run_sql(finite_values_sql, data_dir)["x"].to_pylist())
        target_rank = count * per_mille / 1000
        tolerance = count / 1000 + 1
        assert count == len(values) and bound in values
        min_rank = bisect_left(values, bound) + 1
        max_rank = bisect_right(values, bound)
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_infers_narrowest_type_that_fits_nearly_all_cells(spark):
    cases = [
        (["TRUE"] * 19 + ["Y", ""], "boolean", 19),
        (["1"] * 18 + ["x"] * 2, "string", 20),
        (["-2147483648", "+7", "0"], "int", 3),
        (["2147483648", "1"], "bigint", 2),
        (["9223372036854775808", "1e3", "0.5"], "double", 3),
        (["007"], "string", 1),
        ([" 7"], "string", 1),
        (["2024-02-29"], "date", 1),
        (["2026-02-29"], "string", 1),
        (["2026-01-01 23:59:59"], "timestamp", 1),
        (["2026-01-01 24:00:00"], "string", 1),
    ]
    cells = [
        (ordinal, text) for ordinal, (texts, *_) in enumerate(cases) for text in texts
    ]
    inferred_df = types.infer_types(
        local_frame(spark, cells, "ordinal int, text string"), "ordinal"
    )
    assert sorted(
        collect_multiset(inferred_df, "ordinal", "proposed_type", "fit_count")
    ) == [(ordinal, *expected) for ordinal, (_, *expected) in enumerate(cases)]


def test_explode_cells_ignores_quoted_delimiters(spark):
    lines_df = local_frame(spark, [('a||"b|\\"c\\""|d"e|',)], "line_text string")
    cells = sorted(collect_multiset(types.explode_cells(lines_df, "|")))
    assert cells == list(enumerate(["a", "", 'b|"c"', 'd"e', ""], start=1))


def test_value_sets_are_learned_from_training_rows_only(spark):
    codes = ["b"] * 49 + ["a"] * 49 + ["rare"] * 2 + [None]
    rows = [(code, str(n), True) for n, code in enumerate(codes)] + [
        ("new", "0", False)
    ] * 500
    df = local_frame(
        spark, [*rows, ("a", "0", False)], "code string, id string, early boolean"
    )
    counts_df = allowed_values.value_counts(df, ["code", "id"], col("early"))
    value_sets_df = allowed_values.learn_value_sets(counts_df)
    assert collect_multiset(value_sets_df) == {("code", ("a", "b"), 0.98, 501, 500): 1}
    assert collect_multiset(
        value_sets_df.select(allowed_values.build_validation_json())
    ) == {'{"col":"code","rule":"in","values":["a","b"]}': 1}


def test_profiling_empty_table_returns_one_row_per_column(spark):
    empty_df = local_frame(spark, [], "x double")
    assert collect_multiset(columns.profile_columns(empty_df)) == {
        ("x", 0, 0, 0, None, None, None): 1
    }
    assert collect_multiset(columns.estimate_quantile_bounds(empty_df, [500])) == {
        ("x", 500, 0, None): 1
    }


def test_explode_cells_skips_blank_lines(spark):
    lines_df = local_frame(spark, [("  ",), ("",), (" |1",)], "line_text string")
    assert collect_multiset(types.explode_cells(lines_df, "|")) == {
        (1, " "): 1,
        (2, "1"): 1,
    }
