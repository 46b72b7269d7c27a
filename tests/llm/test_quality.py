"""Test quality metrics against brute force, plus rule ordering and short-circuit evaluation."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import col, isnull, length, raise_error

from feedgate.llm import quality, queries
from feedgate.llm.cascade import (
    TextMetric,
    RuleProfile,
    TextRule,
    first_failed_rule,
    profile_rules,
)
from feedgate.operators.frames import local_frame
from tests.llm.support import get_executed_plan, generate_text, uses_python_udf


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    chars = ["a", "b", "😀", "#", "\xa0", " ", " ", " ", "\n", "\n", "\r", "\x0b"]
    texts = ["".join(rng.choices(chars, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        generate_text(1, 60_000) + f" {generate_text(2, 20_000)}" * 2,
    ]
    docs_df = local_frame(spark, enumerate(texts), "doc_id long, text string")
    docs_df.selectExpr("*", "'mine' AS n_words").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.quality_verdicts(spark, str(tmp_path))
    rows = sorted(result_df.collect())
    assert [row[1:7] for row in rows] == [
        reference_quality_metrics(text or "") for text in texts
    ]
    assert not any(row.base_failed and row.kept for row in rows)
    assert not uses_python_udf(result_df) and "Exchange" not in get_executed_plan(
        result_df
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    # Deliberately degrade clean text to trigger each rule.
    clean = generate_text(1, 80)
    expected = {
        clean: None,
        generate_text(1, 50): None,
        generate_text(1, 49): "too_short",
        f"{clean} {clean}": "repeated_phrases",
        clean.replace(" ", "# "): "many_symbols",
        clean.replace(" ", "x" * 20 + " "): "odd_word_length",
        clean.replace(" ", "1234567 "): "few_letters",
        clean.upper(): "mostly_capitals",
        clean + f"\n{'long' * 25}" * 3 + f"\n{'wide' * 25}" * 3: "repeated_lines",
    }
    docs_df = local_frame(spark, [(text,) for text in expected], "text string")
    assert dict(quality.evaluate_quality(docs_df).collect()) == expected


def test_filter_preserves_duplicate_rows_and_extra_columns(spark):
    rows = [(generate_text(1, 80), "mine")] * 2 + [(None, None), ("", "mine")]
    docs_df = local_frame(spark, rows, "text string, rejected_by string")
    assert list(map(tuple, quality.drop_low_quality(docs_df).collect())) == rows[:2]
    assert quality.drop_low_quality(docs_df.limit(0)).collect() == []


def test_orders_rules_by_marginal_rejections_per_marginal_cost():
    cheap = TextMetric("cheap", length)
    expensive = TextMetric("dear", length)
    moderate = TextMetric("middling", length)
    metric_by_rule = {
        "slow": expensive,
        "overlapping": moderate,
        "quick": cheap,
        "free": cheap,
    }
    rules = [
        TextRule(name, (metric,), isnull) for name, metric in metric_by_rule.items()
    ]
    failures = {frozenset({"quick", "overlapping"}): 50, frozenset({"slow"}): 90}
    ordered_rules = RuleProfile(
        {cheap: 10, moderate: 20, expensive: 1000}, failures
    ).ordered(rules)
    assert [rule.name for rule in ordered_rules] == [
        "quick",
        "free",
        "slow",
        "overlapping",
    ]


def test_profiling_identifies_expensive_metric(spark):
    docs_df = local_frame(
        spark, [(generate_text(seed, 3000),) for seed in range(40)], "text string"
    )
    costs = profile_rules(docs_df, col("text"), quality.RULES, sample_rows=40).costs
    assert costs[quality.REPEAT_WORD_COUNT] > 3 * costs[quality.CHAR_COUNT]


def test_evaluation_short_circuits_after_first_failed_rule(spark):
    raising_rule = TextRule("never", (TextMetric("boom", raise_error),), isnull)
    failed_rule = first_failed_rule(
        col("id").cast("string"), [quality.TOO_SHORT, raising_rule], {}
    )
    assert spark.range(1).select(failed_rule).first()[0] == "too_short"


def test_quality_verdicts_match_labels(spark, data_dir):
    labels_df = queries.table(spark, data_dir, "labels")
    rows = queries.quality_verdicts(spark, data_dir).join(labels_df, "doc_id").collect()
    correct = [row.kept == bool(row.quality) for row in rows if not row.base_failed]
    assert sum(correct) >= 0.99 * len(correct)
