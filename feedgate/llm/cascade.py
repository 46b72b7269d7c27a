"""A short-circuiting cascade of filter rules, ordered by sampled selectivity and cost."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    reflect,
    struct,
    when,
)

from feedgate.llm.expressions import let

_SAMPLE_SEED = 7


@dataclass(frozen=True)
class TextMetric:
    """A numeric text metric, computed once and shared by all rules that use it."""

    name: str
    compute: Callable[[Column], Column]

    def of(self, text: Column) -> Column:
        return self.compute(text).cast("long")


@dataclass(frozen=True)
class TextRule:
    """A rule that rejects a document when `rejects` is true for the values of `measures`."""

    name: str
    measures: tuple[TextMetric, ...]
    rejects: Callable[..., Column]

    def verdict(self, metric_values: Mapping[TextMetric, Column]) -> Column:
        return self.rejects(*[metric_values[metric] for metric in self.measures])


@dataclass(frozen=True)
class RuleProfile:
    """Sampled metric costs (nanoseconds per row) and row counts per set of failed rules."""

    costs: Mapping[TextMetric, float]
    failures: Mapping[frozenset[str], int]

    def ordered(
        self, rules: Sequence[TextRule], known: Collection[TextMetric] = ()
    ) -> list[TextRule]:
        """Order rules greedily by rejections per unit cost, breaking ties by input order.

        Each step counts only the rows that passed all earlier rules, and excludes the cost of
        metrics already computed by those rules or listed in `known`.
        """
        pending, computed, remaining_counts = (
            list(rules),
            set(known),
            dict(self.failures),
        )

        def score_rule(rule: TextRule) -> float:
            n_rejected = sum(
                n for failed, n in remaining_counts.items() if rule.name in failed
            )
            cost = sum(self.costs[metric] for metric in set(rule.measures) - computed)
            # Smooth by 0.5 so that rules with no rejections in the sample are still ordered by cost.
            return (n_rejected + 0.5) / (cost + 1)

        ordered_rules = []
        while pending:
            best = max(pending, key=score_rule)
            pending.remove(best)
            ordered_rules.append(best)
            computed.update(best.measures)
            remaining_counts = {
                failed: n
                for failed, n in remaining_counts.items()
                if best.name not in failed
            }
        return ordered_rules


def profile_rules(
    docs: DataFrame, text: Column, rules: Sequence[TextRule], sample_rows: int
) -> RuleProfile:
    """Evaluate every rule on about `sample_rows` rows, timing each metric with the JVM clock."""
    metrics = list(dict.fromkeys(metric for rule in rules for metric in rule.measures))
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample_df = docs.sample(fraction, _SAMPLE_SEED).select(text.alias("text"))
    timed_df = sample_df.select(
        *[_with_timing(m.of(col("text"))).alias(m.name) for m in metrics]
    )
    metric_values = {metric: timed_df[metric.name]["value"] for metric in metrics}
    failed_rules = array_compact(
        array(*[when(rule.verdict(metric_values), rule.name) for rule in rules])
    )
    elapsed_ns = [
        F.sum(timed_df[m.name]["ended"] - timed_df[m.name]["began"]) for m in metrics
    ]
    groups = (
        timed_df.groupBy(failed_rules.alias("failed"))
        .agg(count(lit(1)).alias("texts"), array(*elapsed_ns).alias("spent"))
        .collect()
    )
    n_rows = max(sum(group.texts for group in groups), 1)
    return RuleProfile(
        costs={
            m: sum(g.spent[i] for g in groups) / n_rows for i, m in enumerate(metrics)
        },
        failures={frozenset(group.failed): group.texts for group in groups},
    )


def first_failed_rule(
    text: Column, rules: Sequence[TextRule], metric_values: Mapping[TextMetric, Column]
) -> Column:
    """Return the name of the first rule that rejects the text, or null if all rules pass.

    Metrics missing from `metric_values` are computed lazily on first use, so they are skipped for
    rows rejected by an earlier rule.
    """
    if not rules:
        return lit(None).cast("string")
    rule = rules[0]
    missing = next(
        (metric for metric in rule.measures if metric not in metric_values), None
    )
    if missing:
        return let(
            missing.of(text),
            lambda v: first_failed_rule(text, rules, {**metric_values, missing: v}),
        )
    next_failure = first_failed_rule(text, rules[1:], metric_values)
    return when(rule.verdict(metric_values), rule.name).otherwise(next_failure)


def _with_timing(value: Column) -> Column:
    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    # Depend on the clock so that Spark cannot evaluate the value before reading the start time.
    deferred_value = when(nano_time().isNotNull(), value)
    return struct(
        nano_time().alias("began"),
        deferred_value.alias("value"),
        nano_time().alias("ended"),
    )
