"""Learn allowed-value rules from earlier loads and evaluate them on later loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, to_json

from feedgate.functions.names import quoted


def value_counts(
    df: DataFrame, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Count each non-null `value` per `column_name` in the training and test sets."""
    unpivoted_df = df.withColumn("_training", is_training).unpivot(
        "_training", [quoted(name) for name in columns], "column_name", "value"
    )
    return (
        unpivoted_df.where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            expr("count_if(_training) AS trained"),
            expr("count_if(NOT _training) AS tested"),
        )
    )


def learn_value_sets(
    counts_df: DataFrame, percent: int = 98, max_values: int = 20
) -> DataFrame:
    """Return each column's smallest set of values that covers `percent` of its training data.

    Columns that need more than `max_values` are considered non-categorical and omitted. Each task
    emits only its most frequent values, which avoids a large sort on high-cardinality columns.
    """
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("trained").alias("train_values"), F.sum("tested").alias("test_values")
    )
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("trained"), "value"
    )
    top_values_df = (
        counts_df.withColumn("rank", row_number().over(frequency_window))
        .where(f"rank <= {max_values}")
        .withColumn("covered", F.sum("trained").over(frequency_window))
    )
    value_sets_df = (
        top_values_df.join(totals_df, "column_name")
        .where(f"100 * (covered - trained) < {percent} * train_values")
        .groupBy("column_name", "train_values", "test_values")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, value))).value AS allowed_values"
            ),
            expr("sum(trained) AS covered"),
            expr("sum(tested) AS accepted"),
        )
    )
    return value_sets_df.where(f"100 * covered >= {percent} * train_values").selectExpr(
        "column_name",
        "allowed_values",
        "covered / train_values AS train_coverage",
        "test_values",
        "test_values - accepted AS test_rejects",
    )


def build_validation_json() -> Column:
    """Serialize a `learn_value_sets` row as a JSON rule for a contract's `validations`."""
    rule = expr(
        "named_struct('col', column_name, 'rule', 'in', 'values', allowed_values)"
    )
    return to_json(rule)
