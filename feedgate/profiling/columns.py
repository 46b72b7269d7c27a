"""Column statistics for stored tables. Each report scans its tables once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    trunc,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)

from feedgate.columns import INGEST_TS
from feedgate.functions.instants import utc_date
from feedgate.functions.names import column
from feedgate.operators.frames import local_frame, union_all, union_with_label

# A Theta sketch is exact up to 2^14 keys; beyond that its standard error is under one percent.
_SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus string lengths and padding."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted_df = df.select(*map(_to_canonical_string, df.schema)).unpivot(
        [], None, "column_name", "value"
    )
    counts_df = unpivoted_df.groupBy("column_name", "value").count()
    all_counts_df = union_all(
        [counts_df, _build_column_names_df(df).withColumn("count", lit(0))]
    )
    flagged_df = all_counts_df.withColumn(
        "is_text", col("column_name").isin(string_columns)
    )
    is_padded = "startswith(value, ' ') OR endswith(value, ' ')"
    return flagged_df.groupBy("column_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        expr("count(value) AS distinct_count"),
        expr("min(if(is_text, length(value), NULL)) AS min_length"),
        expr("max(if(is_text, length(value), NULL)) AS max_length"),
        expr(f"sum(if(is_text, if({is_padded}, count, 0), NULL)) AS padded_count"),
    )


def estimate_key_cardinality(
    bronze_by_dataset: Mapping[str, DataFrame], key_columns: Mapping[str, str]
) -> DataFrame:
    """Count rows and estimate distinct keys per dataset and load month, with an 'ALL' total.

    Theta sketches depend only on the set of keys, not on their order or duplicates, and the
    monthly sketches are merged into the total without a second scan.
    """

    def hash_keys(df: DataFrame, key: Column) -> DataFrame:
        month = trunc(utc_date(INGEST_TS), "month").alias("month")
        return df.select(month, when(key.isNotNull(), xxhash64(key)).alias("key"))

    hashed_by_dataset = {
        dataset: hash_keys(df, column(key_columns[dataset]))
        for dataset, df in bronze_by_dataset.items()
    }
    monthly_sketches_df = (
        union_with_label("dataset", hashed_by_dataset)
        .groupBy("dataset", "month")
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg("key", _SKETCH_LOG_SIZE).alias("keys"),
        )
    )
    estimate_expr = f"theta_sketch_estimate(theta_union_agg(keys, {_SKETCH_LOG_SIZE}))"
    return (
        monthly_sketches_df.withColumn(
            "load_month", expr("explode(array(left(string(month), 7), 'ALL'))")
        )
        .groupBy("dataset", "load_month")
        .agg(expr("sum(rows) AS row_count"), expr(f"{estimate_expr} AS approx_keys"))
    )


def estimate_quantile_bounds(
    df: DataFrame, per_mille: Sequence[int] = (5, 500, 995)
) -> DataFrame:
    """Estimate quantiles of each numeric column's finite values, for use as range rule bounds."""
    numeric_df = df.select(
        *[column(name).cast("double").alias(name) for name in df.columns]
    )
    finite_value = expr("if(abs(value) < double('inf'), value, NULL)")
    probabilities = [quantile / 1000 for quantile in per_mille]
    summary_df = (
        union_all(
            [
                numeric_df.unpivot([], None, "column_name", "value"),
                _build_column_names_df(df),
            ]
        )
        .groupBy("column_name")
        .agg(
            count(finite_value).alias("value_count"),
            percentile_approx(finite_value, probabilities, _QUANTILE_ACCURACY).alias(
                "bounds"
            ),
        )
    )
    exploded_quantiles = posexplode(lit(list(per_mille))).alias("position", "per_mille")
    return summary_df.select("*", exploded_quantiles).selectExpr(
        "column_name",
        "per_mille",
        "value_count",
        "get(bounds, position) AS bound_value",
    )


def _build_column_names_df(df: DataFrame) -> DataFrame:
    """Return one row per column name, so reports list every column even for an empty table."""
    return local_frame(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are equal."""
    value = column(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        value = value + 0.0  # Normalize -0.0 to 0.0.
    elif isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    return value.cast("string").alias(field.name)
