"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from feedgate.functions.names import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in order, filling missing columns with nulls."""
    existing_cols = {name.lower() for name in df.columns}

    def build_select_expr(field: StructField) -> str:
        typed_null = f"CAST(NULL AS {field.dataType.simpleString()})"
        value = (
            quoted(field.name) if field.name.lower() in existing_cols else typed_null
        )
        return f"{value} AS {quoted(field.name)}"

    return df.selectExpr(*map(build_select_expr, schema))


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Append a null column for each schema field that is missing from the DataFrame."""
    existing_cols = {name.lower() for name in df.columns}
    missing = [field for field in schema if field.name.lower() not in existing_cols]
    return conform_to_schema(df, StructType([*df.schema, *missing])) if missing else df


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).where("false").select(), schema)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of config or summary rows without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_by(key: str, **dfs: DataFrame) -> DataFrame:
    """Count rows per key in a single shuffle, returning one count column per DataFrame."""
    labeled_keys = union_with_label(
        "_counted", {name: df.select(key) for name, df in dfs.items()}
    )
    return labeled_keys.groupBy(key).agg(
        *[count_if(col("_counted") == name).alias(name) for name in dfs]
    )
