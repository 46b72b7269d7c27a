"""Projection and formatting helpers for a job's stored output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from feedgate.columns import ERRORS, SOURCE_FILE
from feedgate.contracts.model import Contract
from feedgate.functions.names import column
from feedgate.operators.frames import count_by, union_with_label
from feedgate.plans.layers import Layer, Layers


def plain(name: str) -> Column:
    """Return the column aliased to its name without the leading underscore."""
    return column(name).alias(name.removeprefix("_"))


def joined_errors(name: str = ERRORS) -> Column:
    """Concatenate an array of errors into a pipe-delimited string, or '' if there are none."""
    return concat_ws("|", name).alias(name.removeprefix("_"))


def records_view(df: DataFrame, contract: Contract, *extra_cols: Column) -> DataFrame:
    """Select each record's source file and fields, followed by `extra_cols`."""
    return df.select(
        *map(plain, [SOURCE_FILE, *contract.record_schema.names]), *extra_cols
    )


def union_outcome_rows(layers: Layers) -> DataFrame:
    """Union the stored Silver and Quarantine rows, tagging each with its `layer`."""
    outcome_layers = (Layer.SILVER, Layer.QUARANTINE)
    return union_with_label(
        "layer", {layer.value: layers.stored(layer) for layer in outcome_layers}
    )


def outcome_view(layers: Layers) -> DataFrame:
    """Return the layer, source file, fields and errors of each stored Silver and Quarantine row."""
    output_cols = [SOURCE_FILE, *layers.contract.record_schema.names]
    return union_outcome_rows(layers).select(
        "layer", *map(plain, output_cols), joined_errors()
    )


def count_rows_per_file(layer_dfs: Mapping[Layer, DataFrame]) -> DataFrame:
    """Count rows per `file_path`, with one `<layer>_rows` column for each layer."""
    counts_df = count_by(
        SOURCE_FILE, **{f"{layer}_rows": df for layer, df in layer_dfs.items()}
    )
    return counts_df.withColumnRenamed(SOURCE_FILE, "file_path")


def with_counts(files_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join counts to a file listing on `file_path`, filling missing counts with 0."""
    return files_df.join(counts_df, "file_path", "left").fillna(
        0, counts_df.columns[1:]
    )
