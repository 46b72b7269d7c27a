"""Volume checks that estimate row counts from file size to detect silent data loss."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from feedgate.monitoring.loads import IS_SUCCESS
from feedgate.operators.joins import lookup_join
from feedgate.operators.registry import IS_PROCESSED
from feedgate.storage.scratch import checkpoint_with_metrics

# Densities (rows per byte) within about two percent of each other share a histogram bin.
_BINS_PER_LOG_UNIT = 50
# Loads whose density is further than this factor from the median are outliers.
_OUTLIER_FACTOR = 1.5
# Maximum relative difference between the overall density and the mean density without outliers.
_MAX_DISTORTION = 0.1


def get_loads_with_file_size(audit: DataFrame, registry: DataFrame) -> DataFrame:
    """Return successful, committed attempts with their file size."""
    file_sizes = registry.where(IS_PROCESSED).select("run_id", "file_size")
    return audit.where(IS_SUCCESS).join(file_sizes, "run_id")


def estimate_rows_per_byte(loads: DataFrame) -> DataFrame:
    """Estimate the baseline `rows_per_byte` of each dataset.

    Total rows divided by total bytes is the best estimate for large files, unless the low-volume
    loads being detected have biased it. In that case, the mean density of the loads near the
    median is used instead. Both are computed from a histogram with a bounded number of bins, so
    the loads are scanned once and never sorted.
    """
    density_bin = expr(
        f"round(ln(greatest(density, 1e-30)) * {_BINS_PER_LOG_UNIT}) AS bin"
    )
    histogram = (
        loads.where("file_size > 0")
        .withColumn("rows", expr("greatest(record_count, 0)"))
        .withColumn("density", expr("rows / file_size"))
        .groupBy("dataset", density_bin)
        .agg(
            expr("count(1) AS loads"),
            expr("sum(density) AS densities"),
            expr("sum(rows) AS rows"),
            expr("sum(file_size) AS bytes"),
        )
    )
    window = Window.partitionBy("dataset")
    is_upper_half = 2 * F.sum("loads").over(window.orderBy("bin")) > F.sum(
        "loads"
    ).over(window)
    bins_from_median = F.abs(col("bin") - F.min("upper_bin").over(window))
    estimates = (
        histogram.withColumn("upper_bin", when(is_upper_half, col("bin")))
        .withColumn(
            "is_usual",
            bins_from_median <= math.log(_OUTLIER_FACTOR) * _BINS_PER_LOG_UNIT,
        )
        .groupBy("dataset")
        .agg(
            expr("sum(rows) / sum(bytes) AS overall"),
            expr(
                "sum(if(is_usual, densities, 0)) / sum(if(is_usual, loads, 0)) AS usual"
            ),
        )
    )
    is_distorted = f"abs(usual - overall) > {_MAX_DISTORTION} * overall"
    return estimates.selectExpr(
        "dataset", f"if({is_distorted}, usual, overall) AS rows_per_byte"
    )


def flag_low_volume_loads(loads: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `expected_rows`, and set `is_suspect` for loads with under half the expected rows."""
    return (
        lookup_join(loads, checkpoint_with_metrics(baselines), ["dataset"])
        .withColumn("expected_rows", expr("greatest(file_size, 0) * rows_per_byte"))
        .withColumn("is_suspect", expr("expected_rows > 2 * record_count + 2"))
        .drop("rows_per_byte")
    )
