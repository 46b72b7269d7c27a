"""Load monitoring: daily summaries, row count reconciliation, backlog and error rate alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, try_divide

from feedgate.columns import RUN_ID
from feedgate.functions.instants import utc_date, utc_epoch_day
from feedgate.operators.frames import local_frame, union_with_label
from feedgate.operators.joins import lookup_join
from feedgate.operators.registry import get_pending_files
from feedgate.storage.ledger import FAILED, SUCCESS
from feedgate.storage.scratch import checkpoint_with_metrics

IS_SUCCESS = f"status = '{SUCCESS}'"


def daily_summary(audit: DataFrame) -> DataFrame:
    """Count attempts, files, and rows from successful attempts per dataset and UTC day."""
    count_cols = ("record_count", "valid_count", "invalid_count")
    daily_counts = audit.groupBy(
        "dataset", utc_date("ingested_at").alias("load_date")
    ).agg(
        expr(f"count_if({IS_SUCCESS}) AS success_attempts"),
        expr(f"count_if(status = '{FAILED}') AS failed_attempts"),
        expr("count(DISTINCT file_path) AS file_count"),
        *[expr(f"sum(if({IS_SUCCESS}, {name}, 0)) AS {name}") for name in count_cols],
    )
    return daily_counts.withColumn(
        "invalid_share", try_divide("invalid_count", "record_count")
    )


def reconcile(audit: DataFrame, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each attempt's audited row count with its row count in the dataset's Bronze table."""
    # Sum per attempt, because streaming writes one audit row per micro-batch.
    audit_counts = (
        audit.where(IS_SUCCESS)
        .where(col("dataset").isin(*bronze))
        .groupBy("dataset", "run_id")
        .agg(F.sum("record_count").alias("record_count"))
    )
    run_ids = {
        dataset: df.selectExpr(f"{RUN_ID} AS run_id") for dataset, df in bronze.items()
    }
    bronze_counts = (
        union_with_label("dataset", run_ids).groupBy("dataset", "run_id").count()
    )
    comparison = audit_counts.join(
        bronze_counts, ["dataset", "run_id"], "full"
    ).selectExpr(
        "dataset",
        "run_id",
        "record_count AS audited_rows",
        "coalesce(count, 0) AS bronze_rows",
    )
    verdict_sql = """
        CASE WHEN audited_rows IS NULL THEN 'NOT_AUDITED'
             WHEN audited_rows = bronze_rows THEN 'MATCH'
             WHEN bronze_rows = 0 THEN 'NOT_IN_BRONZE'
             ELSE 'COUNT_DIFFERS' END"""
    return comparison.withColumn("verdict", expr(verdict_sql))


def summarize_dataset_health(
    datasets: Sequence[str], files: DataFrame, registry: DataFrame, audit: DataFrame
) -> DataFrame:
    """Report each dataset's backlog, last success, longest gap between loads, and diagnosis."""
    file_counts = files.groupBy("dataset").agg(expr("count(1) AS data_files"))
    backlog = (
        get_pending_files(files, registry)
        .groupBy("dataset")
        .agg(
            expr("count(1) AS pending_files"),
            expr("sum(file_size) AS pending_bytes"),
            expr("min(modified_at) AS oldest_pending_at"),
        )
    )
    report = local_frame(
        files.sparkSession, [(name,) for name in datasets], "dataset string"
    )
    for metrics in (file_counts, backlog, _summarize_successes(audit)):
        report = report.join(metrics, "dataset", "left")
    diagnosis_sql = """
        CASE WHEN data_files = 0 THEN 'NO_FILES'
             WHEN pending_files = 0 THEN 'ALL_PROCESSED'
             ELSE 'BACKLOG' END"""
    filled_report = report.fillna(0, ["data_files", "pending_files", "pending_bytes"])
    return filled_report.withColumn("diagnosis", expr(diagnosis_sql))


def detect_error_rate_spikes(
    audit: DataFrame,
    baseline_days: int = 28,
    spike_factor: int = 3,
    min_invalid: int = 5,
) -> DataFrame:
    """Return loads that were fully quarantined or far above their dataset's trailing error rate."""
    loads = audit.where(f"{IS_SUCCESS} AND record_count > 0")
    loads = loads.withColumn("day", utc_epoch_day("ingested_at"))
    baseline_window = (
        Window.partitionBy("dataset").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    baselines = loads.groupBy("dataset", "day").agg(
        F.sum(F.sum("invalid_count")).over(baseline_window).alias("past_invalid"),
        F.sum(F.sum("record_count")).over(baseline_window).alias("past_records"),
    )
    # Compare rates by cross-multiplying decimals to avoid rounding and overflow.
    is_spike = f"""
        invalid_count >= {min_invalid}
        AND CAST(invalid_count AS decimal(19)) * past_records
            > CAST(past_invalid AS decimal(19)) * record_count * {spike_factor}"""
    return (
        lookup_join(loads, checkpoint_with_metrics(baselines), ["dataset", "day"])
        .selectExpr(
            "run_id",
            "dataset",
            "file_path",
            "invalid_count / record_count AS invalid_share",
            "past_invalid / past_records AS baseline_share",
            f"""CASE WHEN invalid_count = record_count THEN 'ALL_QUARANTINED'
                     WHEN {is_spike} THEN 'SPIKE' END AS alert""",
        )
        .where("alert IS NOT NULL")
    )


def _summarize_successes(audit: DataFrame) -> DataFrame:
    success_days = (
        audit.where(IS_SUCCESS)
        .groupBy("dataset", utc_epoch_day("ingested_at").alias("day"))
        .agg(F.max("ingested_at").alias("last_at"))
    )
    gap_days = col("day") - lag("day").over(
        Window.partitionBy("dataset").orderBy("day")
    )
    return (
        success_days.withColumn("gap", gap_days)
        .groupBy("dataset")
        .agg(
            F.max("last_at").alias("last_success_at"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
