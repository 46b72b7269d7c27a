"""Monitoring of ingestion failures: causes, recovery times, orphan rows and inconsistencies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from feedgate.columns import RUN_ID
from feedgate.functions.instants import MICROS_PER_SECOND
from feedgate.operators.frames import count_by, union_all
from feedgate.operators.joins import lookup_join
from feedgate.operators.registry import (
    FILE_KEY,
    IS_DISCOVERED,
    IS_FAILED,
    IS_PROCESSED,
    get_first_commits,
)
from feedgate.storage.ledger import SUCCESS
from feedgate.storage.scratch import checkpoint_with_metrics

# Inconsistencies between the system tables, as SQL conditions on per-attempt row counts.
_INCONSISTENCY_CONDITIONS = {
    "SUCCESS_NOT_REGISTERED": "succeeded > 0 AND processed = 0",
    "PROCESSED_NOT_AUDITED": "processed > 0 AND succeeded = 0",
    "FAILURE_HALF_LOGGED": "sign(failed_audit) + sign(failed_event) + sign(logged) IN (1, 2)",
    "FAILED_AFTER_PROCESSED": "processed > 0 AND failed_event > 0",
    "LOADED_AGAIN": "processed > 0 AND first_load = 0",
}


def summarize_failure_causes(error_log: DataFrame) -> DataFrame:
    """Group failures by their message's first line, with the file's path and numbers masked."""
    first_line = substring_index("error_message", "\n", 1)
    signature = regexp_replace(
        replace(first_line, "file_path", lit("<file>")), "[0-9]+", "#"
    )
    return error_log.groupBy("dataset", "error_type", signature.alias("signature")).agg(
        expr("count(1) AS failures"),
        expr("count(DISTINCT file_path) AS file_count"),
        expr("min(error_ts) AS first_at"),
        expr("max(error_ts) AS last_at"),
    )


def compute_recovery_times(registry: DataFrame) -> DataFrame:
    """Return the failure count and recovery time, if any, of files that failed before loading."""
    failed_files = (
        registry.where(f"{IS_FAILED} OR {IS_PROCESSED}")
        .groupBy(*FILE_KEY)
        .agg(
            expr(f"min(if({IS_FAILED}, discovered_at, NULL)) AS first_failed_at"),
            expr(f"min(if({IS_PROCESSED}, discovered_at, NULL)) AS recovered_at"),
        )
        .where("first_failed_at IS NOT NULL")
    )
    failures = lookup_join(
        registry.where(IS_FAILED), checkpoint_with_metrics(failed_files), FILE_KEY
    ).where("recovered_at IS NULL OR discovered_at < recovered_at")
    delay = f"(unix_micros(recovered_at) - unix_micros(first_failed_at)) DIV {MICROS_PER_SECOND}"
    time_cols = ["first_failed_at", "recovered_at"]
    return (
        failures.groupBy(*FILE_KEY, *time_cols)
        .count()
        .selectExpr(
            *FILE_KEY, "count AS failures", *time_cols, f"{delay} AS delay_seconds"
        )
    )


def find_unfinished_attempts(
    registry: DataFrame, bronze: Iterable[DataFrame]
) -> DataFrame:
    """Return attempts that started but never finished, with their orphan Bronze row counts."""
    finished = registry.where(f"{IS_PROCESSED} OR {IS_FAILED}")
    unfinished = registry.where(IS_DISCOVERED).join(finished, "run_id", "left_anti")
    run_ids = union_all(df.selectExpr(f"{RUN_ID} AS run_id") for df in bronze)
    orphan_counts = unfinished.join(run_ids.groupBy("run_id").count(), "run_id", "left")
    loaded_files = (
        registry.where(IS_PROCESSED).selectExpr(*FILE_KEY, "true AS loaded").distinct()
    )
    return lookup_join(
        orphan_counts, checkpoint_with_metrics(loaded_files), FILE_KEY, "left"
    ).selectExpr(
        "run_id",
        *FILE_KEY,
        "discovered_at AS started_at",
        "loaded IS TRUE AS is_recovered",
        "coalesce(count, 0) AS orphan_rows",
    )


def find_inconsistencies(
    registry: DataFrame,
    audit: DataFrame,
    error_log: DataFrame,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Return one row per attempt and inconsistency between the registry, audit and error log."""
    run_counts = count_by(
        "run_id",
        succeeded=audit.where(f"status = '{SUCCESS}'"),
        failed_audit=audit.where(IS_FAILED),
        processed=registry.where(IS_PROCESSED),
        failed_event=registry.where(IS_FAILED),
        first_load=get_first_commits(registry, deliveries),
        logged=error_log,
    )
    checks = [
        when(expr(condition), finding)
        for finding, condition in _INCONSISTENCY_CONDITIONS.items()
    ]
    findings = run_counts.select("run_id", explode(array(*checks)).alias("finding"))
    return findings.where("finding IS NOT NULL")
