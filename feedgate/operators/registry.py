"""Queries on the append-only file registry for file status and row visibility."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedgate.columns import RUN_ID, SOURCE_FILE
from feedgate.contracts.model import Contract
from feedgate.functions.names import lookup_value
from feedgate.operators.joins import lookup_join
from feedgate.storage.ledger import DISCOVERED, FAILED, PROCESSED
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics

FILE_KEY = ["dataset", "file_path"]

IS_DISCOVERED = f"status = '{DISCOVERED}'"
IS_PROCESSED = f"status = '{PROCESSED}'"
IS_FAILED = f"status = '{FAILED}'"


def get_pending_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return files with no PROCESSED event. Failed or interrupted attempts leave a file pending."""
    processed = registry.where(IS_PROCESSED).select(*FILE_KEY).distinct()
    return files.join(processed, FILE_KEY, "left_anti")


def get_backlog(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the pending files with the number of previous attempts for each."""
    file_states = get_file_states(registry).select(
        *FILE_KEY, "is_processed", "attempts"
    )
    return (
        files.join(file_states, FILE_KEY, "left")
        .where("is_processed IS NOT TRUE")
        .selectExpr(*FILE_KEY, "file_size", "coalesce(attempts, 0) AS earlier_attempts")
    )


def get_file_states(registry: DataFrame) -> DataFrame:
    """Aggregate events to one row per file. On timestamp ties, PROCESSED > FAILED > DISCOVERED."""
    status_rank = (
        f"array_position(array('{DISCOVERED}', '{FAILED}', '{PROCESSED}'), status)"
    )
    return registry.groupBy(*FILE_KEY).agg(
        expr(f"bool_or({IS_PROCESSED}) AS is_processed"),
        expr(f"max_by(status, struct(discovered_at, {status_rank})) AS last_status"),
        expr("count(DISTINCT run_id) AS attempts"),
        expr(f"count_if({IS_PROCESSED}) AS processed_events"),
        expr(f"count_if({IS_FAILED}) AS failed_events"),
        expr("min(discovered_at) AS first_seen_at"),
        expr(f"min(if({IS_PROCESSED}, processed_at, NULL)) AS first_processed_at"),
    )


def find_redelivered_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Find processed files that changed since their last load. By default they are not reloaded."""
    return (
        _compare_with_last_load(files, registry)
        .where("size_changed OR modified_later")
        .withColumnRenamed("file_size", "listed_size")
        .select(
            *FILE_KEY, "listed_size", "processed_size", "size_changed", "modified_later"
        )
    )


def filter_modified_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep the processed files whose size or modification time changed since their last load."""
    changed = _compare_with_last_load(files, registry).where(
        "size_changed OR modified_later"
    )
    return changed.select(files.columns)


def get_first_commits(
    registry: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Return the first committed attempt per file and `delivery` (see `Ledger.deliveries`)."""
    commits = registry.where(IS_PROCESSED)
    if deliveries is None:
        commits = commits.selectExpr(
            "*", "0L AS delivery", "'' AS fingerprint", "false AS replaces"
        )
    else:
        commits = commits.join(deliveries.drop(*FILE_KEY), "run_id", "left").fillna(
            0, "delivery"
        )
    return (
        commits.groupBy(*FILE_KEY, "delivery")
        .agg(expr("min(struct(discovered_at, run_id, fingerprint, replaces)) AS first"))
        .select(
            *FILE_KEY, "delivery", "first.run_id", "first.fingerprint", "first.replaces"
        )
    )


def get_active_commits(
    registry: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Return the commits from `get_first_commits` that no later delivery has superseded."""
    commits = get_first_commits(registry, deliveries)
    if deliveries is None:
        return commits
    replacements = deliveries.where("replaces")
    committed = replacements.join(registry.where(IS_PROCESSED), "run_id", "left_semi")
    cutoffs = committed.groupBy(*FILE_KEY).agg(F.max("delivery").alias("visible_from"))
    return commits.join(cutoffs, FILE_KEY, "left").where(
        "delivery >= coalesce(visible_from, 0)"
    )


def with_next_delivery(
    files: DataFrame, registry: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add each file's next `delivery` number and its `last_fingerprint`.

    Concurrent runs compute the same number for a file, so only one run's rows become visible.
    """
    delivery_state = (
        get_first_commits(registry, deliveries)
        .groupBy(*FILE_KEY)
        .agg(
            expr("max(delivery) + 1 AS delivery"),
            expr("max_by(fingerprint, delivery) AS last_fingerprint"),
        )
    )
    return files.join(delivery_state, FILE_KEY, "left").fillna(0, "delivery")


def committed_attempts(
    registry: DataFrame, dataset: str, deliveries: DataFrame | None = None
) -> CheckpointedFrame:
    """Return the dataset's attempts whose rows should be visible to readers."""
    commits = get_active_commits(registry.where(col("dataset") == dataset), deliveries)
    return checkpoint_with_metrics(
        commits.selectExpr(f"file_path AS {SOURCE_FILE}", f"run_id AS {RUN_ID}")
    )


def get_last_committed_run_id(registry: DataFrame, dataset: str) -> str | None:
    """Return the run id of the dataset's last committed file, ordering by path within a batch."""
    commits = registry.where(col("dataset") == dataset).where(IS_PROCESSED)
    return commits.selectExpr(
        "max_by(run_id, struct(discovered_at, file_path))"
    ).first()[0]


def get_abandoned_attempts(
    registry: DataFrame, dataset: str, deliveries: DataFrame
) -> CheckpointedFrame:
    """Return the `_run_id`s of a dataset's failed, interrupted, duplicate or replaced attempts."""
    events = registry.where(col("dataset") == dataset)
    abandoned = events.join(
        get_active_commits(events, deliveries), "run_id", "left_anti"
    )
    return checkpoint_with_metrics(
        abandoned.selectExpr(f"run_id AS {RUN_ID}").distinct()
    )


def filter_committed_rows(df: DataFrame, attempts: CheckpointedFrame) -> DataFrame:
    """Filter out rows written by failed, interrupted or duplicate concurrent attempts."""
    return lookup_join(df, attempts, [RUN_ID, SOURCE_FILE], "left_semi")


def plan_archive_moves(
    registry: DataFrame, entries: DataFrame, contracts: Sequence[Contract]
) -> DataFrame:
    """Return each processed file's archive path and whether it still needs to be moved.

    A newer delivery at the same path is not the file that was loaded, so it is never marked due.
    """
    archive_folder = lookup_value(
        "dataset", {c.dataset: c.archive_folder for c in contracts}
    )
    commits = (
        registry.where(IS_PROCESSED)
        .withColumn("archive", archive_folder)
        .where("archive IS NOT NULL")
    )
    landing_files = entries.where("NOT is_dir").selectExpr(
        "file_path", "file_size AS listed_size", "modified_at"
    )
    return lookup_join(
        commits, checkpoint_with_metrics(landing_files), ["file_path"], "left"
    ).selectExpr(
        "run_id",
        *FILE_KEY,
        "concat(archive, file_name, '.', run_id) AS archive_target",
        "(listed_size = file_size AND modified_at <= discovered_at) IS TRUE AS move_due",
    )


def _compare_with_last_load(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each processed file's size and modification time with its last load."""
    last_loads = (
        registry.where(IS_PROCESSED)
        .groupBy(*FILE_KEY)
        .agg(expr("max(struct(discovered_at, file_size)) AS load"))
    )
    return files.join(last_loads, FILE_KEY).selectExpr(
        *files.columns,
        "load.file_size AS processed_size",
        "file_size <> load.file_size AS size_changed",
        "modified_at > load.discovered_at AS modified_later",
    )
