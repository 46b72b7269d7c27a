"""Queries on landing files and their status in the file registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.operators import registry
from feedgate.operators.lines import find_duplicate_files
from feedgate.queries.snapshot import Snapshot
from feedgate.sources.landing import is_data_file, is_hidden
from feedgate.storage.ledger import REGISTRY_TABLE


def discover_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in each active contract's landing folder, including empty and hidden files."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.landing.landed_files(list(snapshot.contracts.values())).select(
        "dataset", "file_path", "file_name", "file_size", is_hidden().alias("is_hidden")
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files pending for the next run, with the number of previous attempts for each."""
    snapshot = Snapshot(spark, data_dir)
    return registry.get_backlog(snapshot.data_files(), snapshot.table(REGISTRY_TABLE))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new deliveries that reuse a processed path and would be skipped indefinitely."""
    snapshot = Snapshot(spark, data_dir)
    return registry.find_redelivered_files(
        snapshot.data_files(), snapshot.table(REGISTRY_TABLE)
    )


def duplicate_file_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files sent under another name, which the path-based registry cannot detect."""
    landing = Snapshot(spark, data_dir).landing
    return find_duplicate_files(
        landing.listing.where(is_data_file()), landing.line_table
    )


def registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every file in the registry."""
    return registry.get_file_states(Snapshot(spark, data_dir).table(REGISTRY_TABLE))


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of each processed file's archive path and whether its move is pending."""
    snapshot = Snapshot(spark, data_dir)
    moves_df = registry.plan_archive_moves(
        snapshot.table(REGISTRY_TABLE),
        snapshot.table("landing_files"),
        list(snapshot.contracts.values()),
    )
    return snapshot.new_store().table("archive_manifest").replace(moves_df)
