"""Data profiling, schema inference and rule suggestions for writing or reviewing a contract."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from feedgate.columns import INGEST_TS, LINEAGE_COLUMNS
from feedgate.operators.frames import local_frame
from feedgate.profiling import allowed_values, columns, types
from feedgate.profiling.drafting import draft_contract, list_feed_names
from feedgate.queries.snapshot import BRONZE_KEYS, Snapshot
from feedgate.session import run_concurrently

TRAIN_UNTIL = datetime(2026, 5, 1, tzinfo=UTC)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, lengths and padding of every transfer field."""
    return columns.profile_columns(
        Snapshot(spark, data_dir).bronze("transfer").drop(*LINEAGE_COLUMNS)
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall key cardinality per dataset, to size deduplication and merges."""
    return columns.estimate_key_cardinality(
        Snapshot(spark, data_dir).bronze_tables(), BRONZE_KEYS
    )


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, middle and high quantiles of numeric transfer columns as range rule bounds."""
    transfers_df = Snapshot(spark, data_dir).bronze("transfer")
    return columns.estimate_quantile_bounds(
        transfers_df.select("amount", "fx_rate", "risk_score", "attempts")
    )


def infer_column_types(
    spark: SparkSession,
    data_dir: str,
    folder: str = "/landing/transfer/",
    delimiter: str = "|",
) -> DataFrame:
    """Infer a type for each column of a folder's headerless files, ignoring any contract."""
    lines_df = Snapshot(spark, data_dir).landing.data_lines(folder)
    return types.infer_types(types.explode_cells(lines_df, delimiter), by="ordinal")


def learn_allowed_values(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Learn allowed values from earlier transfers, store them as rules and evaluate on later ones."""
    snapshot = Snapshot(spark, data_dir)
    counts_df = allowed_values.value_counts(
        snapshot.bronze("transfer"),
        ["from_account", "to_account", "currency", "channel", "pay_ref"],
        is_training=col(INGEST_TS) < train_until,
    )
    rules_df = allowed_values.learn_value_sets(counts_df)
    rules_df = rules_df.withColumn("validation", allowed_values.build_validation_json())
    stored_df = (
        snapshot.new_store()
        .table("learned_validations")
        .replace(rules_df)
        .drop("validation")
    )
    return stored_df.withColumn("allowed_values", concat_ws(",", "allowed_values"))


def draft_contract_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a contract for each landing folder from its raw files, ignoring existing contracts.

    Returns one row per feed with the draft as JSON, a summary, and total and valid record counts.
    """
    landing = Snapshot(spark, data_dir).landing.with_blobs_as_lines()
    jobs = [
        partial(draft_contract, landing, dataset)
        for dataset in list_feed_names(landing.listing)
    ]
    draft_rows = [
        (
            draft.contract.dataset,
            draft.contract.file_format.value,
            len(draft.contract.fields),
            len(draft.contract.validations),
            ",".join(draft.contract.dedup_keys) or None,
            draft.record_count,
            draft.valid_count,
            json.dumps(draft.document, ensure_ascii=False),
        )
        for draft in run_concurrently(spark, jobs)
        if draft
    ]
    return local_frame(
        spark,
        draft_rows,
        "dataset string, file_format string, field_count int, rule_count int, dedup_keys string, "
        "record_count bigint, valid_count bigint, contract_json string",
    )
