"""Jobs on existing Bronze tables: write modes, schema evolution and backfill."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from feedgate.columns import INGEST_TS, RUN_ID, SOURCE_FILE
from feedgate.contracts.model import Contract, Field, WriteMode
from feedgate.operators.frames import count_by, union_with_label
from feedgate.operators.registry import (
    IS_PROCESSED,
    committed_attempts,
    filter_committed_rows,
)
from feedgate.plans.ingest import ingest
from feedgate.plans.layers import Layer, Layers
from feedgate.plans.reprocess import purge_abandoned, rebuild
from feedgate.queries.snapshot import BRONZE_KEYS, Snapshot
from feedgate.queries.views import plain, records_view, count_rows_per_file
from feedgate.session import run_concurrently
from feedgate.storage.ledger import AUDIT_TABLE, REGISTRY_TABLE, Ledger


def bronze_append_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending transfer files to Bronze and return lineage counts and totals per file."""
    snapshot = Snapshot(spark, data_dir)
    bronze_df = snapshot.ingest(
        snapshot.contracts["transfer"], onto_bronze=True
    ).stored(Layer.BRONZE)
    loads_df = bronze_df.groupBy(plain(SOURCE_FILE), RUN_ID, INGEST_TS).agg(
        expr("count(1) AS rows"), expr("sum(amount) AS amount")
    )
    return loads_df.groupBy("source_file").agg(
        expr("sum(rows) AS row_count"),
        expr(f"count(DISTINCT {RUN_ID}) AS run_ids"),
        expr(f"count(DISTINCT {INGEST_TS}) AS ingest_times"),
        expr("CAST(sum(amount) AS decimal(22, 2)) AS amount_total"),
    )


def bronze_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a sixth customer field and evolve the Bronze schema without rewriting existing rows."""
    snapshot = Snapshot(spark, data_dir)
    contract = snapshot.contracts["customer"]
    evolved_contract = replace(
        contract, fields=(*contract.fields, Field("loyalty_tier"))
    )
    layers = snapshot.ingest(evolved_contract, onto_bronze=True)
    return records_view(layers.stored(Layer.BRONZE, all_columns=True), evolved_contract)


def ingest_snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest accounts in overwrite mode: Bronze keeps only the last file, other layers keep all."""
    snapshot = Snapshot(spark, data_dir)
    contract = replace(snapshot.contracts["account"], write_mode=WriteMode.OVERWRITE)
    layers = snapshot.ingest(contract, onto_bronze=True)
    counts_df = count_rows_per_file({layer: layers.stored(layer) for layer in Layer})
    return counts_df.withColumnRenamed("file_path", "source_file")


def bronze_write_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events in the `ignore` and `error` write modes when the Bronze table already exists."""
    snapshot = Snapshot(spark, data_dir)
    contract = snapshot.contracts["events"]
    write_modes = (WriteMode.IGNORE, WriteMode.ERROR)
    jobs = [
        partial(_run_with_guards, snapshot, replace(contract, write_mode=mode))
        for mode in write_modes
    ]
    result_dfs = run_concurrently(spark, jobs)
    return union_with_label(
        "write_mode", dict(zip(map(str, write_modes), result_dfs, strict=True))
    )


def bronze_committed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event rows from each file's committed attempt: the exactly-once view of Bronze."""
    snapshot = Snapshot(spark, data_dir)
    attempts_df = committed_attempts(snapshot.table(REGISTRY_TABLE), "events")
    return filter_committed_rows(snapshot.bronze("events"), attempts_df).select(
        plain(SOURCE_FILE),
        plain(RUN_ID),
        "event_id",
        "event_type",
        "event_ts",
        "payload",
    )


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver and Quarantine from Bronze for four datasets using the current contracts."""
    return _for_each_bronze_table(Snapshot(spark, data_dir), _rebuild_and_count)


def bronze_purge_abandoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite four Bronze tables to remove rows from attempts that never committed.

    Returns each file's row count before and after the purge.
    """
    return _for_each_bronze_table(Snapshot(spark, data_dir), _purge_and_count)


def _for_each_bronze_table(
    snapshot: Snapshot, job: Callable[[Layers], DataFrame]
) -> DataFrame:
    """Run `job` on each dataset with existing Bronze rows and union the per-file counts."""
    contracts = [snapshot.contracts[dataset] for dataset in BRONZE_KEYS]
    store = snapshot.new_store([contract.bronze_table for contract in contracts])
    jobs = [partial(job, Layers(contract, store)) for contract in contracts]
    counts_by_dataset = dict(
        zip(BRONZE_KEYS, run_concurrently(snapshot.spark, jobs), strict=True)
    )
    return union_with_label("dataset", counts_by_dataset).withColumnRenamed(
        SOURCE_FILE, "source_file"
    )


def _purge_and_count(layers: Layers) -> DataFrame:
    before_df = layers.stored(Layer.BRONZE)
    purge_abandoned(layers)
    return count_by(
        SOURCE_FILE, rows_before=before_df, rows_after=layers.stored(Layer.BRONZE)
    )


def _rebuild_and_count(layers: Layers) -> DataFrame:
    bronze_df = rebuild(layers)
    silver_df = layers.stored(Layer.SILVER)
    quarantine_df = layers.stored(Layer.QUARANTINE)
    return count_by(
        SOURCE_FILE,
        bronze_rows=bronze_df,
        silver_rows=silver_df,
        quarantine_rows=quarantine_df,
    )


def _run_with_guards(snapshot: Snapshot, contract: Contract) -> DataFrame:
    layers = Layers(contract, snapshot.new_store([contract.bronze_table]))
    (result,) = ingest([contract], snapshot.landing, layers.store)
    ledger = Ledger(layers.store)
    new_events_df = ledger.read(REGISTRY_TABLE).join(
        ledger.read(AUDIT_TABLE), "run_id", "left_semi"
    )
    dfs_by_metric = {f"{layer}_rows": layers.stored(layer) for layer in Layer}
    dfs_by_metric["processed_files"] = new_events_df.where(IS_PROCESSED)
    labeled_df = union_with_label(
        "counted", {name: df.select() for name, df in dfs_by_metric.items()}
    )
    return labeled_df.agg(
        *[count_if(col("counted") == name).alias(name) for name in dfs_by_metric],
        lit(result.failed_files > 0).alias("run_failed"),
    )
