"""Streaming ingestion of a feed from text lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, md5, substring_index
from pyspark.sql.streaming import StreamingQuery

from feedgate.columns import CORRUPT_RECORD, INGEST_TS, RUN_ID, SOURCE_FILE
from feedgate.contracts.model import Contract, ReadMode, WriteMode
from feedgate.errors import ContractError
from feedgate.functions.names import quoted
from feedgate.operators.frames import count_by
from feedgate.operators.joins import lookup_join
from feedgate.plans.layers import Layers
from feedgate.sources.landing import is_data_path
from feedgate.sources.parsing import TEXT, parse_records
from feedgate.storage.ledger import Ledger
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics
from feedgate.streaming.batches import StreamConfig, for_each_batch, get_query_id

# Line counts per file and micro-batch.
STREAMED_LINES_TABLE = "ingestion_streamed_lines"


def ingest_lines(
    lines_df: DataFrame,
    layers: Layers,
    config: StreamConfig,
    get_manifest: Callable[[], DataFrame],
) -> StreamingQuery:
    """Parse, validate and store a stream of `file_path` and `line_text` rows.

    `get_manifest` is called for every batch and lists the files to load as file_path, file_size and
    line_count; a file must be listed before its lines arrive. Each file has one run id. It is
    marked DISCOVERED on its first line, audited per batch, and marked PROCESSED on its last line.
    Until then `Layers.committed` excludes its rows and a batch job may take over the file. A
    contract's within-file deduplication only applies within each micro-batch.
    """
    contract = layers.contract
    ledger = Ledger(layers.store)
    _check_streamable(contract)

    def ingest_batch(batch_df: DataFrame, write_id: str) -> None:
        attempts = _attempts(batch_df, get_manifest(), layers, write_id)
        text_df = batch_df.selectExpr(
            f"file_path AS {SOURCE_FILE}", f"line_text AS {TEXT}"
        )
        lineage = attempts.select(**{SOURCE_FILE: "file_path", RUN_ID: "run_id"})
        records_df = _parse_stream_records(
            lookup_join(text_df, lineage, [SOURCE_FILE]), contract
        )
        ledger.record_start(
            attempts.frame.where("lines_so_far = lines"), f"{write_id}-start"
        )
        bronze_df = layers.bronze.append(records_df, write_id)
        invalid_df = layers.distribute(bronze_df, write_id)
        counts = count_by(RUN_ID, record_count=bronze_df, invalid_count=invalid_df)
        outcomes = attempts.frame.join(
            counts.withColumnRenamed(RUN_ID, "run_id"), "run_id", "left"
        )
        ledger.record_audit(
            outcomes.fillna(0, ["record_count", "invalid_count"]), write_id
        )
        is_last_batch = (
            "lines_so_far >= line_count AND lines_so_far - lines < line_count"
        )
        ledger.record_end(attempts.frame.where(is_last_batch), write_id)

    return for_each_batch(
        lines_df.where(is_data_path(contract.landing_folder)), config, ingest_batch
    )


def _attempts(
    batch_df: DataFrame, manifest_df: DataFrame, layers: Layers, write_id: str
) -> CheckpointedFrame:
    """Record `lines` per manifest file in the batch; return them with cumulative `lines_so_far`."""
    files_df = manifest_df.select("file_path", "file_size", "line_count")
    batch_counts_df = (
        batch_df.groupBy("file_path")
        .agg(count("*").alias("lines"))
        .join(files_df, "file_path")
    )
    # A file gets the same run id in every batch, including replays.
    run_id = md5(concat(lit(get_query_id(batch_df)), "file_path"))
    attempts = checkpoint_with_metrics(batch_counts_df.withColumn("run_id", run_id))
    counts_table = layers.store.table(STREAMED_LINES_TABLE)
    counts_table.append(attempts.frame.select("run_id", "lines"), write_id)
    history_df = lookup_join(
        counts_table.read(), attempts.select("run_id"), ["run_id"], "left_semi"
    )
    totals_df = history_df.groupBy("run_id").agg(F.sum("lines").alias("lines_so_far"))
    metadata_cols = {
        "dataset": lit(layers.contract.dataset),
        "file_name": substring_index("file_path", "/", -1),
        "failure": lit(None).cast("string"),
    }
    return checkpoint_with_metrics(
        attempts.frame.join(totals_df, "run_id").withColumns(metadata_cols)
    )


def _parse_stream_records(text_df: DataFrame, contract: Contract) -> DataFrame:
    records_df = parse_records(text_df, contract)
    if contract.read_mode == ReadMode.DROPMALFORMED:
        records_df = records_df.where(f"{CORRUPT_RECORD} IS NULL")
    fields = map(quoted, contract.record_schema.names)
    return records_df.selectExpr(*fields, SOURCE_FILE, f"now() AS {INGEST_TS}", RUN_ID)


def _check_streamable(contract: Contract) -> None:
    if (
        contract.has_header
        or contract.needs_whole_files
        or contract.read_mode == ReadMode.FAILFAST
    ):
        reason = (
            "headers, multi-line records, other encodings and FAILFAST need whole files"
        )
        raise ContractError(f"{contract.dataset}: {reason}")
    if contract.write_mode != WriteMode.APPEND:
        raise ContractError(f"{contract.dataset}: a stream can only append to Bronze")
