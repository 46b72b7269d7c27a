"""Reload archived files after their contract has been corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from feedgate.contracts.model import RedeliveryMode, SilverMode, WriteMode
from feedgate.errors import WriteRefused
from feedgate.operators.dedup import latest_per_key
from feedgate.operators.registry import FILE_KEY, IS_PROCESSED, with_next_delivery
from feedgate.plans.batch import Batch
from feedgate.plans.layers import Layers
from feedgate.plans.results import DatasetResult, summarise
from feedgate.sources.batching import iter_batches
from feedgate.sources.folders import FolderLanding
from feedgate.storage.files import FileSystemClient
from feedgate.storage.ledger import ATTEMPT_COLUMNS, REGISTRY_TABLE, Ledger
from feedgate.storage.scratch import get_scratch_dir


def reload_from_archive(layers: Layers, landing: FolderLanding) -> DatasetResult:
    """Reload each path's latest archived file as a new attempt, using the current contract.

    Unlike `rebuild`, this recovers records that never reached Bronze. Rows keep their original
    `_source_file`. Once an attempt is PROCESSED, readers see its rows instead of the file's
    previous rows; if it fails, the previous rows stay visible. The archive is never modified:
    each batch is copied to the shared scratch directory under the original file names, which are
    used to detect compression.
    """
    contract = layers.contract
    ledger = Ledger(layers.store)
    modes = (contract.write_mode, contract.silver_mode)
    is_append_only = modes == (WriteMode.APPEND, SilverMode.APPEND)
    if (
        not (contract.archive_folder and is_append_only)
        or contract.redeliveries == RedeliveryMode.ADD
    ):
        raise WriteRefused(
            f"{contract.dataset}: a reload needs an archive, tables that are only appended to, "
            "and deliveries that replace one another"
        )
    layers.check_rules()
    result = DatasetResult(contract.dataset)
    spark = landing.spark
    for batch_files in iter_batches(
        _plan_archive_reloads(layers, landing), landing.batch_limits, col("file_path")
    ):
        if not batch_files.rows:
            continue
        with FileSystemClient(spark).temporary_folder(
            get_scratch_dir(spark)
        ) as temp_dir:
            restored_landing = landing.restore(contract, batch_files.frame, temp_dir)
            ledger.record_deliveries(batch_files.frame)
            batch = Batch(
                [layers],
                restored_landing,
                batch_files.select(*ATTEMPT_COLUMNS, "failure"),
                False,
            )
            outcomes = batch.store()
        batch.commit(outcomes)
        batch.raise_outage()
        result = sum(summarise(outcomes.frame), result)
    return result


def _plan_archive_reloads(layers: Layers, landing: FolderLanding) -> DataFrame:
    """Build a new attempt per archived path, matching files to the registry by run id suffix."""
    contract = layers.contract
    ledger = Ledger(layers.store)
    registry_df = ledger.read(REGISTRY_TABLE).where(col("dataset") == contract.dataset)
    archived_df = landing.entries([contract.archive_folder]).selectExpr(
        "file_name AS archived_name", "file_size"
    )
    processed_df = registry_df.where(IS_PROCESSED).selectExpr(
        *FILE_KEY,
        "file_name",
        "discovered_at",
        "concat(file_name, '.', run_id) AS archived_name",
    )
    latest_df = latest_per_key(
        archived_df.join(processed_df, "archived_name"), FILE_KEY, ["discovered_at"]
    )
    return with_next_delivery(latest_df, registry_df, ledger.deliveries()).withColumns(
        {
            "run_id": expr("uuid()"),
            "failure": lit(None).cast("string"),
            "fingerprint": col("last_fingerprint"),
            "replaces": lit(True),
        }
    )
