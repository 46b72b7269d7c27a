"""Logging of invalid contracts to the system tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql.functions import expr, lit

from feedgate.contracts.loading import InvalidContract
from feedgate.functions.names import lookup_value
from feedgate.operators.frames import local_frame
from feedgate.operators.registry import get_pending_files
from feedgate.plans.results import DatasetResult, summarise
from feedgate.sources.landing import LandingZone, is_hidden
from feedgate.storage.ledger import REGISTRY_TABLE, Ledger
from feedgate.storage.scratch import checkpoint_with_metrics
from feedgate.storage.tables import Store


def log_invalid_contracts(
    invalid_contracts: Sequence[InvalidContract], landing: LandingZone, store: Store
) -> list[DatasetResult]:
    """Log failed attempts for invalid contracts' pending files and return one result per contract.

    The files remain pending. A contract with no pending files, or whose files cannot be located,
    gets a single row in the error log under the contract's own path.
    """
    if not invalid_contracts:
        return []
    by_dataset = {
        c.dataset: c for c in invalid_contracts if c.dataset and c.landing_folder
    }
    failed_results = _fail_pending_files(
        list(by_dataset.values()), landing, Ledger(store)
    )
    results = {by_dataset[result.dataset]: result for result in failed_results}
    if error_rows := [
        (c.dataset, c.path, c.message) for c in invalid_contracts if c not in results
    ]:
        errors = local_frame(
            store.spark, error_rows, "dataset string, file_path string, failure string"
        )
        Ledger(store).record_errors(
            errors.fillna("").withColumn("run_id", expr("uuid()"))
        )
    return [
        replace(results.get(c, DatasetResult(c.dataset or "")), first_failure=c.message)
        for c in invalid_contracts
    ]


def _fail_pending_files(
    invalid_contracts: Sequence[InvalidContract], landing: LandingZone, ledger: Ledger
) -> list[DatasetResult]:
    if not invalid_contracts:
        return []
    files = get_pending_files(
        landing.landed_files(invalid_contracts).where(~is_hidden()),
        ledger.read(REGISTRY_TABLE),
    )
    outcomes = checkpoint_with_metrics(
        files.withColumns(
            {
                "run_id": expr("uuid()"),
                "record_count": lit(0),
                "invalid_count": lit(0),
                "failure": lookup_value(
                    "dataset", {c.dataset: c.message for c in invalid_contracts}
                ),
            }
        )
    )
    if not outcomes.rows:
        return []
    ledger.record_start(outcomes.frame)
    ledger.record_outcomes(outcomes.frame, any_failed=True)
    return summarise(outcomes.frame)
