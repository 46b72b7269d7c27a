"""Batches of files, from any number of datasets, that are registered and committed together.

Finding pending files takes one registry scan, and logging a batch takes one write per entry type,
regardless of the number of datasets and files. Datasets within a batch load concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, lit

from feedgate.columns import RUN_ID
from feedgate.contracts.model import Contract, RedeliveryMode
from feedgate.operators.frames import count_by, union_all
from feedgate.operators.registry import (
    FILE_KEY,
    get_pending_files,
    filter_modified_files,
    with_next_delivery,
)
from feedgate.plans.layers import Layers
from feedgate.plans.load import DatasetLoad, LoadResult
from feedgate.session import run_concurrently
from feedgate.sources.batching import iter_batches
from feedgate.sources.landing import LandingZone
from feedgate.storage.ledger import ATTEMPT_COLUMNS, REGISTRY_TABLE, Ledger
from feedgate.storage.scratch import (
    CheckpointedFrame,
    Stage,
    checkpoint_with_metrics,
    staging,
)


class Batch:
    """One load attempt per file in a set. Call `store` to write the rows, then `commit`.

    Until the commit, the rows are hidden from `Layers.committed` and the files stay pending, so
    a run can safely be interrupted at any point.
    """

    def __init__(
        self,
        datasets: Sequence[Layers],
        landing: LandingZone,
        attempts: CheckpointedFrame,
        stop_on_failure: bool,
    ):
        self._datasets = {layers.contract.dataset: layers for layers in datasets}
        self._landing = landing
        self._attempts = attempts
        self._stop_on_failure = stop_on_failure
        self._ledger = Ledger(datasets[0].store)
        self._loads: list[DatasetLoad] = []

    def store(self) -> CheckpointedFrame:
        """Register the attempts, write Bronze, Silver and Quarantine, and return the outcomes."""
        spark = self._landing.spark
        dataset_sizes, _ = run_concurrently(
            spark, [self._bytes_per_dataset, self._register_all]
        )
        with staging(spark) as stage:
            load_tasks = [
                partial(self._load, dataset, size, stage)
                for dataset, size in dataset_sizes
            ]
            return _count_stored_rows(run_concurrently(spark, load_tasks))

    def commit(self, outcomes: CheckpointedFrame) -> None:
        """Log the outcomes, making rows from successful attempts visible to readers."""
        self._ledger.record_outcomes(outcomes.frame, outcomes.metrics["failures"] > 0)
        for load in self._loads:
            load.finish()

    def raise_outage(self) -> None:
        """Raise `Outage` if a dataset failed to load for a reason unrelated to its files."""
        for load in self._loads:
            if load.outage:
                raise load.outage

    def _bytes_per_dataset(self) -> list[tuple[str, int]]:
        """Return (dataset, input bytes) for each dataset in this batch, largest first."""
        if len(self._datasets) == 1:
            return [
                (dataset, self._attempts.metrics["listed_bytes"])
                for dataset in self._datasets
            ]
        sizes = self._attempts.frame.groupBy("dataset").sum("file_size").collect()
        return sorted(sizes, key=itemgetter(1), reverse=True)

    def _register_all(self) -> None:
        if not self._stop_on_failure:
            self._ledger.record_start(self._attempts.frame)

    def _load(self, dataset: str, listed_bytes: int, stage: Stage) -> LoadResult:
        layers = self._datasets[dataset]
        dataset_attempts = self._attempts.where(col("dataset") == dataset)
        load = DatasetLoad(
            layers,
            self._landing,
            dataset_attempts,
            listed_bytes,
            stage,
            self._stop_on_failure,
        )
        self._loads.append(load)
        load.screen()
        if self._stop_on_failure:
            # Register after screening, which determines the files to skip following a failure.
            self._ledger.record_start(load.attempts.frame)
        return load.write()


def iter_pending_batches(
    datasets: Sequence[Layers], landing: LandingZone, stop_on_failure: bool = False
) -> Iterator[Batch]:
    """Yield batches of pending files with a new run id per file. Datasets must share a store."""
    if not datasets:
        return
    contracts = [layers.contract for layers in datasets]
    dataset_filter = col("dataset").isin([contract.dataset for contract in contracts])
    ledger = Ledger(datasets[0].store)
    registry = ledger.read(REGISTRY_TABLE).where(dataset_filter)
    tracked_by_path = [c for c in contracts if c.redeliveries == RedeliveryMode.IGNORE]
    tracked_by_content = [
        c for c in contracts if c.redeliveries != RedeliveryMode.IGNORE
    ]
    attempt_dfs = [
        _plan_new_and_changed_loads(c, landing, ledger, registry)
        for c in tracked_by_content
    ]
    if tracked_by_path:
        attempt_dfs.append(
            _with_run_ids(
                get_pending_files(landing.data_files(tracked_by_path), registry)
            )
        )
    attempts = union_all(attempt_dfs)
    pending = attempts.selectExpr(*ATTEMPT_COLUMNS, "string(NULL) AS failure")
    for files in iter_batches(
        pending, landing.batch_limits, concat_ws("\0", *FILE_KEY)
    ):
        if files.rows:
            yield Batch(datasets, landing, files, stop_on_failure)


def _with_run_ids(files: DataFrame) -> DataFrame:
    return files.withColumn("run_id", expr("uuid()"))


def _plan_new_and_changed_loads(
    contract: Contract, landing: LandingZone, ledger: Ledger, registry: DataFrame
) -> DataFrame:
    """Record deliveries and return attempts for pending files and files whose content changed."""
    files = checkpoint_with_metrics(landing.data_files([contract])).frame
    candidates = checkpoint_with_metrics(
        _with_run_ids(
            get_pending_files(files, registry).unionByName(
                filter_modified_files(files, registry)
            )
        )
    )
    inspected = candidates.frame.join(landing.inspect(contract, candidates), "run_id")
    changed = checkpoint_with_metrics(
        with_next_delivery(inspected, registry, ledger.deliveries())
        .where("(fingerprint = last_fingerprint) IS NOT TRUE")
        .withColumn("replaces", lit(contract.redeliveries == RedeliveryMode.REPLACE))
    )
    if changed.rows:
        ledger.record_deliveries(changed.frame)
    return changed.frame


def _count_stored_rows(loads: Sequence[LoadResult]) -> CheckpointedFrame:
    """Count the total and invalid rows written by each attempt, reading only the run id column."""
    counts = count_by(
        RUN_ID,
        record_count=union_all(load.records.select(RUN_ID) for load in loads),
        invalid_count=union_all(load.rejected.select(RUN_ID) for load in loads),
    ).withColumnRenamed(RUN_ID, "run_id")
    outcomes = union_all(load.attempts for load in loads).join(counts, "run_id", "left")
    return checkpoint_with_metrics(
        outcomes.fillna(0, ["record_count", "invalid_count"]), failures=count("failure")
    )
