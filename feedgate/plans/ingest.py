"""Contract-driven ingestion of all pending files across datasets."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from feedgate.contracts.loading import MetadataFolder
from feedgate.contracts.model import TABLE_KEYS, Contract
from feedgate.contracts.rules import RuleKind
from feedgate.errors import ContractError
from feedgate.plans.archive import archive_files
from feedgate.plans.batch import iter_pending_batches
from feedgate.plans.broken import log_invalid_contracts
from feedgate.plans.layers import Layers
from feedgate.plans.results import DatasetResult, IngestionError, summarise
from feedgate.session import run_concurrently
from feedgate.sources.folders import FolderLanding
from feedgate.sources.landing import LandingZone
from feedgate.storage.ledger import REGISTRY_TABLE
from feedgate.storage.tables import Store

logger = logging.getLogger(__name__)

RUN_MODES = ("ALL", "ONE")


def run(
    metadata: MetadataFolder,
    landing: LandingZone,
    store: Store,
    *,
    mode: str = "ALL",
    dataset: str = "",
    archive: bool = False,
    stop_on_failure: bool = False,
    extra_kinds: Mapping[str, RuleKind] | None = None,
) -> list[DatasetResult]:
    """Load the active contracts and `ingest` their datasets.

    Mode ONE processes only the named dataset; with an empty name it behaves like mode ALL.
    An invalid contract writes no data and does not block other datasets. Its pending files are
    logged as failed, and its result, listed after the others, reports the error.
    """
    if mode not in RUN_MODES:
        raise ValueError(f"mode must be one of {', '.join(RUN_MODES)}, not {mode!r}")
    selected_dataset = dataset.strip() if mode == "ONE" else ""
    datasets: list[Layers] = []

    def validate_and_add(contract: Contract) -> None:
        layers = Layers(contract, store)
        layers.check_rules()
        datasets.append(layers)

    _, invalid_contracts = metadata.sorted_out(
        selected_dataset or None, extra_kinds, validate_and_add
    )
    _validate_run(datasets, landing, store, archive)
    contract_failures = log_invalid_contracts(invalid_contracts, landing, store)
    for failure in contract_failures:
        logger.warning("%s", failure)
    results = (
        _ingest(datasets, landing, store, archive, stop_on_failure) + contract_failures
    )
    if contract_failures and stop_on_failure:
        raise IngestionError(results)
    return results


def ingest(
    contracts: Sequence[Contract],
    landing: LandingZone,
    store: Store,
    *,
    archive: bool = False,
    stop_on_failure: bool = False,
) -> list[DatasetResult]:
    """Load the pending files of these datasets into their tables, and log every attempt.

    By default, datasets load concurrently and failures are isolated per file and reported in the
    results. With `stop_on_failure`, datasets and files are processed in order, the first failure
    raises `IngestionError`, and the remaining files stay pending. With `archive`, committed files
    are moved to their contract's archive folder.

    If a dataset's jobs fail although its files are readable, no file is marked as failed: the
    batch's other datasets are committed, and then `Outage` is raised.
    """
    if len({contract.dataset for contract in contracts}) < len(contracts):
        raise ContractError("Two contracts name the same dataset")
    datasets = [Layers(contract, store) for contract in contracts]
    _validate_run(datasets, landing, store, archive)
    run_concurrently(store.spark, [layers.check_rules for layers in datasets])
    return _ingest(datasets, landing, store, archive, stop_on_failure)


def _validate_run(
    datasets: Sequence[Layers], landing: LandingZone, store: Store, archive: bool
) -> None:
    if archive and not isinstance(landing, FolderLanding):
        raise ValueError("Only the files of a FolderLanding can be archived")
    tables = [
        getattr(layers.contract, key) for layers in datasets for key in TABLE_KEYS
    ]
    store.check_names([REGISTRY_TABLE, *tables])


def _ingest(
    datasets: Sequence[Layers],
    landing: LandingZone,
    store: Store,
    archive: bool,
    stop_on_failure: bool,
) -> list[DatasetResult]:
    contracts = [layers.contract for layers in datasets]
    results = {
        contract.dataset: DatasetResult(contract.dataset) for contract in contracts
    }
    groups = [[layers] for layers in datasets] if stop_on_failure else [datasets]
    for group in groups:
        for batch in iter_pending_batches(group, landing, stop_on_failure):
            outcomes = batch.store()
            _, batch_results = run_concurrently(
                store.spark,
                [partial(batch.commit, outcomes), partial(summarise, outcomes.frame)],
            )
            if archive:
                committed = outcomes.frame.where("failure IS NULL")
                batch_results += archive_files(committed, contracts, landing, store)
            for result in batch_results:
                logger.log(
                    logging.WARNING if result.failed_files else logging.INFO,
                    "%s",
                    result,
                )
                results[result.dataset] += result
            batch.raise_outage()
            if stop_on_failure and any(result.failed_files for result in batch_results):
                raise IngestionError(list(results.values()))
    return list(results.values())
