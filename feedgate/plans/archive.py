"""Archiving of processed files from the landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedgate.contracts.model import Contract
from feedgate.operators.dedup import latest_per_key
from feedgate.operators.registry import IS_PROCESSED, plan_archive_moves
from feedgate.plans.results import DatasetResult, summarise
from feedgate.sources.folders import FolderLanding
from feedgate.storage.ledger import ATTEMPT_COLUMNS, REGISTRY_TABLE, Ledger
from feedgate.storage.tables import Store


def archive_files(
    committed: DataFrame,
    contracts: Sequence[Contract],
    landing: FolderLanding,
    store: Store,
) -> list[DatasetResult]:
    """Archive the files of committed attempts and return results for datasets with failed moves.

    A failed move is logged, but the file remains processed and is not reloaded.
    """
    failed_moves = landing.archive(contracts, committed.select(*ATTEMPT_COLUMNS))
    if not failed_moves.rows:
        return []
    outcomes = failed_moves.frame.selectExpr(
        "*", "0L AS record_count", "0L AS invalid_count"
    )
    Ledger(store).record_outcomes(outcomes, any_failed=True)
    return summarise(outcomes)


def archive_leftovers(
    contracts: Sequence[Contract], landing: FolderLanding, store: Store
) -> list[DatasetResult]:
    """Archive processed files left in the landing zone by a failed move or an interrupted run."""
    registry = Ledger(store).read(REGISTRY_TABLE)
    entries = landing.entries(
        sorted({contract.landing_folder for contract in contracts})
    )
    pending_moves = plan_archive_moves(registry, entries, contracts).where("move_due")
    commits = registry.where(IS_PROCESSED).join(pending_moves, "run_id", "left_semi")
    latest_commits = latest_per_key(commits, ["file_path"], ["discovered_at"])
    return archive_files(latest_commits, contracts, landing, store)
