"""Contract-driven ingestion and validation of file feeds on Apache Spark."""

from feedgate.contracts.loading import MetadataFolder
from feedgate.contracts.model import Contract
from feedgate.contracts.rules import Rule, RuleKind, parse_rules
from feedgate.errors import ContractError, Outage, WriteRefused
from feedgate.operators.validation import Validator
from feedgate.plans.archive import archive_leftovers
from feedgate.plans.ingest import ingest, run
from feedgate.plans.layers import Layer, Layers
from feedgate.plans.reload import reload_from_archive
from feedgate.plans.reprocess import purge_abandoned, rebuild, replay_quarantine
from feedgate.plans.results import DatasetResult, IngestionError
from feedgate.plans.setup import set_up
from feedgate.session import build_session
from feedgate.sources.captured import CapturedLanding
from feedgate.sources.folders import FolderLanding
from feedgate.storage.catalog import CatalogStore
from feedgate.storage.folders import FolderStore
from feedgate.storage.ledger import Ledger
from feedgate.storage.tables import Store

__all__ = [
    "CapturedLanding",
    "CatalogStore",
    "Contract",
    "ContractError",
    "DatasetResult",
    "FolderLanding",
    "FolderStore",
    "IngestionError",
    "Layer",
    "Layers",
    "Ledger",
    "MetadataFolder",
    "Outage",
    "Rule",
    "RuleKind",
    "Store",
    "Validator",
    "WriteRefused",
    "archive_leftovers",
    "build_session",
    "ingest",
    "parse_rules",
    "purge_abandoned",
    "rebuild",
    "reload_from_archive",
    "replay_quarantine",
    "run",
    "set_up",
]
