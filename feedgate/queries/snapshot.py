"""A point-in-time snapshot of an ingestion system, stored as one Parquet table per component.

`feed_contracts` holds the metadata folder. `landing_files`, `landing_lines` and `landing_blobs`
hold the landing zone. The system tables and `<dataset>_bronze` hold the output of previous runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgate.contracts.loading import CONTRACT_FILE_COLUMNS, MetadataFolder
from feedgate.contracts.model import Contract
from feedgate.plans.ingest import ingest
from feedgate.plans.layers import Layers
from feedgate.sources.captured import CapturedLanding
from feedgate.sources.landing import BLOB_COLUMNS, ENTRY_COLUMNS, LINE_COLUMNS
from feedgate.storage.files import escape_glob
from feedgate.storage.folders import FolderStore
from feedgate.storage.ledger import REGISTRY_TABLE, SYSTEM_SCHEMAS
from feedgate.storage.scratch import new_scratch_path

METADATA_FOLDER = "/metadata/"

# Key column of each dataset whose Bronze table is included in a snapshot.
BRONZE_KEYS = {
    "customer": "customer_id",
    "account": "account_id",
    "events": "event_id",
    "transfer": "transfer_id",
}

_DECLARED_COLUMNS: dict[str, StructType | str] = {
    "feed_contracts": CONTRACT_FILE_COLUMNS,
    "landing_files": ENTRY_COLUMNS,
    "landing_lines": LINE_COLUMNS,
    "landing_blobs": BLOB_COLUMNS,
    **SYSTEM_SCHEMAS,
}


class Snapshot:
    """Reads a snapshot folder and creates new stores seeded from it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        """Return a table's Parquet path, ignoring the catalog and schema of a qualified name."""
        return f"{self._folder}/{table.rpartition('.')[2]}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in _DECLARED_COLUMNS:
            reader = reader.schema(_DECLARED_COLUMNS[name])
        return reader.parquet(escape_glob(self.path(name)))

    def bronze(self, dataset: str) -> DataFrame:
        return self.table(f"{dataset}_bronze")

    def bronze_tables(self) -> dict[str, DataFrame]:
        return {dataset: self.bronze(dataset) for dataset in BRONZE_KEYS}

    @cached_property
    def metadata(self) -> MetadataFolder:
        return MetadataFolder(self.table("feed_contracts"), METADATA_FOLDER)

    @cached_property
    def contracts(self) -> dict[str, Contract]:
        """The active contracts, keyed by dataset."""
        return {contract.dataset: contract for contract in self.metadata.contracts()}

    @cached_property
    def landing(self) -> CapturedLanding:
        table_names = ("landing_files", "landing_lines", "landing_blobs")
        return CapturedLanding(*map(self.table, table_names))

    def data_files(self) -> DataFrame:
        """List the data files of all active contracts."""
        return self.landing.data_files(list(self.contracts.values()))

    def new_store(self, seed_tables: Sequence[str] = ()) -> FolderStore:
        """Create a store containing only the snapshot's registry and `seed_tables`."""
        seed_paths = {name: self.path(name) for name in (REGISTRY_TABLE, *seed_tables)}
        return FolderStore(
            self.spark, new_scratch_path(self.spark, "store"), seed_paths
        )

    def ingest(self, contract: Contract, onto_bronze: bool = False) -> Layers:
        """Ingest a dataset's pending files into a new store, optionally seeded with its Bronze."""
        store = self.new_store([contract.bronze_table] if onto_bronze else [])
        ingest([contract], self.landing, store)
        return Layers(contract, store)
