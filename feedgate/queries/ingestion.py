"""Ingestion jobs that resume from a snapshot's registry and report on the data they write."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feedgate.columns import RUN_ID, SOURCE_FILE
from feedgate.contracts.model import TABLE_KEYS, Contract, RedeliveryMode
from feedgate.errors import WriteRefused
from feedgate.functions.names import to_sql_literal
from feedgate.operators.frames import union_all
from feedgate.plans.ingest import ingest, run
from feedgate.plans.layers import Layer, Layers
from feedgate.queries.snapshot import Snapshot
from feedgate.queries.views import outcome_view
from feedgate.storage.catalog import CatalogStore
from feedgate.storage.ledger import AUDIT_TABLE, REGISTRY_TABLE, SYSTEM_SCHEMAS, Ledger
from feedgate.storage.scratch import new_scratch_path
from feedgate.storage.tables import Store

logger = logging.getLogger(__name__)

FIRST_RUN_AT = datetime(2026, 6, 23, tzinfo=UTC)


def ingest_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending files of all datasets and return each file's status and row counts."""
    return _run_ingestion(Snapshot(spark, data_dir), mode="ALL")


def ingest_one_dataset(
    spark: SparkSession, data_dir: str, dataset: str = " transfer "
) -> DataFrame:
    """Ingest one dataset and leave the others untouched. Spaces around its name are ignored."""
    return _run_ingestion(Snapshot(spark, data_dir), mode="ONE", dataset=dataset)


def ingest_customer_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customers and return each file's latest valid row per customer and all rejected rows."""
    snapshot = Snapshot(spark, data_dir)
    return outcome_view(snapshot.ingest(snapshot.contracts["customer"]))


def ingest_account_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fixed-width account feed, routing every line to Silver or Quarantine."""
    snapshot = Snapshot(spark, data_dir)
    return outcome_view(snapshot.ingest(snapshot.contracts["account"]))


def ingest_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON event feed, routing every non-blank line to Silver or Quarantine."""
    snapshot = Snapshot(spark, data_dir)
    return outcome_view(snapshot.ingest(snapshot.contracts["events"]))


def ingest_strict_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the account feed, also quarantining rows with blank keys or unparseable cells."""
    snapshot = Snapshot(spark, data_dir)
    strict_contract = replace(
        snapshot.contracts["account"], blank_as_null=True, strict_cells=True
    )
    return outcome_view(snapshot.ingest(strict_contract)).drop("corrupt_record")


def ingest_by_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer feed, mapping columns by header name to handle reordered columns.

    A file whose header matches none of the fields fails and stays pending.
    """
    snapshot = Snapshot(spark, data_dir)
    return outcome_view(
        snapshot.ingest(replace(snapshot.contracts["customer"], bind_by_name=True))
    )


def ingest_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending customer files and the new deliveries that reuse a processed path."""
    snapshot = Snapshot(spark, data_dir)
    contract = replace(
        snapshot.contracts["customer"], redeliveries=RedeliveryMode.REPLACE
    )
    return build_run_report([contract], snapshot.ingest(contract).store)


def ingest_catalog_tables(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Deploy three feeds to a new schema in the session's catalog and load them in two runs.

    A preceding run targets a nonexistent catalog and is rejected. Returns each table's row and
    file counts, queried directly with Spark SQL.
    """
    snapshot = Snapshot(spark, data_dir)
    contracts = [
        snapshot.contracts[dataset] for dataset in ("customer", "account", "events")
    ]
    target_tables = [
        getattr(contract, key) for contract in contracts for key in TABLE_KEYS
    ]
    schema = f"{spark.catalog.currentCatalog()}.intake_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {schema} LOCATION {to_sql_literal(new_scratch_path(spark, 'schema'))}"
    )

    def create_store(target_schema: str) -> CatalogStore:
        schema_mapping = {
            name.rpartition(".")[0]: target_schema for name in target_tables
        }
        return CatalogStore(spark, schema, targets=schema_mapping)

    store = create_store(schema)
    store.table(REGISTRY_TABLE).append(snapshot.table(REGISTRY_TABLE))
    Ledger(store).create_missing()
    try:
        ingest(contracts, snapshot.landing, create_store("no_such_catalog.intake"))
    except WriteRefused as exc:
        logger.warning("The run was refused: %s", exc)
    for landing in (snapshot.landing.as_of(first_run_at), snapshot.landing):
        ingest(contracts, landing, store)

    def count_rows_and_files(name: str, file_column: str) -> DataFrame:
        table = store.table(name)
        source = (
            table.name if table.exists() else f"(SELECT '' AS {file_column} LIMIT 0)"
        )
        return spark.sql(
            f"SELECT {to_sql_literal(name.rpartition('.')[2])} AS table_name, count(*) AS row_count, "
            f"count(DISTINCT {file_column}) AS file_count FROM {source}"
        )

    file_column_by_table = dict.fromkeys(target_tables, SOURCE_FILE) | dict.fromkeys(
        SYSTEM_SCHEMAS, "file_path"
    )
    return union_all(
        count_rows_and_files(name, file_column)
        for name, file_column in file_column_by_table.items()
    )


def _run_ingestion(snapshot: Snapshot, mode: str, dataset: str = "") -> DataFrame:
    store = snapshot.new_store()
    results = run(
        snapshot.metadata, snapshot.landing, store, mode=mode, dataset=dataset
    )
    return build_run_report(
        [snapshot.contracts[result.dataset] for result in results], store
    )


def build_run_report(contracts: Iterable[Contract], store: Store) -> DataFrame:
    """Return each audited attempt's record counts and its Silver row count after deduplication."""
    silver_df = union_all(
        Layers(contract, store).stored(Layer.SILVER).selectExpr(f"{RUN_ID} AS run_id")
        for contract in contracts
    )
    return (
        Ledger(store)
        .read(AUDIT_TABLE)
        .join(silver_df.groupBy("run_id").count(), "run_id", "left")
        .selectExpr(
            "dataset",
            "file_path",
            "status",
            "record_count",
            "valid_count",
            "invalid_count",
            "coalesce(count, 0) AS silver_count",
        )
    )
