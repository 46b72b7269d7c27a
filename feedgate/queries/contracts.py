"""Inspect a snapshot's contracts and set up a deployment from the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.contracts import inventory
from feedgate.operators.frames import union_with_label
from feedgate.plans.setup import set_up
from feedgate.queries.snapshot import METADATA_FOLDER, Snapshot
from feedgate.storage.ledger import AUDIT_TABLE, SYSTEM_SCHEMAS


def load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective settings of each active contract, including defaults."""
    return inventory.describe_contracts(Snapshot(spark, data_dir).metadata)


def contract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionary: each declared field with its type and layout position."""
    return inventory.describe_fields(Snapshot(spark, data_dir).metadata)


def check_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every contract file, including drafts, and report problems without writing data."""
    return inventory.find_problems(Snapshot(spark, data_dir).metadata)


def setup_system_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete a deployment that has only the audit table, registry and customer contract.

    Setup runs twice to simulate a redeployment. Returns one row per column of the three
    resulting system tables, with the table's row count.
    """
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store([AUDIT_TABLE])
    metadata_dir = f"{store.root}{METADATA_FOLDER}"
    store.files.create_text(
        f"{metadata_dir}customer.json", snapshot.metadata.text("customer.json")
    )
    set_up(store, metadata_dir)
    set_up(store, metadata_dir)
    table_descriptions = {
        name: _describe_table(store.table(name).read()) for name in SYSTEM_SCHEMAS
    }
    return union_with_label("table_name", table_descriptions)


def _describe_table(df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{ordinal}, '{name}', '{type_name}'"
        for ordinal, (name, type_name) in enumerate(df.dtypes, start=1)
    )
    stack_expr = (
        f"stack({len(df.columns)}, {stack_args}) AS (ordinal, column_name, column_type)"
    )
    return df.groupBy().count().selectExpr(stack_expr, "count AS row_count")
