"""Silver layer queries: deduplication, merges, SCD Type 2 history and Quarantine replay."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from feedgate.columns import ERRORS, INGEST_TS, RUN_ID, SOURCE_FILE
from feedgate.contracts.model import Contract, SilverMode
from feedgate.contracts.starters import get_starter_contract
from feedgate.operators.dedup import latest_per_key
from feedgate.operators.history import HistorySpec, build_history
from feedgate.operators.joins import lookup_join
from feedgate.operators.merge import MERGE_ACTION
from feedgate.operators.validation import Validator
from feedgate.plans.history import HistoryTable
from feedgate.plans.ingest import ingest
from feedgate.plans.layers import Layer, Layers
from feedgate.plans.reprocess import replay_quarantine
from feedgate.queries.snapshot import Snapshot
from feedgate.queries.views import joined_errors, union_outcome_rows, plain
from feedgate.storage.ledger import AUDIT_TABLE, Ledger
from feedgate.storage.scratch import checkpoint_with_metrics

CUSTOMER_FIELDS = ("customer_id", "name", "email", "age", "created_ts")
EVENT_FIELDS = ("event_id", "event_type", "event_ts", "payload")

ACCOUNT_HISTORY = HistorySpec(
    ["account_id"], "as_of_date", tracked=["balance", "status"]
)
CUSTOMER_HISTORY = HistorySpec(
    ["customer_id"], "created_ts", tracked=["name", "email", "age"]
)

SECOND_BATCH_FROM = datetime(2026, 4, 1, tzinfo=UTC)


def dedup_latest_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record and the version count for each customer in each load."""
    valid_df = _get_valid_rows(Snapshot(spark, data_dir), "customer")
    projected_df = valid_df.select(plain(RUN_ID), *CUSTOMER_FIELDS)
    return latest_per_key(
        projected_df, ["customer_id", "run_id"], ["created_ts"], versions=count("*")
    )


def dedup_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transfer per load, payer and reference, treating null keys as equal."""
    keys = ["from_account", "pay_ref"]
    transfers_df = Snapshot(spark, data_dir).bronze("transfer")
    projected_df = transfers_df.select(
        plain(RUN_ID), *keys, "booked_ts", "transfer_id", "amount"
    )
    return latest_per_key(
        projected_df, [*keys, "run_id"], ["booked_ts"], versions=count("*")
    )


def dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record per event across all files, with its row and file counts."""
    valid_df = _get_valid_rows(Snapshot(spark, data_dir), "events")
    return latest_per_key(
        valid_df.select(*EVENT_FIELDS, SOURCE_FILE),
        ["event_id"],
        ["event_ts"],
        copies=count("*"),
        file_count=count_distinct(SOURCE_FILE),
    ).drop(SOURCE_FILE)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers into an existing Silver table; late rows never overwrite newer ones."""
    snapshot = Snapshot(spark, data_dir)
    contract = replace(get_starter_contract("customer"), silver_mode=SilverMode.UPSERT)
    layers = Layers(contract, snapshot.new_store())
    layers.replace_silver(snapshot.table("customer_silver"))
    layers.distribute(snapshot.bronze("customer"))
    return layers.silver.read().select(*CUSTOMER_FIELDS, plain(MERGE_ACTION))


def silver_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending event files with an insert-only Silver merge and return the new events."""
    snapshot = Snapshot(spark, data_dir)
    contract = replace(
        snapshot.contracts["events"],
        silver_mode=SilverMode.INSERT_NEW,
        dedup_keys=("event_id",),
        dedup_order_col="event_ts",
    )
    layers = Layers(contract, snapshot.new_store())
    layers.silver.append(layers.validator.valid(snapshot.bronze("events")))
    ingest([contract], snapshot.landing, layers.store)
    current_run_ids = checkpoint_with_metrics(
        Ledger(layers.store).read(AUDIT_TABLE).selectExpr(f"run_id AS {RUN_ID}")
    )
    inserted_df = lookup_join(
        layers.stored(Layer.SILVER), current_run_ids, [RUN_ID], "left_semi"
    )
    return inserted_df.select(*EVENT_FIELDS)


def silver_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the SCD Type 2 history of each account's status and balance."""
    snapshot = Snapshot(spark, data_dir)
    accounts_df = _get_valid_rows(snapshot, "account").where("account_id <> ''")
    history_df = build_history(accounts_df, ACCOUNT_HISTORY)
    stored_df = snapshot.new_store().table("account_history_silver").replace(history_df)
    validity_cols = ("effective_from", "effective_to", "is_current")
    return stored_df.select(
        "account_id", "version_no", "status", "balance", *validity_cols
    )


def silver_scd2_merge(
    spark: SparkSession, data_dir: str, second_batch_from: datetime = SECOND_BATCH_FROM
) -> DataFrame:
    """Seed the customer SCD Type 2 table, then merge two batches, including late-arriving rows."""
    snapshot = Snapshot(spark, data_dir)
    history = HistoryTable(
        snapshot.new_store(), "customer_history_silver", CUSTOMER_HISTORY
    )
    history.merge(snapshot.table("customer_silver"))
    valid_df = _get_valid_rows(snapshot, "customer")
    is_first_batch = col(INGEST_TS) < second_batch_from
    history.merge(valid_df.where(is_first_batch))
    history.merge(valid_df.where(~is_first_batch))
    return history.read().select(
        "customer_id",
        "effective_from",
        "effective_to",
        *CUSTOMER_HISTORY.tracked,
        "is_current",
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined customers under a contract that allows null names and ages up to 130.

    Returns each previously quarantined row with its old errors, new errors and current layer.
    """
    snapshot = Snapshot(spark, data_dir)
    original_layers = Layers(get_starter_contract("customer"), snapshot.new_store())
    original_layers.quarantine.append(
        original_layers.validator.invalid(snapshot.bronze("customer"))
    )
    relaxed_layers = Layers(
        _relax_contract(original_layers.contract), original_layers.store
    )
    replay_quarantine(relaxed_layers)
    outcomes_df = union_outcome_rows(relaxed_layers).withColumnRenamed(
        ERRORS, "new_errors"
    )
    error_cols = map(joined_errors, ("old_errors", "new_errors"))
    comparison_df = original_layers.validator.with_errors(outcomes_df, "old_errors")
    return comparison_df.select(plain(RUN_ID), *CUSTOMER_FIELDS, *error_cols, "layer")


def _relax_contract(contract: Contract) -> Contract:
    fields = [
        replace(f, nullable=True) if f.name == "name" else f for f in contract.fields
    ]
    rules = [
        (
            replace(rule, settings={**rule.settings, "max": 130})
            if rule.column_name == "age"
            else rule
        )
        for rule in contract.validations
    ]
    return replace(contract, fields=tuple(fields), validations=tuple(rules))


def _get_valid_rows(snapshot: Snapshot, dataset: str) -> DataFrame:
    return Validator(get_starter_contract(dataset).rules).valid(
        snapshot.bronze(dataset)
    )
