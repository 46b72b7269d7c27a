"""Queries that read each feed format with its declared schema, without writing anything.

Every scan covers all of a dataset's data files, processed or not, and does not deduplicate.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedgate.columns import CORRUPT_RECORD, SOURCE_FILE
from feedgate.operators.validation import Validator
from feedgate.queries.snapshot import Snapshot
from feedgate.queries.views import joined_errors, plain, records_view


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer CSV files, keeping malformed records with nulls for unparseable fields."""
    return _scan(Snapshot(spark, data_dir), "customer")


def scan_pipe_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read headerless, pipe-delimited transfer files covering every supported column type."""
    return _scan(Snapshot(spark, data_dir), "transfer")


def scan_tsv_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read agency TSV files in DROPMALFORMED mode, keeping only records that match the schema."""
    return _scan(Snapshot(spark, data_dir), "customer_agency")


def scan_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read legacy customer files as ISO-8859-1 to preserve accented characters."""
    return _scan(Snapshot(spark, data_dir), "customer_legacy").drop("corrupt_record")


def scan_multiline_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read case note files whose quoted fields contain line breaks."""
    return _scan(Snapshot(spark, data_dir), "case_notes")


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON Lines event files. A malformed line produces a row of nulls."""
    return _scan(Snapshot(spark, data_dir), "events")


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read event batch files, each containing one JSON object or an array of objects."""
    return _scan(Snapshot(spark, data_dir), "events_batch")


def scan_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fixed-width account files using their layout, keeping each raw line."""
    return _scan(Snapshot(spark, data_dir), "account")


def scan_fixed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fixed-width card authorization files.

    The layout covers every column type, an untrimmed field and a custom timestamp format.
    """
    return _scan(Snapshot(spark, data_dir), "card_auth").drop("raw_line")


def scan_delimited_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with schema validation errors and the raw text of corrupt records."""
    snapshot = Snapshot(spark, data_dir)
    contract = replace(
        snapshot.contracts["customer"], strict_cells=True, validations=()
    )
    validated_df = Validator(contract.rules).with_errors(
        snapshot.landing.scan(contract)
    )
    return records_view(validated_df, contract, joined_errors())


def scan_json_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event lines that did not fully parse, with their raw text for the sender to fix."""
    snapshot = Snapshot(spark, data_dir)
    events_df = snapshot.landing.scan(
        replace(snapshot.contracts["events"], strict_cells=True)
    )
    output_columns = (SOURCE_FILE, "event_id", "event_type", CORRUPT_RECORD)
    return events_df.where(f"{CORRUPT_RECORD} IS NOT NULL").select(
        *map(plain, output_columns)
    )


def _scan(snapshot: Snapshot, dataset: str) -> DataFrame:
    contract = snapshot.contracts[dataset]
    return records_view(snapshot.landing.scan(contract), contract)
