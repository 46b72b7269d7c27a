"""Starter contracts for a new deployment, one per file format."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from feedgate.contracts.model import TABLE_KEYS, Contract

# A non-empty local part, a single @, and a domain containing a dot.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"

# Formats, fields and rules for the three starter feeds. Omitted settings use their defaults.
_STARTER_FEEDS: dict[str, dict[str, Any]] = {
    "customer": {
        "file_format": "delimited",
        "schema": [
            {"name": "customer_id", "type": "string", "nullable": False},
            {"name": "name", "type": "string", "nullable": False},
            {"name": "email", "type": "string"},
            {"name": "age", "type": "int"},
            {"name": "created_ts", "type": "timestamp"},
        ],
        "validations": [
            {"col": "email", "rule": "regex", "pattern": EMAIL_PATTERN},
            {"col": "age", "rule": "range", "min": 0, "max": 120},
        ],
        "ingestion": {"dedup_keys": ["customer_id"], "dedup_order_col": "created_ts"},
    },
    "account": {
        "file_format": "fixed",
        "fixed_layout": [
            dict(
                name="account_id",
                start=1,
                length=10,
                type="string",
                nullable=False,
                trim=True,
            ),
            dict(
                name="status",
                start=11,
                length=1,
                type="string",
                nullable=False,
                trim=True,
            ),
            dict(name="balance", start=12, length=12, type="decimal(18,2)", trim=True),
            dict(
                name="as_of_date",
                start=24,
                length=8,
                type="date",
                format="yyyyMMdd",
                trim=True,
            ),
        ],
        "validations": [{"col": "status", "rule": "in", "values": ["A", "I"]}],
    },
    "events": {
        "file_format": "json",
        "schema": [
            {"name": "event_id", "type": "string", "nullable": False},
            {"name": "event_type", "type": "string", "nullable": False},
            {"name": "event_ts", "type": "timestamp"},
            {"name": "payload", "type": "string"},
        ],
        "validations": [
            {"col": "event_id", "rule": "not_null"},
            {"col": "event_type", "rule": "not_null"},
        ],
    },
}


@dataclass(frozen=True)
class Deployment:
    """The root paths, catalog and schema used when generating a deployment's contracts."""

    landing_root: str = "/landing"
    archive_root: str = "/archive"
    catalog: str = "lake"
    schema: str = "intake"

    def place(self, dataset: str) -> dict[str, Any]:
        """Return the contract settings for a dataset's file paths and target tables."""
        tables = {key: f"{dataset}_{key.removesuffix('_table')}" for key in TABLE_KEYS}
        return {
            "dataset": dataset,
            "landing_path": f"{self.landing_root.rstrip('/')}/{dataset}/",
            "archive_path": f"{self.archive_root.rstrip('/')}/{dataset}/",
            "target": {"catalog": self.catalog, "schema": self.schema, **tables},
        }


def build_starter_documents(deployment: Deployment) -> dict[str, dict[str, Any]]:
    """Return the starter contracts as JSON documents, keyed by dataset."""
    return {
        name: {**deployment.place(name), **feed}
        for name, feed in _STARTER_FEEDS.items()
    }


def get_starter_contract(dataset: str) -> Contract:
    """Return the customer, account or events starter contract for the default deployment."""
    return Contract.from_dict(build_starter_documents(Deployment())[dataset])
