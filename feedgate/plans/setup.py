"""Initialize a deployment."""

from __future__ import annotations

import json
from dataclasses import dataclass

from feedgate.contracts.starters import Deployment, build_starter_documents
from feedgate.storage.files import FileSystemClient
from feedgate.storage.ledger import Ledger
from feedgate.storage.tables import Store


@dataclass(frozen=True)
class SetupResult:
    """The contract files and tables created during setup."""

    contracts: list[str]
    tables: list[str]


def set_up(
    store: Store, metadata_folder: str, deployment: Deployment | None = None
) -> SetupResult:
    """Create the metadata folder, starter contracts and system tables if they do not exist.

    Existing files and tables are left unchanged, so this is safe to run on every deployment.
    """
    fs = FileSystemClient(store.spark)
    fs.make_folder(metadata_folder)
    created_paths = []
    for dataset, document in build_starter_documents(
        deployment or Deployment()
    ).items():
        path = f"{metadata_folder.rstrip('/')}/{dataset}.json"
        if fs.create_text(path, json.dumps(document, indent=2) + "\n"):
            created_paths.append(path)
    return SetupResult(created_paths, Ledger(store).create_missing())
