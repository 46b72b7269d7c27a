"""Contract discovery and loading.

Contract files are represented as a DataFrame of `file_path` and `body_text`, whether they come from
a metadata folder or a table. A contract is active if it is at the top level of the metadata folder
and has a .json extension (case-insensitive); subfolders are for drafts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get_json_object, lower

from feedgate.contracts.model import Contract
from feedgate.contracts.rules import RuleKind
from feedgate.errors import ContractError
from feedgate.functions.text import escape_regex
from feedgate.operators.frames import local_frame
from feedgate.storage.files import FileSystemClient

CONTRACT_FILE_COLUMNS = "file_path string, body_text string"

# Contracts are collected to the driver to build query plans. Folders over this limit are rejected.
MAX_CONTRACTS = 10_000


def is_json_file() -> Column:
    return lower("file_path").endswith(".json")


@dataclass(frozen=True)
class InvalidContract:
    """An active contract that failed validation, with any feed details that could be parsed."""

    path: str
    problem: str
    dataset: str | None = None
    landing_folder: str | None = None

    @property
    def message(self) -> str:
        return f"{self.path}: {self.problem}"


@dataclass(frozen=True)
class MetadataFolder:
    """The contract files in a metadata folder."""

    files: DataFrame
    path: str

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> MetadataFolder:
        """Recursively read the JSON files in a folder."""
        fs = FileSystemClient(spark)
        folder = fs.qualified(path)
        json_paths = (
            name for name in fs.files_below(folder) if name.lower().endswith(".json")
        )
        rows = [(file_path, fs.read_text(file_path)) for file_path in json_paths]
        return cls(local_frame(spark, rows, CONTRACT_FILE_COLUMNS), folder)

    def active_files(self) -> DataFrame:
        top_level_pattern = rf"\A{escape_regex(self.path.rstrip('/'))}/[^/]+\z"
        return self.files.where(
            col("file_path").rlike(top_level_pattern) & is_json_file()
        )

    def contracts(
        self,
        dataset: str | None = None,
        extra_kinds: Mapping[str, RuleKind] | None = None,
    ) -> list[Contract]:
        """Return the active contracts in path order, optionally filtered to one dataset.

        Raises `ContractError` if there are none, if any is invalid or if two share a dataset.
        """
        valid, invalid = self.sorted_out(dataset, extra_kinds)
        if invalid:
            raise ContractError(invalid[0].message)
        return valid

    def sorted_out(
        self,
        dataset: str | None = None,
        extra_kinds: Mapping[str, RuleKind] | None = None,
        check: Callable[[Contract], None] = lambda contract: None,
    ) -> tuple[list[Contract], list[InvalidContract]]:
        """Like `contracts`, but return invalid contracts separately instead of raising.

        `check` can add validation by raising `ContractError`. If a dataset has several contracts,
        the first valid one is used.
        """
        rows = self._active_texts
        if dataset is not None:
            rows = [row for row in rows if row.dataset == dataset]
        if not rows:
            dataset_suffix = "" if dataset is None else f" for dataset {dataset!r}"
            raise ContractError(f"{self.path} holds no contract{dataset_suffix}")
        valid_by_dataset: dict[str, Contract] = {}
        problems = []
        for row in rows:
            try:
                contract = Contract.from_json(row.body_text, extra_kinds)
                if contract.dataset in valid_by_dataset:
                    raise ContractError(f"{contract.dataset!r} already has a contract")
                check(contract)
                valid_by_dataset[contract.dataset] = contract
            except ContractError as error:
                problems.append((row, str(error)))

        def get_orphaned_landing_folder(row: Row) -> str | None:
            is_orphaned = row.landing_path and row.dataset not in valid_by_dataset
            return row.landing_path.rstrip("/") + "/" if is_orphaned else None

        return list(valid_by_dataset.values()), [
            InvalidContract(
                row.file_path, problem, row.dataset, get_orphaned_landing_folder(row)
            )
            for row, problem in problems
        ]

    def draft(
        self, name: str, extra_kinds: Mapping[str, RuleKind] | None = None
    ) -> Contract:
        """Load a single contract file, active or not, such as `drafts/orders.json`."""
        return _parse(name, self.text(name), extra_kinds)

    def text(self, name: str) -> str:
        """Return a file's contents, given its path relative to the folder."""
        row = self.files.where(
            col("file_path") == f"{self.path.rstrip('/')}/{name}"
        ).first()
        if row is None:
            raise ContractError(f"{self.path} holds no file {name}")
        return row.body_text

    @cached_property
    def _active_texts(self) -> list[Row]:
        keys = ("dataset", "landing_path")
        extracted_cols = [
            get_json_object("body_text", f"$.{key}").alias(key) for key in keys
        ]
        files_df = self.active_files().select("file_path", "body_text", *extracted_cols)
        rows = files_df.take(MAX_CONTRACTS + 1)
        if len(rows) > MAX_CONTRACTS:
            raise ContractError(
                f"{self.path} holds more than {MAX_CONTRACTS} contracts"
            )
        return sorted(rows)


def _parse(
    name: str, text: str, extra_kinds: Mapping[str, RuleKind] | None
) -> Contract:
    try:
        return Contract.from_json(text, extra_kinds)
    except ContractError as error:
        raise ContractError(f"{name}: {error}") from error
