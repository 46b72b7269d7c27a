"""Landing zone interface used by the ingestion engine."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from feedgate.columns import CORRUPT_RECORD, RUN_ID, SOURCE_FILE
from feedgate.contracts.loading import InvalidContract
from feedgate.contracts.model import Contract, FileFormat, ReadMode
from feedgate.functions.names import quoted, lookup_value
from feedgate.functions.text import escape_regex
from feedgate.operators.frames import union_all
from feedgate.operators.joins import lookup_join
from feedgate.sources.batching import BatchLimits, iter_batches
from feedgate.sources.parsing import parse_json_documents, parse_records
from feedgate.sources.records import (
    decode_files,
    foreign_headers,
    extract_line_texts,
    split_files_into_lines,
    reorder_fields_by_header,
    extract_record_texts,
)
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics

ENTRY_COLUMNS = (
    "file_path string, folder string, file_name string, file_size bigint, "
    "modified_at timestamp, is_dir boolean"
)
LINE_COLUMNS = "file_path string, line_no bigint, line_text string"
BLOB_COLUMNS = "file_path string, file_bytes binary"


def is_hidden() -> Column:
    """Match file names starting with `_` or `.`: control files and incomplete uploads."""
    return expr("left(file_name, 1) IN ('_', '.')")


def is_data_file() -> Column:
    return ~col("is_dir") & ~is_hidden()


def is_data_path(folder: str) -> Column:
    """Return whether `file_path` is a direct child of `folder` and is not hidden."""
    path = col("file_path")
    return path.startswith(folder) & path.rlike(
        rf"\A{escape_regex(folder)}[^_./][^/]*\z"
    )


class LandingZone(ABC):
    """Source of incoming files. Folder paths match those in contracts, with a trailing slash."""

    spark: SparkSession
    # Optional limits on how much a single job may read.
    batch_limits: BatchLimits | None = None

    @abstractmethod
    def entries(self, folders: Sequence[str]) -> DataFrame:
        """List the folders non-recursively as `ENTRY_COLUMNS`, treating missing ones as empty."""

    @abstractmethod
    def lines(self, folders: Sequence[str]) -> DataFrame:
        """Read the lines of all data files in the folders as `LINE_COLUMNS`.

        Other files may be included. `line_no` orders the lines within a file and may have gaps.
        """

    @abstractmethod
    def inspect(self, contract: Contract, attempts: CheckpointedFrame) -> DataFrame:
        """Inspect the attempts' files in a single pass and return one row per `run_id`.

        Files with identical content have the same `fingerprint`. `damage` gives the reason a file
        is unreadable, such as a truncated archive, and is null for readable files.
        """

    @abstractmethod
    def _lines_of(self, folder: str, files: CheckpointedFrame) -> DataFrame:
        """Read the files in `_source_file` as `LINE_COLUMNS`; others may be included."""

    @abstractmethod
    def _contents_of(self, folder: str, files: CheckpointedFrame) -> DataFrame:
        """Read the files in `_source_file` in full as `BLOB_COLUMNS`; others may be included."""

    def landed_files(
        self, contracts: Sequence[Contract | InvalidContract]
    ) -> DataFrame:
        """List the contracts' landed files, including hidden ones, each with its `dataset`."""
        datasets_by_folder: dict[str, list[str]] = {}
        for contract in contracts:
            datasets_by_folder.setdefault(contract.landing_folder, []).append(
                contract.dataset
            )
        dataset = explode(
            lookup_value("folder", datasets_by_folder, "array<string>")
        ).alias("dataset")
        return (
            self.entries(list(datasets_by_folder))
            .where("NOT is_dir")
            .select(dataset, "*")
        )

    def data_files(self, contracts: Sequence[Contract]) -> DataFrame:
        """List the landed files to ingest, excluding hidden files."""
        return self.landed_files(contracts).where(~is_hidden())

    def data_lines(self, folder: str) -> DataFrame:
        """Read the lines of a folder's data files, excluding all other files."""
        paths = checkpoint_with_metrics(self._data_entries(folder)).select("file_path")
        return lookup_join(self.lines([folder]), paths, ["file_path"], "left_semi")

    def documents(self, folder: str) -> DataFrame:
        """Return `_source_file` and the full `_text` of each data file in a folder."""
        batches = [
            files.select(**{SOURCE_FILE: "file_path"})
            for files in self._all_batches(folder)
        ]
        return union_all(
            decode_files(self._contents_of(folder, files), files) for files in batches
        )

    def scan(self, contract: Contract) -> DataFrame:
        """Read `records` from all of a dataset's data files, including those already processed."""
        batches = self._all_batches(contract.landing_folder)
        return union_all(self.records(contract, files) for files in batches)

    def records(
        self, contract: Contract, files: CheckpointedFrame, listed_bytes: int = 0
    ) -> DataFrame:
        """Read the files in a single scan using the contract's schema.

        Each record includes its file's `file_path` as `_source_file` and, if present, its `run_id`
        as `_run_id`. FAILFAST mode also retains `_corrupt_record`, so the caller can fail the
        affected files instead of the whole job. For expensive per-record processing, pass the
        total file size as `listed_bytes` so a small feed can be repartitioned first.
        """
        lineage = {SOURCE_FILE: "file_path"}
        if "run_id" in files.frame.columns:
            lineage[RUN_ID] = "run_id"
        records_df = self._parse(contract, files.select(**lineage), listed_bytes)
        column_names = contract.record_schema.names
        if contract.read_mode == ReadMode.DROPMALFORMED:
            records_df = records_df.where(f"{CORRUPT_RECORD} IS NULL")
        elif (
            contract.read_mode == ReadMode.FAILFAST
            and not contract.keeps_corrupt_records
        ):
            column_names = [*column_names, CORRUPT_RECORD]
        return records_df.selectExpr(*map(quoted, column_names), *lineage)

    def foreign_headers(
        self, contract: Contract, files: CheckpointedFrame
    ) -> DataFrame:
        """Return `file_path` and `header` for files whose header matches no declared field.

        The result may also include files that are not in `files`.
        """
        source_files = files.select(**{SOURCE_FILE: "file_path"})
        return foreign_headers(self._delimited_lines(contract, source_files), contract)

    def _delimited_lines(
        self, contract: Contract, files: CheckpointedFrame
    ) -> DataFrame:
        """Return the files' decoded headers and records as `LINE_COLUMNS`.

        The result may also include files that are not in `files`.
        """
        folder = contract.landing_folder
        if contract.needs_whole_files:
            return split_files_into_lines(
                self._contents_of(folder, files), files, contract
            )
        return self._lines_of(folder, files)

    def _parse(
        self, contract: Contract, files: CheckpointedFrame, listed_bytes: int
    ) -> DataFrame:
        """Parse all records, including malformed ones, and attach the columns from `files`."""
        folder = contract.landing_folder
        if contract.bind_by_name:
            text_df = reorder_fields_by_header(
                self._delimited_lines(contract, files), files, contract
            )
        elif not contract.needs_whole_files:
            text_df = extract_line_texts(
                self._lines_of(folder, files), files, contract.has_header
            )
        elif contract.file_format == FileFormat.DELIMITED:
            text_df = extract_record_texts(
                self._contents_of(folder, files), files, contract
            )
        else:
            documents_df = decode_files(self._contents_of(folder, files), files)
            return parse_json_documents(documents_df, contract)
        return parse_records(
            self._spread(text_df, listed_bytes).drop("line_no"), contract
        )

    def _spread(self, text_df: DataFrame, listed_bytes: int) -> DataFrame:
        """Repartition raw records if the storage layout requires it. A no-op by default."""
        return text_df

    def _data_entries(self, folder: str) -> DataFrame:
        return (
            self.entries([folder])
            .where(is_data_file())
            .select("file_path", "file_size")
        )

    def _all_batches(self, folder: str) -> list[CheckpointedFrame]:
        return list(
            iter_batches(
                self._data_entries(folder), self.batch_limits, col("file_path")
            )
        )
