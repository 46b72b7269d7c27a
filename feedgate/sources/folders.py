"""File system landing zone, read with Spark's built-in file sources."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, decode, expr, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.columns import SOURCE_FILE
from feedgate.contracts.model import Contract, FileFormat, ReadMode
from feedgate.functions.names import lookup_value
from feedgate.operators.frames import empty_frame, local_frame, union_all
from feedgate.operators.joins import lookup_join
from feedgate.session import scoped_settings, with_contract_semantics
from feedgate.sources import file_tasks, parsing
from feedgate.sources.batching import BatchLimits
from feedgate.sources.landing import ENTRY_COLUMNS, LINE_COLUMNS, LandingZone
from feedgate.storage.files import FileSystemClient, escape_glob
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics

cloudpickle.register_pickle_by_value(file_tasks)

DEFAULT_FILES_PER_BATCH = 50_000
DEFAULT_BYTES_PER_BATCH = 4 * 1024**4

# Sort key for a file's lines, computed without a shuffle: the split offset in KiB, then the row
# index within the partition (the low 33 bits of monotonically_increasing_id).
_LINE_ORDER = (
    "shiftleft(shiftright(_metadata.file_block_start, 10), 28)"
    " + (monotonically_increasing_id() & (shiftleft(1L, 33) - 1))"
)


class FolderLanding(LandingZone):
    """Landing zone backed by folders on a file system accessible to every executor.

    `root` is prepended to contract paths that are not URLs, so the same contracts and registry
    entries work regardless of the mount point. Large backlogs are read in batches:
    `files_per_batch` limits the number of paths Spark uses to plan a scan, and
    `bytes_per_batch` limits the work lost if a run fails before committing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str = "",
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
    ):
        self.spark = spark
        self.batch_limits = BatchLimits(files_per_batch, bytes_per_batch)
        self._files = FileSystemClient(spark)
        self._root = root.rstrip("/")

    def entries(self, folders: Sequence[str]) -> DataFrame:
        locations = [(folder, self._location(folder)) for folder in folders]
        folders_df = local_frame(
            self.spark, locations, "folder string, location string"
        )
        return folders_df.mapInArrow(file_tasks.list_folders, ENTRY_COLUMNS)

    def lines(self, folders: Sequence[str]) -> DataFrame:
        scans = [
            self._lines_of(folder, files.select(**{SOURCE_FILE: "file_path"}))
            for folder in folders
            for files in self._all_batches(folder)
        ]
        return union_all(
            scans or [empty_frame(self.spark, StructType.fromDDL(LINE_COLUMNS))]
        )

    def inspect(self, contract: Contract, attempts: CheckpointedFrame) -> DataFrame:
        location = concat(lit(self._location(contract.landing_folder)), "file_name")
        return (
            attempts.frame.select("run_id", location.alias("location"))
            .repartition(self.spark.sparkContext.defaultParallelism, "run_id")
            .mapInArrow(
                file_tasks.inspect_files,
                "run_id string, fingerprint string, damage string",
            )
        )

    def restore(self, contract: Contract, files: DataFrame, root: str) -> FolderLanding:
        """Copy each `archived_name` to its original `file_name` in a new landing folder, `root`."""
        restored_zone = _SingleFolderLanding(
            self.spark, root, *astuple(self.batch_limits)
        )
        archive_path = self._location(contract.archive_folder)
        landing_folder = contract.landing_folder
        copies_df = files.select(
            concat(lit(archive_path), "archived_name").alias("source"),
            concat(lit(restored_zone._location(landing_folder)), "file_name").alias(
                "target"
            ),
        ).repartition(self.spark.sparkContext.defaultParallelism, "target")
        checkpoint_with_metrics(
            copies_df.mapInArrow(file_tasks.copy_files, copies_df.schema)
        )
        return restored_zone

    def archive(
        self, contracts: Sequence[Contract], attempts: DataFrame
    ) -> CheckpointedFrame:
        """Move files to `<archive_path>/<file name>.<run id>`, running on the executors.

        Files whose contract has no archive folder are left in place. Returns the attempts whose
        file could not be moved, with the error in the `failure` column.
        """
        archive_contracts = [
            contract for contract in contracts if contract.archive_folder
        ]
        landing_paths = {
            c.dataset: self._location(c.landing_folder) for c in archive_contracts
        }
        archive_paths = {
            c.dataset: self._location(c.archive_folder) for c in archive_contracts
        }
        source = concat(lookup_value("dataset", landing_paths), "file_name")
        target = concat(
            lookup_value("dataset", archive_paths), "file_name", lit("."), "run_id"
        )
        moves_df = (
            attempts.withColumns({"source": source, "target": target})
            .where("target IS NOT NULL")
            .repartition(self.spark.sparkContext.defaultParallelism, "run_id")
        )
        schema = StructType([*moves_df.schema, StructField("failure", StringType())])
        results_df = moves_df.mapInArrow(file_tasks.move_files, schema)
        return checkpoint_with_metrics(
            results_df.where("failure IS NOT NULL").drop("source", "target")
        )

    def _lines_of(self, folder: str, files: CheckpointedFrame) -> DataFrame:
        return self._load(self.spark.read.format("text"), folder, files).select(
            _decode_source_path(folder).alias("file_path"),
            expr(_LINE_ORDER).alias("line_no"),
            col("value").alias("line_text"),
        )

    def _contents_of(self, folder: str, files: CheckpointedFrame) -> DataFrame:
        # Unlike binaryFile, the text source decompresses files. The bytes are otherwise unchanged.
        reader = self.spark.read.format("text").option("wholetext", True)
        content = col("value").cast("binary").alias("file_bytes")
        return self._load(reader, folder, files).select(
            _decode_source_path(folder).alias("file_path"), content
        )

    def _delimited_lines(
        self, contract: Contract, files: CheckpointedFrame
    ) -> DataFrame:
        """Read delimited lines, decoding per line to keep encodings such as Latin-1 splittable."""
        is_splittable = not contract.multiline and _is_ascii_compatible(
            contract.encoding
        )
        if not (contract.needs_whole_files and is_splittable):
            return super()._delimited_lines(contract, files)
        lines_df = self._lines_of(contract.landing_folder, files)
        decoded = decode(col("line_text").cast("binary"), contract.encoding)
        return with_contract_semantics(
            lines_df, lambda df: df.withColumn("line_text", decoded)
        )

    def _parse(
        self, contract: Contract, files: CheckpointedFrame, listed_bytes: int
    ) -> DataFrame:
        if not _supports_native_reader(contract):
            return super()._parse(contract, files, listed_bytes)
        folder = contract.landing_folder
        records_df = self._load(self._reader(contract), folder, files).select(
            parsing.expand_struct_once(struct("*")),
            _decode_source_path(folder).alias(SOURCE_FILE),
        )
        if contract.file_format == FileFormat.JSON:
            records_df = parsing.nullify_malformed_json(records_df, contract)
        return lookup_join(records_df, files, [SOURCE_FILE])

    def _reader(self, contract: Contract) -> DataFrameReader:
        reader = self.spark.read.options(**parsing.parser_options(contract))
        schema = parsing.parser_schema(contract)
        if contract.file_format == FileFormat.JSON:
            return reader.format("json").schema(schema)
        if (
            contract.read_mode == ReadMode.PERMISSIVE
            and not contract.keeps_corrupt_records
        ):
            schema = parsing.cell_schema(contract.cell_fields)
        csv_options = dict(header=contract.header, multiLine=contract.multiline)
        return (
            reader.format("csv")
            .schema(schema)
            .options(encoding=contract.encoding, **csv_options)
        )

    def _load(
        self, reader: DataFrameReader, folder: str, files: CheckpointedFrame
    ) -> DataFrame:
        if files.rows > self.batch_limits.files:
            raise ValueError(
                f"{files.rows} files are too many for one scan; read them in batches"
            )
        location = self._location(folder)
        paths = [
            escape_glob(location + path.removeprefix(folder))
            for (path,) in files.frame.select(SOURCE_FILE).collect()
        ]
        # Cap listing parallelism; by default Spark runs one task per file to look up its size.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with scoped_settings(self.spark, listing_conf):
            return reader.load(paths)

    def _location(self, folder: str) -> str:
        path = folder if "://" in folder else self._root + folder
        return self._files.qualified(path).rstrip("/") + "/"


class _SingleFolderLanding(FolderLanding):
    """Single-dataset landing zone that resolves every contract folder to the root."""

    def _location(self, folder: str) -> str:
        return super()._location("/")


def _supports_native_reader(contract: Contract) -> bool:
    """Return whether Spark's CSV or JSON source can read the feed as its contract requires."""
    if contract.file_format == FileFormat.JSON:
        # In multiline mode, one invalid value makes Spark repeat the full document in all its rows.
        return not contract.multiline
    return contract.file_format == FileFormat.DELIMITED and not contract.bind_by_name


def _is_ascii_compatible(encoding: str) -> bool:
    """Return whether the encoding preserves ASCII, so lines can be split before decoding."""
    ascii_bytes = bytes(range(128))
    try:
        return ascii_bytes.decode(encoding, "replace") == ascii_bytes.decode("ascii")
    except LookupError:
        return False


def _decode_source_path(folder: str) -> Column:
    """Return a row's source file path as listed, decoding Spark's URL-encoded file name."""
    file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    return concat(lit(folder), file_name)
