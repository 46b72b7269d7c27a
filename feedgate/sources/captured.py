"""A landing zone whose files have been captured into tables."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from feedgate.columns import RUN_ID, SOURCE_FILE
from feedgate.contracts.model import Contract
from feedgate.functions.text import split_lines
from feedgate.operators.joins import lookup_join
from feedgate.sources.landing import LandingZone
from feedgate.storage.scratch import CheckpointedFrame

# Limits for repartitioning a feed's text: maximum task count and allowed range of bytes per task.
_MAX_FANOUT = 64
_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 512 << 20
_LINES_PER_BLOCK = 1_000


@dataclass(frozen=True)
class CapturedLanding(LandingZone):
    """A landing zone backed by a file listing, a table of lines and a table of whole files.

    Feeds that must be read as whole files (multi-line records, non-UTF-8 encodings) are stored
    in `blob_table`, all others in `line_table`. Lines may be stored in any order and are parsed
    within their partitions, so one large file gets the same parallelism as many small ones.
    """

    listing: DataFrame
    line_table: DataFrame
    blob_table: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.listing.sparkSession

    def as_of(self, cutoff: datetime) -> CapturedLanding:
        """Return a copy that lists only the files that arrived before `cutoff`."""
        return replace(self, listing=self.listing.where(col("modified_at") < cutoff))

    def with_blobs_as_lines(self) -> CapturedLanding:
        """Return a copy whose line table also includes the lines of each blob, decoded as UTF-8."""
        exploded_lines = posexplode(split_lines(col("file_bytes").cast("string")))
        blob_lines_df = self.blob_table.select(
            "file_path", exploded_lines.alias("line_no", "line_text")
        )
        return replace(self, line_table=self.line_table.unionByName(blob_lines_df))

    def entries(self, folders: Sequence[str]) -> DataFrame:
        return self.listing.where(col("folder").isin(*folders))

    def lines(self, folders: Sequence[str]) -> DataFrame:
        return self.line_table.where(is_under_folders(folders))

    def inspect(self, contract: Contract, attempts: CheckpointedFrame) -> DataFrame:
        """Fingerprint each file, ignoring `line_table` order. Captured files are always readable."""
        folder = contract.landing_folder
        files = attempts.select("file_path", "run_id")
        if contract.needs_whole_files:
            hashes_df = self.blob_table.selectExpr(
                "file_path", "xxhash64(file_bytes) AS hash"
            )
        else:
            hashes_df = self.line_table.selectExpr(
                "file_path", "xxhash64(line_text) AS hash"
            )
        fingerprints_df = (
            lookup_join(
                hashes_df.where(is_under_folders([folder])), files, ["file_path"]
            )
            .groupBy("run_id")
            .agg(expr("string(sum(CAST(hash AS decimal(28, 0)))) AS fingerprint"))
        )
        return files.frame.join(fingerprints_df, "run_id", "left").selectExpr(
            "run_id",
            "coalesce(fingerprint, '') AS fingerprint",
            "string(NULL) AS damage",
        )

    def _lines_of(self, folder: str, files: CheckpointedFrame) -> DataFrame:
        return self.line_table.where(_build_pushdown_filter(folder, files))

    def _contents_of(self, folder: str, files: CheckpointedFrame) -> DataFrame:
        return self.blob_table.where(_build_pushdown_filter(folder, files))

    def _spread(self, text_df: DataFrame, listed_bytes: int) -> DataFrame:
        """Repartition a small feed so that it is parsed, written and validated on all cores.

        Spark sizes input splits by total table size, so a small feed falls into only one or two
        of them. A large feed already has enough splits and is not shuffled.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, _MAX_FANOUT, listed_bytes // _MIN_TASK_BYTES)
        if num_partitions < 2 or listed_bytes > num_partitions * _MAX_TASK_BYTES:
            return text_df
        return text_df.repartition(
            num_partitions, SOURCE_FILE, expr(f"line_no DIV {_LINES_PER_BLOCK}")
        )


def is_under_folders(folders: Sequence[str]) -> Column:
    """Check whether `file_path` is under any of `folders`; lets Parquet skip other feeds' rows."""
    return reduce(operator.or_, map(col("file_path").startswith, folders), lit(False))


def _build_pushdown_filter(folder: str, files: CheckpointedFrame) -> Column:
    """Build a pushdown predicate on `file_path`. Pending paths mostly sort after processed ones."""
    if RUN_ID not in files.frame.columns:
        return is_under_folders([folder])
    min_path, max_path = files.frame.agg(F.min(SOURCE_FILE), F.max(SOURCE_FILE)).first()
    return col("file_path").between(min_path or folder, max_path or folder)
