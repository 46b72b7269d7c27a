"""Split a backlog of files into batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, substring_index, try_sum

from feedgate.sources.file_tasks import CODECS
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics


@dataclass(frozen=True)
class BatchLimits:
    """File count and byte limits. The file that reaches either limit is the last in its batch."""

    files: int
    size_in_bytes: int

    def __post_init__(self) -> None:
        if min(self.files, self.size_in_bytes) < 1:
            raise ValueError("A batch needs room for at least one file")


def is_compressed() -> Column:
    """Check whether `file_path` has a known compression extension."""
    return substring_index("file_path", ".", -1).isin(*CODECS)


def iter_batches(
    files_df: DataFrame, limits: BatchLimits | None, sort_key: Column
) -> Iterator[CheckpointedFrame]:
    """Yield each file exactly once, in batches ordered by `sort_key`, a unique string per file.

    Each batch has the metrics `listed_bytes` and `compressed_files`. Empty input yields a single
    empty batch.
    """
    metrics = {
        "listed_bytes": coalesce(try_sum("file_size"), lit(0)),
        "compressed_files": count_if(is_compressed()),
    }
    backlog = checkpoint_with_metrics(files_df, **metrics)
    listed_bytes = backlog.metrics["listed_bytes"]
    if limits is None or (
        backlog.rows <= limits.files and listed_bytes <= limits.size_in_bytes
    ):
        yield backlog
        return
    # The window is unpartitioned, but it never processes more than `limits.files` rows.
    bytes_before = F.sum("file_size").over(Window.orderBy(sort_key)) - col("file_size")
    remaining_df, batched_count = backlog.frame, 0
    while batched_count < backlog.rows:
        batch_df = (
            remaining_df.orderBy(sort_key)
            .limit(limits.files)
            .withColumn("_bytes_before", bytes_before)
            .where(col("_bytes_before") < limits.size_in_bytes)
            .drop("_bytes_before")
        )
        batch = checkpoint_with_metrics(batch_df, **metrics, last=F.max(sort_key))
        yield batch
        remaining_df = backlog.frame.where(sort_key > batch.metrics["last"])
        batched_count = batched_count + batch.rows
