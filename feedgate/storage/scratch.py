"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampType,
)

from feedgate.functions.names import quoted
from feedgate.session import held_settings
from feedgate.storage.files import FileSystemClient, escape_glob

# Materializes a DataFrame and returns one that reads the stored data.
Stage = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_BYTES_PER_CELL = 16

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        scratch_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
        )
        if not scratch_dir:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            scratch_dir = tempfile.mkdtemp(prefix="feedgate-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages large DataFrames as Parquet files, which are deleted on exit."""
    with FileSystemClient(spark).temporary_folder(
        get_scratch_dir(spark)
    ) as staging_dir:
        yield lambda df: materialize_to_parquet(df, f"{staging_dir}/{uuid.uuid4().hex}")


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes an action's shuffle files as soon as it completes.

    Otherwise they accumulate until the next garbage collection. Intended for steps that
    materialize their output; it does not affect results.
    """
    return held_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame and the metrics collected while writing it.

    Its methods only filter or project, so `rows` and `size_in_bytes` remain upper bounds for their
    results.
    """

    frame: DataFrame
    rows: int
    column_bytes: Mapping[str, int]
    metrics: Mapping[str, Any]

    @property
    def size_in_bytes(self) -> int:
        return sum(self.column_bytes.values())

    def where(self, condition: Column | str) -> CheckpointedFrame:
        return replace(self, frame=self.frame.where(condition))

    def select(self, *names: str, **aliases: str) -> CheckpointedFrame:
        """Select columns by name; `new="old"` selects a column under an alias."""
        sources = {**{name: name for name in names}, **aliases}
        columns = [f"{quoted(old)} AS {quoted(new)}" for new, old in sources.items()]
        sizes = {new: self.column_bytes[old] for new, old in sources.items()}
        return replace(self, frame=self.frame.selectExpr(*columns), column_bytes=sizes)


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> CheckpointedFrame:
    """Checkpoint a DataFrame, collecting its size and any extra metrics in the same pass."""
    observation = Observation()
    size_exprs = ", ".join(map(_column_size_expr, frame.schema))
    observed_df = frame.observe(
        observation,
        expr("count(1) AS _rows"),
        expr(f"concat_ws(' ', {size_exprs}) AS _bytes"),
        *[aggregate.alias(name) for name, aggregate in metrics.items()],
    )
    checkpointed_df = checkpoint_frame(observed_df)
    stats = dict(observation.get)
    column_bytes = dict(
        zip(frame.columns, map(int, stats.pop("_bytes").split()), strict=True)
    )
    return CheckpointedFrame(checkpointed_df, stats.pop("_rows"), column_bytes, stats)


def _column_size_expr(field: StructField) -> str:
    base_size_expr = f"count(1) * {_BYTES_PER_CELL}"
    if isinstance(field.dataType, _FIXED_WIDTH_TYPES):
        return base_size_expr
    return f"{base_size_expr} + coalesce(sum(octet_length(string({quoted(field.name)}))), 0)"
