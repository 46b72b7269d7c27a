"""Operators on DataFrames of file lines, with columns `file_path`, `line_no` and `line_text`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from feedgate.functions.text import is_blank
from feedgate.operators.joins import lookup_join
from feedgate.storage.scratch import checkpoint_frame, checkpoint_with_metrics

_HASH_SEEDS = (0, 1, 2)


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first non-blank line of each file."""
    non_blank = lines.where(~is_blank("line_text"))
    return non_blank.groupBy("file_path").agg(
        min_by("line_text", "line_no").alias("line_text")
    )


def find_duplicate_files(
    files: DataFrame,
    lines: DataFrame,
    min_lines: int = 2,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return files with the same lines, in the same order, as an older file in the same folder.

    The first pass finds candidates that share an order-independent digest, without shuffling any
    lines. Only those are compared in order, using a 192-bit digest of each line and its rank.
    Ranking is distributed over `num_partitions` partitions (chosen by Spark by default), so no
    file has to be processed by a single task.
    """
    unordered_digests = lines.groupBy("file_path").agg(
        expr("count(1) AS line_count"),
        expr("sum(bigint(hash(line_text))) AS any_order"),
    )
    match_keys = ["folder", "line_count", "any_order"]
    summaries = checkpoint_frame(
        files.select("file_path", "folder", "modified_at")
        .join(unordered_digests, "file_path")
        .where(col("line_count") >= min_lines)
    )
    shared_digests = checkpoint_with_metrics(
        summaries.groupBy(*match_keys).count().where("count > 1")
    )
    candidates = checkpoint_with_metrics(
        lookup_join(summaries, shared_digests, match_keys, "left_semi")
    )
    candidate_lines = lookup_join(
        lines, candidates.select("file_path"), ["file_path"], "left_semi"
    )
    ordered_digests = _compute_ordered_digests(candidate_lines, num_partitions)
    fingerprints = checkpoint_frame(candidates.frame.join(ordered_digests, "file_path"))
    dedup_keys = [*match_keys, "in_order"]
    originals = fingerprints.groupBy(*dedup_keys).agg(
        expr("min(struct(modified_at, file_path)).file_path AS original_path")
    )
    return (
        lookup_join(fingerprints, checkpoint_with_metrics(originals), dedup_keys)
        .where("file_path <> original_path")
        .select("file_path", "original_path", "line_count")
    )


def _compute_ordered_digests(lines: DataFrame, num_partitions: int | None) -> DataFrame:
    """Compute a digest per file that depends on line order but not on absolute line numbers."""
    hash_exprs = [f"xxhash64({seed}, line_text) AS hash_{seed}" for seed in _HASH_SEEDS]
    ranked = _with_ranks(
        lines.selectExpr("file_path", "line_no", *hash_exprs), num_partitions
    )
    digest_parts = ", ".join(
        f"bit_xor(xxhash64(hash_{seed}, rank))" for seed in _HASH_SEEDS
    )
    return ranked.groupBy("file_path").agg(
        expr(f"concat_ws(':', {digest_parts}) AS in_order")
    )


def _with_ranks(lines: DataFrame, num_partitions: int | None) -> DataFrame:
    """Add a zero-based, consecutive `rank` to each line within its file.

    Range partitioning keeps partitions balanced regardless of file sizes or line number gaps. A
    line's rank is its position in its partition, offset by its file's lines in earlier partitions.
    """
    sort_cols = ["file_path", "line_no"]
    indexed = checkpoint_frame(
        lines.repartitionByRange(
            *([num_partitions] if num_partitions else []), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"block": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy("file_path").orderBy("block")
    preceding_count = F.sum(count("*")).over(window) - count("*")
    group_keys = ["file_path", "block"]
    offsets = indexed.groupBy(*group_keys).agg(
        (preceding_count - F.min("place")).alias("shift")
    )
    return indexed.join(offsets, group_keys).withColumn("rank", expr("place + shift"))
