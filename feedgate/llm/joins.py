"""Plan joins and shuffles using measured sizes instead of estimates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from feedgate.operators.joins import fits_broadcast
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics

_BLOOM_FILTER_WORDS = 2**18
# Offsets in a key's hash from which its bit positions are read. The lowest bits select the word.
_BLOOM_HASH_SHIFTS = range(28, 64, 6)
_PARTITION_BYTES = 8 * 2**20


def pin_and_coalesce(df: DataFrame, **metrics: Column) -> CheckpointedFrame:
    """Run `checkpoint_with_metrics` and coalesce the result according to its measured size."""
    checkpoint = checkpoint_with_metrics(df, **metrics)
    # Target at least two partitions; with one, Spark would run all downstream work in one task.
    num_partitions = checkpoint.size_in_bytes // _PARTITION_BYTES + 2
    return replace(checkpoint, frame=checkpoint.frame.coalesce(num_partitions))


def with_join_hint(checkpoint: CheckpointedFrame) -> DataFrame:
    """Hint a broadcast join if the checkpoint is small enough, otherwise a sort-merge join.

    Reading from a checkpoint gives this side its own shuffle, which adaptive query execution
    needs in order to split the other side's skewed keys across tasks.
    """
    return (
        broadcast(checkpoint.frame)
        if fits_broadcast(checkpoint)
        else checkpoint.frame.hint("merge")
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in `keys_df`, plus false positives, without shuffling `df`.

    Broadcasts a Bloom filter of at most 262,144 words, in which each key sets six bits of one word.
    Beyond a few million keys the false positive rate rises, until the exact join that must follow
    shuffles every row, as it would without the filter.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63)
        for shift in _BLOOM_HASH_SHIFTS
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    bit_conditions = [col("_bits").bitwiseAND(mask) != 0 for mask in bit_masks]
    return df.join(
        broadcast(bloom_filter),
        [word_index == col("_word"), *bit_conditions],
        "left_semi",
    )
