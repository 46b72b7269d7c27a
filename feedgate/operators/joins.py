"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from feedgate.functions.names import column, quoted
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics

_SALT = "_slice"
_SALT_BUCKETS = "_slices"
_SALT_BUCKETS_PER_PARTITION = 4

_SIZE_PATTERN = re.compile(r"(-?[0-9]+)([kmgtp]?)b?")


def fits_broadcast(table: CheckpointedFrame) -> bool:
    """Return whether a table's measured size is within the adaptive broadcast threshold."""
    conf = table.frame.sparkSession.conf
    static_threshold = conf.get("spark.sql.autoBroadcastJoinThreshold")
    threshold = conf.get(
        "spark.sql.adaptive.autoBroadcastJoinThreshold", static_threshold
    )
    number, unit = _SIZE_PATTERN.fullmatch(threshold.strip().lower()).groups()
    return table.size_in_bytes <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the join keys from `left`."""
    aliases = {key: f"_side_key_{position}" for position, key in enumerate(on)}
    conditions = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame, lookup: CheckpointedFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key, using null-safe equality.

    `how` is inner, left, left_semi or left_anti. A lookup table within the broadcast threshold
    is broadcast, so `df` is not shuffled. Otherwise a shuffle join is used, and skewed keys are
    salted to spread them across tasks.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup.frame), on, how)
    skewed_keys = broadcast(_find_skewed_keys(df, on))
    num_buckets = coalesce(col(_SALT_BUCKETS), lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(input_df, skewed_keys, on, "left")
            .withColumn(_SALT, salt)
            .drop(_SALT_BUCKETS)
        )

    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_df = add_salt(df, spark_partition_id() % num_buckets)
    replicated_lookup = add_salt(
        lookup.frame, explode(sequence(lit(0), num_buckets - 1))
    )
    return null_safe_join(salted_df, replicated_lookup, [*on, _SALT], how).drop(_SALT)


def _find_skewed_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return keys with more rows than fit in one salt bucket, and how many buckets each needs.

    There are always fewer such keys than buckets, so the size of the result is bounded by the
    number of shuffle partitions, not by the data volume. The input is scanned once.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(*map(quoted, on)).agg(count(lit(1)).alias(_SALT_BUCKETS))
    checkpoint = checkpoint_with_metrics(
        key_counts, total=coalesce(F.sum(_SALT_BUCKETS), lit(0))
    )
    bucket_size = (
        checkpoint.metrics["total"] // (num_partitions * _SALT_BUCKETS_PER_PARTITION)
        + 1
    )
    skewed_keys = checkpoint.frame.where(col(_SALT_BUCKETS) > bucket_size)
    return skewed_keys.withColumn(
        _SALT_BUCKETS, ceil(col(_SALT_BUCKETS) / bucket_size).cast("int")
    )
