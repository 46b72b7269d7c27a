"""Cluster the candidates in LSH buckets without an all-pairs comparison.

Each iteration compares a few pivots per bucket with members of other clusters, merges matching
clusters, and removes the pivots. A bucket is resolved once only one cluster remains in it. A group
of near-duplicates therefore needs a linear number of comparisons, with no loss of recall: a pair
is skipped only if it is already connected or its weights alone rule out a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
)

from feedgate.llm.expressions import uniform_hash
from feedgate.llm.joins import with_join_hint, pin_and_coalesce
from feedgate.llm.near_duplicates.components import (
    connected_components,
    relabel_with_roots,
)
from feedgate.llm.near_duplicates.vectors import WEIGHT_UNIT
from feedgate.llm.near_duplicates.verification import verify_candidates
from feedgate.storage.scratch import CheckpointedFrame

_INITIAL_PIVOTS = 2
_PIVOT_GROWTH = 256
# Each shingle's weight is at least WEIGHT_UNIT, so a slice holds at most 64 MiB of vectors.
_SLICE_WEIGHT = 4 * 2**20 * WEIGHT_UNIT


def cluster_candidates(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> CheckpointedFrame:
    """Return connected components (node, root) of texts that share a bucket and meet `threshold`."""
    clusters = pin_and_coalesce(
        members.selectExpr("digest AS node", "digest AS root").limit(0)
    )
    pending = pin_and_coalesce(members.withColumn("class", col("digest")))
    estimated_weight = coalesce(avg("shared") * approx_count_distinct("digest"), lit(0))
    num_pivots = _INITIAL_PIVOTS
    while (buckets := pin_and_coalesce(_find_unresolved_buckets(pending.frame))).rows:
        active = pin_and_coalesce(
            _with_pivots(pending.frame, buckets, num_pivots, threshold),
            weight=estimated_weight,
        )
        num_slices = int(active.metrics["weight"] // _SLICE_WEIGHT) + 1
        edges = verify_candidates(active.frame, vectors, num_slices, threshold)
        clusters = connected_components(edges.unionByName(clusters.frame))
        non_pivots = active.frame.where(~col("is_pivot")).drop("is_pivot")
        pending = pin_and_coalesce(
            relabel_with_roots(
                non_pivots.withColumn("class", col("digest")), "class", clusters
            )
        )
        num_pivots *= _PIVOT_GROWTH
    return clusters


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with multiple clusters; `centre` has the lowest private-to-shared ratio."""
    centre_key = struct((col("private") / col("shared")).alias("own"), "digest")
    return (
        members.groupBy("bucket", "class")
        .agg(
            count("*").alias("size"),
            F.min(centre_key).alias("centre"),
            F.min("private").alias("least_private"),
        )
        .groupBy("bucket")
        .agg(
            (F.sum("size") - F.max("size")).alias("outsiders"),
            F.max(struct("size", "class"))["class"].alias("largest"),
            F.min("centre")["digest"].alias("centre"),
            F.min("least_private").alias("least_private"),
        )
        .where(col("outsiders") > 0)
    )


def _with_pivots(
    members: DataFrame, buckets: CheckpointedFrame, num_pivots: int, threshold: float
) -> DataFrame:
    """Keep members that could still match within their bucket, and add an `is_pivot` flag.

    The pivots are the centre and about `num_pivots` members from outside the largest cluster.
    """
    is_sampled = uniform_hash("digest", lit(num_pivots)) * col("outsiders") < num_pivots
    is_pivot = (col("digest") == col("centre")) | (
        (col("class") != col("largest")) & is_sampled
    )
    return (
        members.join(with_join_hint(buckets), "bucket")
        .where(expr("shared / (shared + private + least_private)") >= threshold)
        .select(*members.columns, is_pivot.alias("is_pivot"))
    )
