"""Compare pivots with the texts in their buckets using exact weighted Jaccard similarity.

Texts are hash-partitioned into slices of bounded size, regardless of bucket. Each task holds one
slice in memory and streams the relevant pivots against it. Vectors are therefore shuffled once
per task instead of once per pair, and candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from types import SimpleNamespace as Text

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, pmod, xxhash64

from feedgate.llm.batches import to_numpy_rows
from feedgate.llm.near_duplicates.components import DisjointSets
from feedgate.operators.frames import union_with_label

_EDGES_PER_BATCH = 10_000


def verify_candidates(
    members: DataFrame, vectors: DataFrame, num_slices: int, threshold: float
) -> DataFrame:
    """Return edges (node, root) connecting each pivot's cluster to those of similar bucket members.

    `members` has one row per bucket and digest, with its cluster label (`class`) and `is_pivot`.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in groupby(_iter_texts(batches), attrgetter("slice")):
            for edges in batched(_links(texts, threshold), _EDGES_PER_BATCH):
                yield pa.record_batch([*map(list, zip(*edges))], ["node", "root"])

    sliced_members = members.withColumn(
        "slice", pmod(xxhash64("digest"), lit(num_slices))
    )
    replicated_pivots = members.where("is_pivot").join(
        sliced_members.select("bucket", "slice").distinct(), "bucket"
    )
    return (
        union_with_label("is_visitor", {False: sliced_members, True: replicated_pivots})
        .repartition("digest")
        .groupBy("digest", "slice", "is_visitor", col("class").alias("label"))
        .agg(collect_list("bucket").alias("buckets"))
        .join(vectors.hint("merge"), "digest")
        .repartition("slice")
        .sortWithinPartitions("slice", "is_visitor")
        .mapInArrow(verify_partition, "node string, root string")
    )


def _iter_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Text]:
    for batch in batches:
        rows = batch.drop_columns(["shingles", "weights"]).to_pylist()
        vectors = zip(
            to_numpy_rows(batch["shingles"]),
            to_numpy_rows(batch["weights"]),
            strict=True,
        )
        for row, (shingles, weights) in zip(rows, vectors, strict=True):
            yield Text(**row, shingles=shingles, weights=weights)


def _links(texts: Iterable[Text], threshold: float) -> Iterator[tuple[str, str]]:
    """Yield verified edges for one slice. Its members must precede the replicated pivots."""
    texts_by_bucket: dict[int, dict[str, Text]] = defaultdict(dict)
    clusters = DisjointSets()
    for text in texts:
        if not text.is_visitor:
            for bucket in text.buckets:
                texts_by_bucket[bucket][text.digest] = text
            continue
        candidates: dict[str, Text] = {}
        for bucket in text.buckets:
            candidates |= texts_by_bucket[bucket]
        for candidate in candidates.values():
            in_different_clusters = clusters.root(text.label) != clusters.root(
                candidate.label
            )
            if in_different_clusters and _are_similar(text, candidate, threshold):
                clusters.join(text.label, candidate.label)
                yield text.label, candidate.label


def _are_similar(left: Text, right: Text, threshold: float) -> bool:
    """Return whether the weighted Jaccard similarity of two texts is at least `threshold`."""
    total_weight = left.shared + left.private + right.shared + right.private
    max_overlap = min(left.shared, right.shared)
    if max_overlap / (total_weight - max_overlap) < threshold:
        return False
    indices = np.minimum(
        right.shingles.searchsorted(left.shingles), len(right.shingles) - 1
    )
    overlap = np.minimum(left.weights, right.weights[indices])[
        right.shingles[indices] == left.shingles
    ].sum()
    return overlap / (total_weight - overlap) >= threshold
