"""Cluster near-duplicate documents and deduplicate them to one row per cluster."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from feedgate.functions.names import column
from feedgate.llm.expressions import text_or_empty, unique_column_name
from feedgate.llm.joins import with_join_hint, pin_and_coalesce
from feedgate.llm.near_duplicates.components import relabel_with_roots
from feedgate.llm.near_duplicates.linking import cluster_candidates
from feedgate.llm.near_duplicates.sampling import assign_lsh_buckets
from feedgate.llm.near_duplicates.vectors import build_shingle_vectors
from feedgate.storage.scratch import checkpoint_frame, shuffle_cleanup_scope, staging


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    A shingle's weight is tf * (1 + ln(N / df))^idf_power, where tf is its count in the text, N the
    number of distinct texts, and df the number of those that contain it. The default `idf_power`
    is low because a large cluster of near duplicates makes its own shingles common. At 1, the few
    edits would outweigh those shingles, and the largest clusters in particular would be missed.

    A pair at the threshold is a candidate with probability 1 - (1 - threshold^band_samples)^bands,
    by default above 0.9999. `block_bytes` is roughly how much text a task shingles at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 32
    band_samples: int = 6
    block_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, class_id and class_size for each row of `docs` (doc_id, text).

    Two texts are linked if they are equal or if the weighted Jaccard similarity of their shingles
    reaches the threshold. A cluster is a connected component, and class_id is its smallest doc_id.

    Text is lowercased and split into words on non-alphanumeric ASCII characters. A text shorter
    than a shingle forms a single shingle, a text with no words matches only exact duplicates, and
    null text is treated as empty. A row's cluster depends only on its text, so null and duplicate
    ids are safe, and duplicate rows each count towards class_size. Other columns are ignored.
    Empty input produces no rows.
    """
    doc_digests, distinct_texts = _assign_clusters(docs, config)
    clusters = distinct_texts.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.sum("rows").alias("class_size")
    )
    dup_clusters = pin_and_coalesce(clusters.where(col("class_size") > 1))
    dup_digests = distinct_texts.join(with_join_hint(dup_clusters), "class").select(
        "digest", "class_id", "class_size"
    )
    return doc_digests.join(
        with_join_hint(pin_and_coalesce(dup_digests)), "digest", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster of `cluster_near_duplicates`.

    The row with the smallest doc_id is kept, with nulls ordered last. Ties are broken by row hashes.
    """
    _, distinct_texts = _assign_clusters(docs, config)
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    representative_keys = (
        distinct_texts.groupBy("class")
        .agg(first_doc)
        .select(_row_key(col("first.doc_id"), col("first.digest")).alias(key_col))
    )
    non_text_cols = [column(name) for name in docs.columns if name.lower() != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct(*non_text_cols)))
    )
    return (
        docs.withColumn(key_col, _row_key(col("doc_id"), _text_digest()))
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .join(representative_keys.hint("merge"), key_col)
        .drop(key_col, rank_col)
    )


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's doc_id and digest, and each digest's min doc_id, row count and cluster."""
    hashed = docs.select(
        "doc_id", _text_digest().alias("digest"), octet_length("text").alias("size")
    )
    doc_digests = checkpoint_frame(hashed)
    distinct_texts = pin_and_coalesce(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("rows"),
            F.max("size").alias("size"),
        ),
        size=F.sum("size"),
    )
    num_blocks = (distinct_texts.metrics["size"] or 0) // config.block_bytes + 1
    with shuffle_cleanup_scope(docs.sparkSession), staging(docs.sparkSession) as stage:
        vectors = stage(
            build_shingle_vectors(
                docs.select(
                    _text_digest().alias("digest"), text_or_empty("text").alias("text")
                ),
                max(distinct_texts.rows, 1),
                num_blocks,
                config.shingle_words,
                config.idf_power,
                config.threshold,
            )
        )
        bucket_members = assign_lsh_buckets(vectors, config.bands, config.band_samples)
        roots = cluster_candidates(bucket_members, vectors, config.threshold)
    clustered = relabel_with_roots(
        distinct_texts.frame.withColumn("class", col("digest")), "class", roots
    )
    return doc_digests, pin_and_coalesce(clustered).frame


def _text_digest() -> Column:
    return md5(coalesce("text", lit("")))


def _row_key(doc_id: Column, digest: Column) -> Column:
    return concat_ws(" ", digest, doc_id)
