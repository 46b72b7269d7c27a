"""TF-IDF vectors of word shingles, using exact document frequencies over the whole corpus.

One row per shingle would make the shuffle many times larger than the corpus. Instead, texts are
hash-partitioned into blocks of bounded size. Each block pre-aggregates its shingle counts and
sends them, packed in arrays, to the reducer for each hash range. Reducers return totals only for
shingles found in multiple texts. This avoids skew: even a very common shingle costs its reducer
just one entry per block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from feedgate.llm.batches import to_list_array

# Fixed-point scale: weights are stored as integers so that their sums do not depend on order.
WEIGHT_UNIT = 1024

# Maps every non-alphanumeric ASCII character to a space.
_SEPARATOR_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)
_TEXTS_PER_BATCH = 500


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> _HALF_HASH_BITS)


def build_shingle_vectors(
    texts: DataFrame,
    num_distinct_texts: int,
    num_blocks: int,
    shingle_size: int,
    idf_power: float,
    threshold: float,
) -> DataFrame:
    """Build vectors for the `texts` (digest, text) that could meet the similarity `threshold`.

    Returns digest; the sorted `shingles` shared with other texts, their `weights` and their total
    weight, `shared`; and `private`, the total weight of shingles unique to the text. Similarity is
    bounded by shared / (shared + private), so pruning texts below the threshold loses no matches.
    """

    def count_block_shingles(words: pa.Table) -> pa.Table:
        shingles = np.concatenate(
            [s for _, s, _ in _iter_shingle_counts(words, shingle_size)]
        )
        distinct_shingles, doc_freqs = np.unique(shingles, return_counts=True)
        hash_prefixes = (
            distinct_shingles.view(np.uint64) >> _HALF_HASH_BITS
        ) ^ np.uint64(2**31)
        reducer_ids, sizes = np.unique(
            hash_prefixes * np.uint64(num_blocks) >> _HALF_HASH_BITS, return_counts=True
        )
        return pa.table(
            {
                "owner": reducer_ids.astype(np.int64),
                "block": pa.repeat(words["block"][0], len(reducer_ids)),
                "shingles": to_list_array(distinct_shingles, sizes),
                "holders": to_list_array(doc_freqs.astype(np.int32), sizes),
            }
        )

    def compute_idf(doc_freqs: np.ndarray | int) -> np.ndarray:
        idf = 1 + np.log(num_distinct_texts / doc_freqs)
        return np.rint(WEIGHT_UNIT * idf**idf_power).astype(np.int64)

    def vectorize_block(words: pa.Table, frequencies: pa.Table) -> pa.Table:
        vocab = _flatten_column(frequencies, "shingles")
        order = np.argsort(vocab)
        vocab = vocab[order]
        idf_weights = compute_idf(_flatten_column(frequencies, "holders")[order])
        rows = []
        for digest, shingles, counts in (
            _iter_shingle_counts(words, shingle_size) if len(vocab) else ()
        ):
            indices = np.minimum(np.searchsorted(vocab, shingles), len(vocab) - 1)
            is_shared = vocab[indices] == shingles
            weights = counts[is_shared] * idf_weights[indices[is_shared]]
            shared_weight = weights.sum()
            private_weight = counts[~is_shared].sum() * compute_idf(1)
            if shared_weight / (shared_weight + private_weight) >= threshold:
                rows.append(
                    (
                        digest,
                        shared_weight,
                        private_weight,
                        shingles[is_shared],
                        weights,
                    )
                )
        return pa.Table.from_struct_array(pa.array(rows, _vector_type()))

    block_id = pmod(xxhash64("digest"), lit(num_blocks))
    words = texts.mapInArrow(_hash_words, "digest string, words binary")
    partitioned_words = words.withColumn("block", block_id).repartition("block")
    frequencies = (
        partitioned_words.groupBy("block")
        .applyInArrow(
            count_block_shingles,
            "owner long, block long, shingles array<long>, holders array<int>",
        )
        .groupBy("owner")
        .applyInArrow(
            _aggregate_document_frequencies,
            "block long, shingles array<long>, holders array<long>",
        )
    )
    return (
        partitioned_words.groupBy("block")
        .cogroup(frequencies.groupBy("block"))
        .applyInArrow(
            vectorize_block,
            "digest string, shared long, private long, shingles array<long>, weights array<long>",
        )
    )


def _vector_type() -> pa.StructType:
    long_type = pa.int64()
    long_list_type = pa.list_(pa.int64())
    scalar_fields = {"digest": pa.string(), "shared": long_type, "private": long_type}
    return pa.struct(
        {**scalar_fields, "shingles": long_list_type, "weights": long_list_type}
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode texts as 32-bit word hashes, deduplicating per task and skipping texts with no words."""
    schema = pa.schema({"digest": pa.string(), "words": pa.binary()})
    seen = set()
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            rows = []
            for row in batch.slice(start, _TEXTS_PER_BATCH).to_pylist():
                if row["digest"] in seen:
                    continue
                seen.add(row["digest"])
                if (
                    words := row["text"]
                    .lower()
                    .encode()
                    .translate(_SEPARATOR_TABLE)
                    .split()
                ):
                    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
                    rows.append({"digest": row["digest"], "words": hashes.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_shingle_counts(
    words: pa.Table, shingle_size: int
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield (digest, sorted shingle hashes, counts) for each distinct text in a block."""
    for digest, packed in dict(
        zip(words["digest"].to_pylist(), words["words"])
    ).items():
        hashes = np.frombuffer(packed.as_buffer(), np.uint32).astype(np.uint64)
        width = min(shingle_size, len(hashes))
        shingles = np.ones(len(hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingles = mix_bits(shingles + hashes[offset : offset + len(shingles)])
        yield digest, *np.unique(shingles.view(np.int64), return_counts=True)


def _aggregate_document_frequencies(partial_counts: pa.Table) -> pa.Table:
    """Sum the partial counts and return each block's shingles with a document frequency above 1."""
    shingles = _flatten_column(partial_counts, "shingles")
    _, inverse = np.unique(shingles, return_inverse=True)
    doc_freqs = np.bincount(inverse, _flatten_column(partial_counts, "holders")).astype(
        np.int64
    )[inverse]
    parent_indices = (
        partial_counts["shingles"].combine_chunks().value_parent_indices().to_numpy()
    )
    is_shared = doc_freqs > 1
    row_indices, sizes = np.unique(parent_indices[is_shared], return_counts=True)
    return pa.table(
        {
            "block": partial_counts["block"].take(row_indices),
            "shingles": to_list_array(shingles[is_shared], sizes),
            "holders": to_list_array(doc_freqs[is_shared], sizes),
        }
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()
