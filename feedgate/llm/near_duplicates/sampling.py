"""Improved consistent weighted sampling (Ioffe, 2010) with LSH banding.

Two vectors produce the same sample with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from feedgate.llm.batches import to_list_array, to_numpy_rows
from feedgate.llm.near_duplicates.vectors import mix_bits

_RANDOM_POOL_BITS = 12
_SHINGLES_PER_BATCH = 128
_SEED = 2010


class WeightedMinHashSampler:
    """Computes weighted MinHash signatures of length `num_samples`.

    Each shingle needs three random numbers per sample. Its hash indexes into three precomputed
    pools, which is much cheaper than generating the numbers and allows 2^36 combinations.
    """

    def __init__(self, num_samples: int):
        rng = np.random.default_rng(_SEED)
        shape = (2**_RANDOM_POOL_BITS, num_samples)
        self._steps = rng.gamma(2, size=shape).astype(np.float32)
        self._log_scales = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self._offsets = rng.random(shape, np.float32)

    def sample(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected shingle's index and quantized weight level for each sample."""
        pool_indices = (
            mix_bits(shingles.view(np.uint64)).view(np.uint16).reshape(-1, 4)
            % 2**_RANDOM_POOL_BITS
        )
        log_weights = np.log(weights).astype(np.float32)[:, None]
        columns = np.arange(self._steps.shape[1])
        min_values = np.full(len(columns), np.inf, np.float32)
        sampled_indices, sampled_levels = np.zeros((2, len(columns)), np.int64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            steps = self._steps[pool_indices[batch, 0]]
            offsets = self._offsets[pool_indices[batch, 1]]
            levels = np.floor(log_weights[batch] / steps + offsets)
            values = self._log_scales[pool_indices[batch, 2]] - steps * (
                levels - offsets + 1
            )
            argmin = values.argmin(0)
            is_lower = values[argmin, columns] < min_values
            coords = argmin[is_lower], columns[is_lower]
            (
                min_values[is_lower],
                sampled_levels[is_lower],
                sampled_indices[is_lower],
            ) = (values[coords], levels[coords], argmin[is_lower])
            sampled_indices[is_lower] += start
        return sampled_indices, sampled_levels


def assign_lsh_buckets(
    vectors: DataFrame, num_bands: int, samples_per_band: int
) -> DataFrame:
    """Return one row per vector and band: digest, shared, private and the band hash as `bucket`.

    Shingles unique to a text (private shingles) are sampled as one shingle with their combined
    weight, which preserves collision probabilities. A band that samples this shingle cannot
    match another text and is dropped.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = None
        for batch in filter(len, batches):
            sampler = sampler or WeightedMinHashSampler(num_bands * samples_per_band)
            metadata = batch.select(["digest", "shared", "private"])
            columns = (
                to_numpy_rows(batch["shingles"]),
                to_numpy_rows(batch["weights"]),
                metadata.to_pylist(),
            )
            row_buckets = [
                _buckets(sampler, num_bands, *vector)
                for vector in zip(*columns, strict=True)
            ]
            buckets = to_list_array(
                np.concatenate(row_buckets), [*map(len, row_buckets)]
            )
            yield metadata.append_column("buckets", buckets)

    return vectors.mapInArrow(
        sketch_batches, "digest string, shared long, private long, buckets array<long>"
    ).select("digest", "shared", "private", explode("buckets").alias("bucket"))


def _buckets(
    sampler: WeightedMinHashSampler,
    num_bands: int,
    shingles: np.ndarray,
    weights: np.ndarray,
    metadata: dict,
) -> np.ndarray:
    num_shared = len(shingles)
    if metadata["private"]:
        shingles = np.append(shingles, int(metadata["digest"][:15], 16))
        weights = np.append(weights, metadata["private"])
    indices, levels = (
        part.reshape(-1, num_bands) for part in sampler.sample(shingles, weights)
    )
    buckets = np.arange(num_bands, dtype=np.uint64)
    for part in (*shingles[indices], *levels):
        buckets = mix_bits(buckets + part.view(np.uint64))
    return buckets.view(np.int64)[(indices < num_shared).all(0)]
