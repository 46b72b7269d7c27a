"""Helpers for the Arrow batches that tasks receive and return."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(batches: Iterable[pa.Array], target_size: int) -> Iterator[pa.Array]:
    """Slice string or list batches at row boundaries to about `target_size` bytes or elements."""
    for batch in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(batch).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            offset = end_offsets[start - 1] if start else 0
            stop = max(
                int(np.searchsorted(end_offsets, offset + target_size, "right")),
                start + 1,
            )
            yield batch[start:stop]
            start = stop


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy_rows(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each numeric list."""
    end_offsets = np.cumsum(pc.list_value_length(list_array).fill_null(0).to_numpy())
    return np.split(list_array.flatten().to_numpy(), end_offsets)[:-1]
