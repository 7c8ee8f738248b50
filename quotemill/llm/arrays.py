"""Convert between nested Arrow arrays and flat NumPy values with offsets, and resize batches."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

Batches = Iterator[pa.RecordBatch]

# Text processing allocates about ten times the input size in temporary arrays.
CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def row_ranks(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each value's zero-based descending rank in its row. Earlier values win ties."""
    ranks = np.empty(len(values), np.int64)
    ranks[np.lexsort((-values, offsets_to_row_indices(offsets)))] = ranges(
        0, np.diff(offsets)
    )
    return ranks


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each row's values as raw bytes to avoid per-element serialization in Spark."""
    offsets_buffer = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(
    blobs: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and row offsets of a binary or string array that contains no nulls."""
    blobs = blobs.cast(pa.large_binary())
    _, byte_offsets, data_buffer = blobs.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about `target_bytes` bytes in `column`."""
    for batch in batches:
        chunk_ids = np.cumsum(to_numpy(pc.binary_length(batch[column]))) // target_bytes
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Batches:
    """Concatenate consecutive batches until they reach `min_size`. The last may be smaller."""
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += size_fn(batch)
        if buffer_size >= min_size:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffer_size = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def releasing(task: Callable[..., Batches]) -> Callable[..., Batches]:
    """Wrap `task` to release unused Arrow memory afterwards, so idle workers do not retain it."""

    @wraps(task)
    def wrapper(*args) -> Batches:
        yield from task(*args)
        pa.default_memory_pool().release_unused()

    return wrapper
