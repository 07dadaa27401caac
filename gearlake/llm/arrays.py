"""Vectorised steps on the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of some consecutive parts: its part, and its place in that part."""
    parts = np.repeat(np.arange(len(sizes)), sizes)
    return parts, np.arange(len(parts)) - sizes_to_offsets(sizes)[parts]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each item differs from the one before it in any key; the first one does."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by the number of items."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def iter_chunk_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut texts into stretches of about ``max_bytes``; a longer text stays whole."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    for start, end in pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // max_bytes)):
        yield slice(start, end)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with about ``max_bytes`` of ``column`` at most."""
    for batch in batches:
        yield from (
            batch[portion] for portion in iter_chunk_slices(batch[column], max_bytes)
        )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binaries in a row, and their offsets; null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_matrix(values: pa.Array) -> np.ndarray:
    """One or more binaries of equal length as the rows of a matrix."""
    return flatten_bytes(values)[0].reshape(len(values), -1)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data``, cut into values at the given item offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as binaries."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """``values``, cut into lists at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_sizes(values: pa.Array) -> np.ndarray:
    """The length of each list; null is empty."""
    return pc.list_value_length(values).fill_null(0).to_numpy()


def to_numpy(values: pa.Array) -> np.ndarray:
    """Numbers or booleans without nulls as a NumPy array."""
    return values.to_numpy(zero_copy_only=False)
