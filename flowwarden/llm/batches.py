"""Helpers to process Arrow batches as flat NumPy buffers, in chunks that limit task memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 1 << 20
# Spark's default batches hold up to 64 MB and are copied several times by Python and the JVM (off-heap).
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)}


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with at most ``size`` bytes of ``column`` each, excluding the last row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(lengths, size):
            yield batch.slice(start, end - start)


def split_ranges_by_size(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose ``lengths`` sum to roughly ``size``."""
    return pairwise(
        [
            *np.flatnonzero(mark_run_starts(lengths_to_offsets(lengths)[:-1] // size)),
            len(lengths),
        ]
    )


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``; the inverse of `get_data_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_binary_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive indexes in ``bounds``."""
    data, offsets = get_data_and_offsets(values)
    return cut(data, offsets[bounds])


def interleave(left: pa.Array, right: pa.Array, right_mask: np.ndarray) -> pa.Array:
    """Merge two arrays, preserving their order and taking from ``right`` where the mask is true."""
    indices = (
        np.where(right_mask, len(left) + np.cumsum(right_mask), np.cumsum(~right_mask))
        - 1
    )
    return pa.concat_arrays([left, right.cast(left.type)]).take(indices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-item ``counts`` into each element's parent index and position in that parent."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
