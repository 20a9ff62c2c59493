"""Executor-side helpers for ragged arrays, stored as flat NumPy ``values`` plus row boundary ``offsets``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants (all odd).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer, returning unsigned values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray, offsets: np.ndarray | int = 0) -> np.ndarray:
    """Return a mask of the values that start a row or differ from the previous value."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return is_run_start[:-1]


def filter_row_values(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter each row's values by ``mask`` and return the new values and offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def distinct_in_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    return filter_row_values(values, offsets, run_start_mask(values, offsets))


def isin_per_row(
    hashes: np.ndarray, offsets: np.ndarray, lists: pa.Array
) -> np.ndarray:
    """Return a mask of the hashes found in the corresponding row of ``lists``, an ``array<bigint>`` column."""
    list_values, list_offsets = from_list_array(lists)
    probe_keys, lookup_keys = (
        values.view(np.uint64)
        + np.repeat(mix64(np.arange(len(lists))), np.diff(row_offsets))
        for values, row_offsets in ((hashes, offsets), (list_values, list_offsets))
    )
    return pc.is_in(probe_keys, pa.array(lookup_keys)).to_numpy(zero_copy_only=False)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous row slices with a total size of at most ``budget``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound per-batch memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_budget(sizes, max_bytes):
            yield batch[row_slice]
    # Python workers are reused across tasks, so release freed memory that the allocators would otherwise retain.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def from_binary_array(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric array column, treating nulls as empty."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an ``array<bigint>`` column from 64-bit hashes."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), hashes.view(np.int64)
    )
