"""Hashing utilities and operations on ragged arrays, which are stored as flat values plus row offsets."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The three odd constants of the SplitMix64 generator.
HASH_MULTIPLIERS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(27)
    mixed *= HASH_MULTIPLIERS[2]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view whose element i is the `dtype` value starting at byte i."""
    return np.ndarray(
        data.size - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(is_non_empty), dtype)
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result for every element of that run."""
    return np.repeat(reduction.reduceat(values, offsets[:-1]), np.diff(offsets))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order. Ends are exclusive."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the spans, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) & 1 == 1, np.diff(boundaries))


def lookup_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return an Arrow binary array containing the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def batch_by_size[T](
    items: Iterable[T], target_size: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding once their total size reaches `target_size` or the input ends."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def first_seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize keys in order of appearance; return each key's code and the index of each code's first occurrence."""
    codes = pd.factorize(keys)[0]
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def preaggregate_counts(
    batches: Iterable[pa.RecordBatch], target_rows: int = 1_000_000
) -> Iterator[pa.RecordBatch]:
    """Sum the last column grouped by the first, about `target_rows` rows at a time, to reduce the task's output."""
    for batch_group in batch_by_size(batches, target_rows):
        combined = pa.concat_batches(batch_group)
        codes, first_indices = first_seen(combined.column(0).to_numpy())
        totals = np.bincount(codes, combined.columns[-1].to_numpy()).astype(np.int64)
        yield pa.record_batch(
            [*combined.take(first_indices).columns[:-1], totals],
            names=combined.schema.names,
        )
