"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and its position within that row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and value of each element."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return (
        rows,
        np.arange(len(rows)) + (starts - lengths_to_offsets(lengths)[:-1])[rows],
    )


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in a flattened Arrow list array."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def find_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for each query key, returning the indices of matches in ``query_keys`` and in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys[:-1], query_keys)
    matches = (
        np.flatnonzero(sorted_keys[positions] == query_keys)
        if len(sorted_keys)
        else positions[:0]
    )
    return matches, positions[matches]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort uint64 keys and return them with their original indices.

    Sorting the keys' high bits, with the index packed into the low bits, is several times faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys << 64 - int(keys.max(initial=1)).bit_length()
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    keys = keys.take(order)
    fixup_order = (
        np.argsort(keys, kind="stable") if (keys[1:] < keys[:-1]).any() else slice(None)
    )
    return keys[fixup_order], order[fixup_order]


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct uint64 keys and the index of each input key among them."""
    keys, order = sort_with_indices(keys)
    is_first = np.ones(len(keys), bool)
    inverse = np.empty_like(order)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse[order] = np.cumsum(is_first) - 1
    return keys.compress(is_first), inverse


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and row offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of an Arrow string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
