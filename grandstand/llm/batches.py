"""Executor-side helpers shared by the corpus operators: Arrow batch splitting and array utilities."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given ``sizes``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal ``keys``, followed by the final end index."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose ``sizes`` sum to at most ``limit``, excluding each range's last item."""
    return pairwise(find_run_bounds(sizes_to_offsets(sizes)[:-1] // limit).tolist())


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``limit`` bytes in ``column``. Individual values are never split."""
    for batch in batches:
        for start, end in chunk_by_size(byte_lengths(batch[column]), limit):
            yield batch[start:end]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by the integer ``keys`` so that no group is split. Yield each batch with its group bounds."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = find_run_bounds(*[rows[key].to_numpy() for key in keys])
        pending = [rows[bounds[-2] :]]
        if len(bounds) > 2:
            yield rows[: bounds[-2]], bounds[:-1]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element of ``lists.flatten()``."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mix to unsigned 64-bit integers. The high bits are the best distributed."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair of rows in place (union-find).

    ``roots`` maps each row to the smallest row index in its set, both before and after the call.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_representatives(roots: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each row's representative: the member of its set that comes first in ``order``."""
    min_ranks = np.full(len(roots), len(roots))
    np.minimum.at(min_ranks, roots[order], np.arange(len(roots)))
    return order[min_ranks[roots]]
