"""NumPy helpers for ragged arrays, stored as flat values and `offsets` that delimit segments."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK_VALUES = 1 << 21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with `ufunc`. Empty segments yield zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty])
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into blocks small enough to fit in memory."""
    rows_per_block = max(_BLOCK_VALUES // max(num_columns, 1), 1)
    return (
        slice(start, start + rows_per_block)
        for start in range(0, num_rows, rows_per_block)
    )


def iter_pairs_in_runs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs within runs of equal keys, in batches of at most `len(keys)`."""
    offsets = run_offsets(keys)
    left = np.arange(len(keys))
    remaining_in_run = np.repeat(offsets[1:], np.diff(offsets)) - left - 1
    for gap in range(1, remaining_in_run.max(initial=0) + 1):
        left = left[remaining_in_run[left] >= gap]
        yield left, left + gap


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place, rooting each component at its lowest index."""
    while len(left):
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left, right = (
            np.minimum(left, right)[roots_differ],
            np.maximum(left, right)[roots_differ],
        )
        np.minimum.at(roots, right, left)
        while len(left) and not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
