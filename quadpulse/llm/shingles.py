"""Hashed word shingle sets, MinHash signatures and exact set intersection sizes for texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadpulse.llm import words
from quadpulse.llm.arrays import (
    sizes_to_offsets,
    reduce_segments,
    iter_pairs_in_runs,
    iter_row_blocks,
    run_offsets,
    splitmix64,
    concat_ranges,
)
from quadpulse.llm.tasks import chunk_slices

SIGNATURE_LENGTH = 128

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_SHINGLES = 1 << 16
# Shingles in more than this fraction of a tile's sets are counted by matrix multiplication.
_COMMON_SHARE = 1 / 24


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's `width`-word shingles, and their offsets.

    Words are split on whitespace and lowercased. A text shorter than `width` is a single shingle.
    """
    batch = words.split_words(texts)
    normalized = words.normalize_words(batch.vocabulary)
    is_word = (pc.binary_length(normalized).to_numpy() > 0)[batch.codes]
    counts = reduce_segments(is_word, batch.bounds)
    # Zero-pad each text so that its shingles do not span into the next text.
    starts = sizes_to_offsets(counts + width)
    hashes = np.zeros(starts[-1] + width, np.uint64)
    hashes[concat_ranges(starts[:-1], counts)] = words.hash_pieces(normalized)[
        batch.codes[is_word]
    ]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift, factor in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
        window_hashes += hashes[shift : shift + starts[-1]] * factor

    sizes = np.maximum(counts - width + 1, counts > 0)
    shingles = splitmix64(window_hashes[concat_ranges(starts[:-1], sizes)])
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(
        reduce_segments(is_first[:-1], offsets)
    )


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash under SIGNATURE_LENGTH permutations, keeping 16 bits of each."""
    factors = (splitmix64(np.arange(SIGNATURE_LENGTH)) | np.uint64(1)).astype(np.uint32)
    min_hashes = np.zeros((SIGNATURE_LENGTH, len(offsets) - 1), np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    for chunk in chunk_slices(np.diff(offsets)[non_empty], _CACHED_SHINGLES):
        set_ids = non_empty[chunk]
        values = shingles[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]].astype(
            np.uint32
        )
        starts = offsets[set_ids] - offsets[set_ids[0]]
        permuted = np.empty_like(values)
        for row, factor in zip(min_hashes, factors):
            row[set_ids] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
    return min_hashes.T.astype(np.uint16, order="C")


def intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute exact pairwise intersection sizes for two identical or adjacent ranges of sets."""
    num_sets = right.stop - left.start
    shift = right.start - left.start
    sizes = np.zeros((left.stop - left.start, num_sets - shift), np.int64)
    values = shingles[offsets[left.start] : offsets[right.stop]]
    order = np.argsort(values)
    set_ids = np.repeat(
        np.arange(num_sets), np.diff(offsets[left.start : right.stop + 1])
    )[order]
    runs = run_offsets(values[order])
    frequency = np.diff(runs)

    is_common = frequency > max(num_sets * _COMMON_SHARE, 1)
    common = np.flatnonzero(is_common)
    for block in iter_row_blocks(len(common), num_sets):
        shingle_ids = common[block]
        incidence = np.zeros((num_sets, len(shingle_ids)), np.float32)
        columns = np.repeat(np.arange(len(shingle_ids)), frequency[shingle_ids])
        incidence[
            set_ids[concat_ranges(runs[shingle_ids], frequency[shingle_ids])], columns
        ] = 1
        sizes += (incidence[: len(sizes)] @ incidence[shift:].T).astype(np.int64)

    if len(rare := np.flatnonzero((frequency > 1) & ~is_common)):
        set_ids = set_ids[concat_ranges(runs[rare], frequency[rare])]
        for first, second in iter_pairs_in_runs(np.repeat(rare, frequency[rare])):
            set_pairs = set_ids[first], set_ids[second]
            left_idx = np.minimum(*set_pairs)
            right_idx = np.maximum(*set_pairs) - shift
            in_tile = (left_idx < len(sizes)) & (right_idx >= 0)
            np.add.at(
                sizes.ravel(), (left_idx * sizes.shape[1] + right_idx)[in_tile], 1
            )
    return sizes
