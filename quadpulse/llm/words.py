"""Split texts into dictionary-encoded words, so each distinct word is processed once per batch."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadpulse.llm.arrays import reduce_segments, positions_in_segment, splitmix64

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
# Matches a sentence-final word: terminal punctuation, optionally followed by quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*$"""


@dataclass(frozen=True)
class Words:
    """Texts split at the start of each whitespace run. A piece is a word plus leading whitespace.

    The split is lossless: joining the pieces restores a text. Trailing whitespace is its own piece.
    """

    vocabulary: pa.Array  # the distinct pieces
    codes: np.ndarray  # vocabulary index of every piece, across all texts
    bounds: np.ndarray  # offsets of each text's pieces in `codes`


def split_words(texts: pa.Array, whitespace: str = WHITESPACE) -> Words:
    data, text_offsets = to_utf8_buffer(texts)
    is_boundary = np.append(whitespace_start_mask(data, whitespace), True)
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = from_utf8_buffer(data, piece_offsets).dictionary_encode()
    codes = pieces.indices.to_numpy().astype(np.intp)
    return Words(pieces.dictionary, codes, np.searchsorted(piece_offsets, text_offsets))


def whitespace_start_mask(data: np.ndarray, whitespace: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a run of `whitespace` characters."""
    encoded = [character.encode() for character in whitespace]
    width_by_lead_byte = bytearray(256)
    for character in encoded:
        width_by_lead_byte[character[0]] = len(character)
    widths = np.frombuffer(data.tobytes().translate(width_by_lead_byte), np.uint8)
    is_space = widths == 1
    for width in {len(character) for character in encoded} - {1}:
        byte_idx = np.flatnonzero(widths[: 1 - width] == width)[:, None] + np.arange(
            width
        )
        is_space[
            byte_idx[np.isin(data[byte_idx].view(f"S{width}").ravel(), encoded)]
        ] = True
    is_space[1:] &= ~is_space[:-1]
    return is_space


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and each text's offsets. Expects no nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of `to_utf8_buffer`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def matches_regex(pieces: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(pieces, pattern).to_numpy(zero_copy_only=False)


def normalize_words(pieces: pa.Array) -> pa.Array:
    """Lowercase each piece and strip its leading whitespace."""
    return pc.utf8_lower(pc.utf8_ltrim(pieces, WHITESPACE))


def hash_pieces(pieces: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each piece that is stable across batches."""
    data, offsets = to_utf8_buffer(pieces)
    return splitmix64(
        reduce_segments(splitmix64(positions_in_segment(offsets) * 256 + data), offsets)
    )


class PieceCache:
    """A memory-bounded cache of an expensive function's result for each piece."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_string())
        self._values = function(self._pieces)

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        vocab_idx = pc.index_in(self._pieces, vocabulary).fill_null(-1).to_numpy()
        hit_idx = np.flatnonzero(vocab_idx >= 0)
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[hit_idx]] = hit_idx
        misses = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        self._values = pa.concat_arrays([self._values, self._function(misses)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        values = self._values.take(cache_idx)
        if self._pieces.nbytes + self._values.nbytes > self._max_bytes:
            # Frequent pieces tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._values = self._pieces[:half], self._values[:half]
        return values
