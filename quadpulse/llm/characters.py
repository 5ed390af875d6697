"""Vectorised text operations on arrays of Unicode code points."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quadpulse.llm.arrays import sizes_to_offsets, reduce_segments
from quadpulse.llm.words import to_utf8_buffer

SPACE_CODE_POINT = ord(" ")
# All letters, digits and punctuation marks are in the first four Unicode planes.
_TABLE_SIZE = 0x40000


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and the offsets that delimit each text."""
    joined = to_utf8_buffer(texts)[0].tobytes().decode()
    return _str_to_code_points(joined), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def matches_char_class(code_points: np.ndarray, character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points that match a regex character class."""
    return _char_class_mask(character_class).take(code_points, mode="clip")


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lowercase words separated and surrounded by single spaces.

    Returns the code points and the offsets that delimit each text.
    """
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    code_points = _lowercase_table().take(code_points, mode="clip")
    keep_mask = code_points != SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], sizes_to_offsets(reduce_segments(keep_mask, offsets))


def _str_to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _char_class_mask(character_class: str) -> np.ndarray:
    all_chars = (
        np.arange(_TABLE_SIZE, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(_TABLE_SIZE, bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


@cache
def _lowercase_table() -> np.ndarray:
    table = np.where(
        _char_class_mask(r"[\p{L}\p{M}]"), np.arange(_TABLE_SIZE), SPACE_CODE_POINT
    ).astype(np.uint32)
    uppercase = np.flatnonzero(_char_class_mask(r"[\p{Lu}\p{Lt}]"))
    table[uppercase] = _str_to_code_points(
        "".join(chr(code_point).lower()[0] for code_point in uppercase)
    )
    return table
