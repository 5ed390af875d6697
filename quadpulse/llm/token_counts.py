"""Token counting with a batch-encoding Arrow UDF that returns only the counts.

Each Arrow batch is split into batches of roughly equal byte size. A text that crosses a batch
boundary is split at the start of a whitespace run, which no token spans. For the same reason a
batch's count is the sum over its words, so each distinct word is tokenized only once.
"""

import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quadpulse.llm import words
from quadpulse.llm.arrays import reduce_segments
from quadpulse.llm.tasks import CHUNK_BYTES, make_arrow_udf, sanitize_text
from quadpulse.llm.tokenizer_files import PROBE_TEXTS

# Candidate prefixes that simulate the text preceding a word. The empty prefix works unless the
# tokenizer treats the start of a text specially.
_ANCHORS = ("", "a")
# SentencePiece splits words only on spaces, which it represents as U+2581.
_SENTENCEPIECE_SPACES = " ▁"
_SEARCH_BYTES = 4096


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, batch_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns for the full `text`, without a shuffle.

    `tokenizer_path` is a Hugging Face tokenizers `.json` or a SentencePiece `.model` file, and is
    read only on the driver. Special tokens, truncation and padding are disabled. Raises ValueError
    if the tokenizer's tokens span a word and the whitespace after it.

    Null and empty texts count as 0, and very long texts are counted exactly. All rows are kept,
    including duplicates and rows without an id, and empty input gives empty output. Existing
    `n_bytes` and `n_tokens` columns are overwritten; other columns pass through.
    """
    path = Path(tokenizer_path)
    counter_args = path.read_bytes(), path.suffix == ".model", batch_bytes
    anchor = next(
        (a for a in _ANCHORS if _TokenCounter(*counter_args, a).splits_safely()), None
    )
    if anchor is None:
        raise ValueError(f"{path.name} has tokens that span the end of a word")
    spark = docs_df.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(
        _TokenCounter(*counter_args, anchor)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        # Each task has one core, so tokenizer threads would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return broadcast_counter.value.count(texts)

    token_count_udf = make_arrow_udf(spark, count_batch, "long")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs_df.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count_udf(sanitize_text())}
    )


def balanced_batches(
    texts: pa.Array, batch_bytes: int, whitespace: str = words.WHITESPACE
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield batches of similar byte size as (text fragments, row indices, start-of-text mask)."""
    data, offsets = words.to_utf8_buffer(texts)
    n_batches = -(-len(data) // batch_bytes)
    split_offsets = [0]
    for batch_number in range(1, n_batches + 1):
        if (target_offset := len(data) * batch_number // n_batches) > split_offsets[-1]:
            text_end = offsets[np.searchsorted(offsets, target_offset)]
            split_offsets.append(
                _find_split_boundary(data[:text_end], target_offset, whitespace)
            )
    for start, end in pairwise(split_offsets):
        fragment_offsets = np.unique(np.clip(offsets, start, end))
        row_idx = np.searchsorted(offsets, fragment_offsets[:-1], side="right") - 1
        yield words.from_utf8_buffer(data, fragment_offsets), row_idx, offsets[
            row_idx
        ] == fragment_offsets[:-1]


def _find_split_boundary(data: np.ndarray, min_offset: int, whitespace: str) -> int:
    """Return the first offset from `min_offset` that starts a whitespace run, or `len(data)`."""
    for start in range(min_offset, len(data), _SEARCH_BYTES):
        # Read one extra character on each side to tell whether a run starts inside the window.
        lookbehind = min(start, 4)
        is_run_start = words.whitespace_start_mask(
            data[start - lookbehind : start + _SEARCH_BYTES + 4], whitespace
        )
        if len(matches := np.flatnonzero(is_run_start[lookbehind:])):
            return start + matches[0]
    return len(data)


class _TokenCounter:
    """Serialized as the model's bytes. Each worker loads it once and caches per-word counts."""

    def __init__(
        self, model: bytes, is_sentencepiece: bool, batch_bytes: int, anchor: str
    ):
        self._model = model
        self._is_sentencepiece = is_sentencepiece
        self._spaces = _SENTENCEPIECE_SPACES if is_sentencepiece else words.WHITESPACE
        self._batch_bytes = batch_bytes
        self._anchor = anchor

    def count(self, texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for fragments, row_idx, is_text_start in balanced_batches(
            texts, self._batch_bytes, self._spaces
        ):
            batch = words.split_words(fragments, self._spaces)
            token_counts = self._remembered(batch.vocabulary).to_numpy()[batch.codes]
            first_idx = batch.bounds[:-1][is_text_start]
            first_pieces = batch.vocabulary.take(batch.codes[first_idx]).to_pylist()
            indented_idx = [
                i for i, piece in enumerate(first_pieces) if piece[0] in self._spaces
            ]
            token_counts[first_idx[indented_idx]] = self._lengths(
                [first_pieces[i] for i in indented_idx]
            )
            counts[row_idx] += reduce_segments(token_counts, batch.bounds)
        return pa.array(counts)

    def splits_safely(self) -> bool:
        return (
            self.count(pa.array(PROBE_TEXTS)).to_pylist()
            == self._lengths(list(PROBE_TEXTS)).tolist()
        )

    @cached_property
    def _encode_batch(self) -> Callable[[list[str]], list]:
        if self._is_sentencepiece:
            return SentencePieceProcessor(model_proto=self._model, num_threads=1).encode
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )

    @cached_property
    def _remembered(self) -> words.PieceCache:
        return words.PieceCache(self._lengths_inside_text)

    def _lengths_inside_text(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.to_pylist()
        has_leading_space = [text[0] in self._spaces for text in texts]
        anchored = [
            self._anchor + text if needs_anchor else text
            for needs_anchor, text in zip(has_leading_space, texts)
        ]
        anchor_lengths = np.array(has_leading_space, np.int32) * self._lengths(
            [self._anchor]
        )
        return pa.array(self._lengths(anchored) - anchor_lengths)

    def _lengths(self, texts: list[str], batch_size: int = 512) -> np.ndarray:
        """Count tokens for `batch_size` texts at a time, as even a one-word encoding takes 1 KB."""
        batches = (
            self._encode_batch(texts[i : i + batch_size])
            for i in range(0, len(texts), batch_size)
        )
        return np.array(
            [len(tokens) for batch in batches for tokens in batch], np.int32
        )
