"""Naive Bayes language classifier over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.literals import array_literal
from quadpulse.llm import characters
from quadpulse.llm.arrays import reduce_segments
from quadpulse.llm.sides import uniform
from quadpulse.llm.tasks import sum_over_batches, text_chunk_slices, sanitize_text

UNKNOWN_LANGUAGE = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 4)
_FEATURE_BITS = 16
# Assumed fraction of foreign n-grams in any language, such as names, quotations and noise.
_FOREIGN_NGRAM_RATE = 0.002
# N-grams overlap, so each character is counted this many times.
_NGRAM_OVERLAP = sum(_NGRAM_ORDERS)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted n-gram weights for a set of languages.

    `languages` starts with `UNKNOWN_LANGUAGE`, a baseline in which all n-grams are equally likely.
    `log_ratios` holds each feature's log-likelihood ratio against it for each other language.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihoods relative to `UNKNOWN_LANGUAGE`, and its letter count."""
        code_points, offsets = characters.normalize_letters(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        for features in _features(code_points, offsets):
            for lang_index, log_ratios in enumerate(self.log_ratios, start=1):
                scores[:, lang_index] += reduce_segments(
                    log_ratios.take(features), offsets
                )
        letter_counts = reduce_segments(
            code_points != characters.SPACE_CODE_POINT, offsets
        )
        return scores * (letter_counts > 0)[:, None] / _NGRAM_OVERLAP, letter_counts


def fit(docs: DataFrame, max_examples: int = 5_000) -> LanguageModel:
    """Train on full texts labelled with `lang`, sampling up to about `max_examples` per language.

    Rows with a null, empty or "und" language or no text are ignored, and duplicate rows count each
    time. With no training examples, the model contains only `UNKNOWN_LANGUAGE`.
    """
    labelled = docs.where(~F.col("lang").isin("", UNKNOWN_LANGUAGE))
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    lang_index = language_index(languages, F.col("lang"))
    sample_fractions = array_literal(
        [max_examples / doc_counts[name] for name in languages], "double"
    )
    sampled = labelled.where(uniform("doc_id") < F.get(sample_fractions, lang_index))
    training_df = sampled.select(lang_index.alias("language"), sanitize_text())
    shape = len(languages), 1 << _FEATURE_BITS

    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(shape)
        for rows in text_chunk_slices(batch["text"]):
            code_points, offsets = characters.normalize_letters(batch["text"][rows])
            row_starts = np.repeat(
                batch["language"][rows].to_numpy() * shape[1], np.diff(offsets)
            )
            for features in _features(code_points, offsets):
                np.add.at(
                    counts.ravel(), np.delete(row_starts + features, offsets[:-1]), 1.0
                )
        return counts

    counts = sum_over_batches(training_df, count_features, shape)
    ratio_to_uniform = (
        counts * shape[1] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    log_ratios = np.log(
        (1 - _FOREIGN_NGRAM_RATE) * ratio_to_uniform + _FOREIGN_NGRAM_RATE
    )
    neutral_weights = np.zeros((len(languages), 1))
    return LanguageModel(
        (UNKNOWN_LANGUAGE, *languages),
        np.hstack([log_ratios, neutral_weights], dtype=np.float32),
    )


def language_index(languages: list[str] | tuple[str, ...], language: Column) -> Column:
    """Return the zero-based index of `language` in `languages`, or -1 if it is absent or null."""
    position = F.array_position(array_literal(languages, "string"), language)
    return (F.coalesce(position, F.lit(0)) - 1).cast("int")


def _features(code_points: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each n-gram order, the hash of the n-gram ending at each character.

    A text's leading space carries no signal, so it maps to a neutral feature at the last index.
    """
    hashes = np.zeros(len(code_points), np.uint32)
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        hashes = np.roll(hashes, 1)
        hashes[offsets[:-1]] = 0
        hashes += code_points
        hashes *= np.uint32(0x9E3779B1)
        if order in _NGRAM_ORDERS:
            features = (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)
            features[offsets[:-1]] = 1 << _FEATURE_BITS
            yield features
