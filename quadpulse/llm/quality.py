"""Document quality scoring with regularized quadratic discriminant analysis on text statistics.

Each class is a Gaussian over the transformed statistics. Its covariance is shrunk towards the
pooled covariance, and then towards its own diagonal (Friedman, "Regularized Discriminant
Analysis", 1989). Fitting needs only sums and sums of products, so it uses every labelled row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadpulse.llm import characters, words
from quadpulse.llm.arrays import (
    sizes_to_offsets,
    reduce_segments,
    segment_ids,
    matrix_to_list_array,
    run_offsets,
)
from quadpulse.llm.sides import binary_labels
from quadpulse.llm.tasks import sum_over_batches, make_arrow_udf, apply_text_udf

STATISTICS = (
    "words",
    "letters_per_word",
    "words_per_line",
    "capitals",
    "digits",
    "symbols",
    "letterless_words",
    "short_words",
    "sentence_ends",
    "repeated_words",
    "commonest_word",
    "repeated_word_pairs",
)
_CHARACTER_CLASSES = {
    "visible": r"\S",
    "letters": r"[\p{L}\p{M}]",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "symbols": r"""[^\s\p{L}\p{M}\p{N}.,'"’-]""",
    "line_ends": r"\n",
}
_SHORT_WORD_LENGTH = 3
# Keeps the covariance positive definite when a feature is constant.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Log priors, means and Cholesky factors of the covariances, indexed by class (0 or 1)."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self._log_density(features, 1) - self._log_density(features, 0)

    def _log_density(self, features: np.ndarray, label: int) -> np.ndarray:
        """Return the class's log prior plus its log density, up to a constant.

        Forward substitution with the Cholesky factor whitens the vectors, so their norms are the
        Mahalanobis distances.
        """
        factor = self.factors[label]
        whitened = (features - self.means[label]).T.copy()
        for row in range(len(factor)):
            whitened[row] /= factor[row, row]
            whitened[row + 1 :] -= factor[row + 1 :, row, None] * whitened[row]
        half_log_determinant = np.log(factor.diagonal()).sum()
        return self.log_priors[label] - half_log_determinant - sum(whitened**2) / 2


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` column with the transformed STATISTICS, computed over the full `text`.

    Null, empty and very long texts also get finite values, so they can be scored. All rows and
    other columns are preserved, including duplicates and null ids; an empty input stays empty.
    """
    spark = docs.sparkSession
    features = apply_text_udf(
        spark,
        lambda texts: matrix_to_list_array(text_statistics(texts)),
        "array<double>",
    )
    return docs.withColumn("statistics", features)


def fit(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.7,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit a model on the `statistics` of the documents with a `label` (1 for good, 0 for bad).

    `pooling` and `shrinkage` are the weights of the pooled covariance and of the diagonal. Null
    and conflicting labels are ignored, and documents are not deduplicated. If either class has no
    examples, the model scores every text with the smoothed fraction of good examples.
    """
    examples = features_df.select("doc_id", "statistics").join(
        binary_labels(labels), "doc_id"
    )

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        return class_moments(
            _statistics_matrix(batch["statistics"]), batch["label"].to_numpy()
        )

    dim = len(STATISTICS) + 1
    return fit_from_moments(
        sum_over_batches(examples, compute_moments, (2, dim, dim)), pooling, shrinkage
    )


def with_scores(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that each document is good.

    Identical texts get exactly the same score.
    """

    def predict_proba(features: pa.Array) -> pa.Array:
        return pa.array(
            np.exp(-np.logaddexp(0, -model.log_odds(_statistics_matrix(features))))
        )

    score_udf = make_arrow_udf(features_df.sparkSession, predict_proba, "double")
    return features_df.withColumn("score", score_udf("statistics"))


def class_moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each class's Gram matrix. A leading column of ones adds the count and feature sums."""
    rows = np.column_stack([np.ones(len(features)), features])
    return np.array(
        [rows[labels == label].T @ rows[labels == label] for label in (0, 1)]
    )


def fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, :1, :1]
    identity = np.eye(moments.shape[1] - 1)
    log_priors = np.log((counts.ravel() + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            log_priors, np.zeros((2, len(identity))), np.array([identity] * 2)
        )
    means = moments[:, :1, 1:] / counts
    scatters = moments[:, 1:, 1:] - counts * means * means.transpose(0, 2, 1)
    pooled = (1 - pooling) * scatters / counts + pooling * scatters.sum(
        axis=0
    ) / counts.sum()
    covariances = (1 - shrinkage) * pooled + (
        shrinkage * pooled + _MIN_VARIANCE
    ) * identity
    return QualityModel(log_priors, means[:, 0], np.linalg.cholesky(covariances))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute STATISTICS per text, with a log transform for sizes and arcsine-sqrt for ratios."""
    batch = words.split_words(texts)
    code_points, offsets = characters.to_code_points(batch.vocabulary)
    char_counts = {
        name: reduce_segments(
            characters.matches_char_class(code_points, character_class), offsets
        )
        for name, character_class in _CHARACTER_CLASSES.items()
    }
    is_word = (char_counts["visible"] > 0)[batch.codes]
    codes = batch.codes[is_word]
    word_offsets = sizes_to_offsets(reduce_segments(is_word, batch.bounds))

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return reduce_segments(values[codes], word_offsets)

    def arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))

    num_words = np.diff(word_offsets)
    lengths = char_counts["letters"]
    num_visible = sum_by_text(char_counts["visible"])
    num_letters = sum_by_text(lengths)
    word_ids = (
        words.normalize_words(batch.vocabulary)
        .dictionary_encode()
        .indices.to_numpy()[codes]
    )
    distinct_words, mode_counts = _distinct_and_mode_counts(word_ids, word_offsets)
    prev_ids = np.roll(word_ids, 1).astype(np.int64)
    prev_ids[word_offsets[:-1][num_words > 0]] = -1
    bigram_ids = pa.array((prev_ids << 32) | word_ids).dictionary_encode().indices
    distinct_bigrams, _ = _distinct_and_mode_counts(bigram_ids.to_numpy(), word_offsets)
    features = {
        "words": np.log1p(num_words),
        "letters_per_word": np.log((num_letters + 1) / (sum_by_text(lengths > 0) + 1)),
        "words_per_line": np.log(
            (num_words + 1) / (sum_by_text(char_counts["line_ends"]) + 1)
        ),
        "capitals": arcsine_ratio(sum_by_text(char_counts["capitals"]), num_letters),
        "digits": arcsine_ratio(sum_by_text(char_counts["digits"]), num_visible),
        "symbols": arcsine_ratio(sum_by_text(char_counts["symbols"]), num_visible),
        "letterless_words": arcsine_ratio(sum_by_text(lengths == 0), num_words),
        "short_words": arcsine_ratio(
            sum_by_text((lengths > 0) & (lengths <= _SHORT_WORD_LENGTH)), num_words
        ),
        "sentence_ends": arcsine_ratio(
            sum_by_text(
                words.matches_regex(batch.vocabulary, words.SENTENCE_END_PATTERN)
            ),
            num_words,
        ),
        "repeated_words": arcsine_ratio(num_words - distinct_words, num_words),
        "commonest_word": arcsine_ratio(np.maximum(mode_counts - 1, 0), num_words),
        "repeated_word_pairs": arcsine_ratio(num_words - distinct_bigrams, num_words),
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _distinct_and_mode_counts(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's number of distinct ids and the count of its most frequent id."""
    runs = run_offsets(np.sort((segment_ids(offsets) << 32) | ids))
    segment_runs = np.searchsorted(runs, offsets)
    return np.diff(segment_runs), reduce_segments(
        np.diff(runs), segment_runs, np.maximum
    )


def _statistics_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(STATISTICS))
