"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences, and is toxic if any sentence is. A logistic model over words and
word prefixes assigns each sentence a probability, and these are combined with noisy-OR:

    P(toxic) = 1 - (1 - leak) (1 - p1) (1 - p2) ...

Training uses only document-level labels but must attribute them to sentences, which lets the model
identify toxic sentences at inference time. The leak term absorbs labels that no sentence explains;
spreading them evenly over all sentences would make every long document look toxic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.llm import characters, words
from quadpulse.llm.arrays import (
    sizes_to_offsets,
    reduce_segments,
    to_list_array,
    segment_ids,
    positions_in_segment,
    splitmix64,
    concat_ranges,
)
from quadpulse.llm.sides import binary_labels
from quadpulse.llm.tasks import (
    Batches,
    apply_text_udf,
    map_batches,
    text_chunk_slices,
    sanitize_text,
)
from quadpulse.sources.scratch import write_scratch_table

_RESULT_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"
_STEM_LENGTHS = (4, 8)
# Critical value of the G statistic at p = 0.001. Weaker features would only let the model overfit
# to individual documents.
_MIN_G_STATISTIC = 10.83
_STEPS, _LEARNING_RATE = 400, 0.3
_MIN_LOG_ODDS = -16.0
# The bias cap is annealed to this value, at which 50,000 featureless sentences still score as clean.
_MAX_BIAS = -12.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's log odds are `bias` plus its feature weights. `leak` is also in log odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        """Return each text's `score` and the spans of its `offending` sentences."""
        bags = SentenceBags(texts)
        sentence_idx, feature_idx = bags.occurrences(self.features)
        hazards = _hazards(
            self.bias, self.weights[feature_idx], sentence_idx, bags.bounds[-1]
        )
        offending_idx = np.flatnonzero(-np.expm1(-hazards) >= min_sentence_score)
        spans = pa.StructArray.from_arrays(
            [*bags.locate(offending_idx), -np.expm1(-hazards[offending_idx])],
            ["start", "end", "score"],
        )
        spans_by_text = to_list_array(
            spans, np.searchsorted(offending_idx, bags.bounds)
        )
        leak_hazards = np.logaddexp(0, self.leak) * (np.diff(bags.bounds) > 0)
        scores = -np.expm1(-(reduce_segments(hazards, bags.bounds) + leak_hazards))
        return pa.StructArray.from_arrays(
            [scores, spans_by_text], ["score", "offending"]
        )


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 5_000,
    max_features: int = 2_000,
    l1_penalty: float = 0.3,
) -> ToxicityModel:
    """Train on the full text of documents that have a `label` (1 for toxic, 0 for clean).

    Up to `max_examples` documents per class are sampled by id hash and reweighted to the true
    class sizes. Spark selects the `max_features` features most associated with toxic documents
    and converts each text to their occurrence indices, which the optimizer runs on. Weights are
    non-negative, so no amount of harmless text can offset a toxic sentence, and `l1_penalty`
    drives most of them to zero.

    Null and conflicting labels are ignored. Documents are deduplicated by id, keeping the
    lexicographically greatest text. Without toxic examples the model flags nothing.
    """
    valid_labels_df = write_scratch_table(
        binary_labels(labels_df).join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    clean_df, toxic_df = (
        valid_labels_df.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    examples_df = write_scratch_table(
        docs_df.select("doc_id", "text")
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"), "label")
        .agg(F.max(sanitize_text()).alias("text"))
    )
    class_sizes = np.zeros(2)
    for label, size in valid_labels_df.groupBy("label").count().collect():
        class_sizes[label] = size
    sample_sizes = np.clip(class_sizes, 1, max_examples)
    features = _select_toxic_features(examples_df, sample_sizes, max_features)

    def featurize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                yield featurize_examples(batch[chunk], features)

    schema = "doc_id long, label int, n_sentences long, sentences array<int>, features array<int>"
    featurized = (
        map_batches(examples_df, featurize_batches, schema).toArrow().sort_by("doc_id")
    )
    return fit_noisy_or(featurized, features, class_sizes / sample_sizes, l1_penalty)


def with_scores(
    docs_df: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.3
) -> DataFrame:
    """Add the toxicity `score` and `offending` sentences of each text, without a shuffle.

    Sentences end at terminal punctuation or a newline. Those scoring at least `min_sentence_score`
    are listed with `start`, `end` (zero-based code points, end exclusive) and their own `score`.

    Null and empty texts score 0, and long texts are not truncated. All rows are kept, including
    duplicates and rows without an id, and empty input gives empty output. Existing `score` and
    `offending` columns are overwritten; other columns pass through.
    """
    spark = docs_df.sparkSession
    prediction = apply_text_udf(
        spark, lambda texts: model.judge(texts, min_sentence_score), _RESULT_SCHEMA
    )
    return docs_df.withColumns(
        {"score": prediction["score"], "offending": prediction["offending"]}
    )


def filter_non_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, with their columns unchanged."""
    score = apply_text_udf(
        docs_df.sparkSession,
        lambda texts: model.judge(texts, 1.0).field("score"),
        "double",
    )
    return docs_df.where(score < threshold)


class SentenceBags:
    """Texts represented as bags of sentences. `bounds` holds each text's sentence offsets."""

    def __init__(self, texts: pa.Array):
        self._words = batch = words.split_words(texts)
        is_boundary = np.append(
            words.matches_regex(batch.vocabulary, r"\n\s*\S")[batch.codes], True
        )
        is_boundary[1:] |= words.matches_regex(
            batch.vocabulary, words.SENTENCE_END_PATTERN
        )[batch.codes]
        is_boundary[batch.bounds] = True
        self._sentence_bounds = np.flatnonzero(is_boundary)
        self.bounds = np.searchsorted(self._sentence_bounds, batch.bounds)
        self._features, self._feature_bounds = _word_features(batch.vocabulary)

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and the index into `features` of each feature occurrence."""
        feature_idx = (
            pc.index_in(self._features, pa.array(features)).fill_null(-1).to_numpy()
        )
        offsets = sizes_to_offsets(
            reduce_segments(feature_idx >= 0, self._feature_bounds)
        )
        match_idx = np.flatnonzero(np.diff(offsets)[self._words.codes])
        codes = self._words.codes[match_idx]
        sizes = np.diff(offsets)[codes]
        sentence_idx = (
            np.searchsorted(self._sentence_bounds, match_idx, side="right") - 1
        )
        return (
            np.repeat(sentence_idx, sizes),
            feature_idx[feature_idx >= 0][concat_ranges(offsets[codes], sizes)],
        )

    def feature_counts(self, labels: np.ndarray) -> pa.Table:
        """Count each `feature` in `clean` and `toxic` texts, deduplicating words within a text."""
        vocab_size = len(self._words.vocabulary)
        pairs = pc.unique(
            segment_ids(self._words.bounds) * vocab_size + self._words.codes
        ).to_numpy()
        text_idx, codes = np.divmod(pairs, max(vocab_size, 1))
        clean_counts, toxic_counts = (
            np.bincount(codes[labels[text_idx] == label], minlength=vocab_size)[
                segment_ids(self._feature_bounds)
            ]
            for label in (0, 1)
        )
        counts = pa.table(
            {"feature": self._features, "clean": clean_counts, "toxic": toxic_counts}
        )
        by_feature = counts.group_by("feature", use_threads=False)
        sums = by_feature.aggregate([("clean", "sum"), ("toxic", "sum")])
        return sums.rename_columns({"clean_sum": "clean", "toxic_sum": "toxic"})

    def locate(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each given sentence within its text."""
        batch = self._words
        offsets = sizes_to_offsets(
            pc.utf8_length(batch.vocabulary).to_numpy()[batch.codes]
        )
        start_idx = self._sentence_bounds[sentence_idx]
        end_idx = self._sentence_bounds[sentence_idx + 1]
        first_words = pc.utf8_ltrim(
            batch.vocabulary.take(batch.codes[start_idx]), words.WHITESPACE
        )
        text_starts = offsets[
            batch.bounds[np.searchsorted(self.bounds, sentence_idx, side="right") - 1]
        ]
        starts = offsets[start_idx + 1] - pc.utf8_length(first_words).to_numpy()
        return starts - text_starts, offsets[end_idx] - text_starts


def featurize_examples(
    examples: pa.RecordBatch, features: np.ndarray
) -> pa.RecordBatch:
    """Convert labeled texts to sentence counts and (sentence, feature) occurrence indices."""
    bags = SentenceBags(examples["text"])
    sentence_idx, feature_idx = bags.occurrences(features)
    offsets = np.searchsorted(sentence_idx, bags.bounds)
    local_sentence_idx = sentence_idx - bags.bounds[segment_ids(offsets)]
    return pa.record_batch(
        {
            "doc_id": examples["doc_id"],
            "label": examples["label"],
            "n_sentences": np.diff(bags.bounds),
            "sentences": to_list_array(local_sentence_idx.astype(np.int32), offsets),
            "features": to_list_array(feature_idx, offsets),
        }
    )


def fit_noisy_or(
    featurized: pa.Table,
    features: np.ndarray,
    class_weights: np.ndarray,
    l1_penalty: float,
) -> ToxicityModel:
    """Maximize the noisy-OR likelihood of the document labels using projected Adam.

    Featureless sentences all have the same probability, so only their count is needed.
    """
    labels = featurized["label"].to_numpy()
    n_sentences = featurized["n_sentences"].to_numpy()
    feature_idx, local_idx = (
        pc.list_flatten(featurized[c]).to_numpy() for c in ("features", "sentences")
    )
    offsets = sizes_to_offsets(n_sentences)
    global_idx = local_idx + np.repeat(
        offsets[:-1], pc.list_value_length(featurized["features"]).to_numpy()
    )
    matched_sentences, sentence_idx = np.unique(global_idx, return_inverse=True)
    text_idx = np.searchsorted(offsets, matched_sentences, side="right") - 1
    n_featureless = n_sentences - np.bincount(text_idx, minlength=len(n_sentences))
    sample_weights = class_weights[labels] / max(class_weights[1], 1)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        """Return the loss gradient at `params`, laid out as [bias, leak, *weights]."""
        base_hazard, leak_hazard = np.logaddexp(0, params[:2])
        hazards = _hazards(
            params[0], params[2:][feature_idx], sentence_idx, len(matched_sentences)
        )
        totals = (
            leak_hazard
            + n_featureless * base_hazard
            + np.bincount(text_idx, hazards, len(n_sentences))
        ).clip(max=50)
        text_grad = sample_weights * np.where(labels == 1, -1 / np.expm1(totals), 1)
        sentence_grad = text_grad[text_idx] * -np.expm1(-hazards)
        bias_grad = sentence_grad.sum() - np.expm1(-base_hazard) * (
            text_grad @ n_featureless
        )
        weight_grad = (
            np.bincount(feature_idx, sentence_grad[sentence_idx], len(features))
            + l1_penalty
        )
        return np.append(
            [bias_grad, -np.expm1(-leak_hazard) * text_grad.sum()], weight_grad
        )

    lower_bounds = np.append([_MIN_LOG_ODDS] * 2, np.zeros(len(features)))
    params, (moment1, moment2) = lower_bounds.copy(), np.zeros((2, len(lower_bounds)))
    if labels.any():
        # Initialize the bias from the per-sentence base rate of toxic labels.
        params[0] = np.log(sample_weights @ labels / (sample_weights @ n_sentences + 1))
    bias_caps = np.interp(range(_STEPS), (0, _STEPS / 2), (params[0], _MAX_BIAS))
    for step, bias_cap in enumerate(bias_caps, start=1):
        grad = compute_gradient(params)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params - _LEARNING_RATE * (1 - step / (_STEPS + 1)) * update, lower_bounds
        )
        params[0] = min(params[0], bias_cap)
    is_nonzero = params[2:] > 0
    return ToxicityModel(features[is_nonzero], params[2:][is_nonzero], *params[:2])


def _select_toxic_features(
    examples_df: DataFrame, sample_sizes: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic texts, by G statistic."""

    def count_features(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                labels = batch["label"][chunk].to_numpy()
                yield from SentenceBags(batch["text"][chunk]).feature_counts(
                    labels
                ).to_batches()

    counts_df = (
        map_batches(examples_df, count_features, "feature long, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean = F.col("clean")
    toxic = F.col("toxic")
    base_rate = sample_sizes[1] / sample_sizes.sum()
    toxic_rate = (toxic + 0.5) / (clean + toxic + 1)
    g_statistic = 2 * (
        toxic * F.log(toxic_rate / base_rate)
        + clean * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    is_overrepresented = toxic / sample_sizes[1] >= 4 * clean / sample_sizes[0]
    candidates_df = counts_df.where(
        is_overrepresented & (g_statistic > _MIN_G_STATISTIC)
    )
    top_features_df = candidates_df.orderBy(g_statistic.desc(), "feature").limit(
        max_features
    )
    return np.array(sorted(row.feature for row in top_features_df.collect()), np.int64)


def _hazards(
    bias: float, weights: np.ndarray, sentence_idx: np.ndarray, n_sentences: int
) -> np.ndarray:
    """Return -log(1 - p) for each sentence. These terms are additive under noisy-OR."""
    return np.logaddexp(0, bias + np.bincount(sentence_idx, weights, n_sentences))


def _word_features(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each run of letters and its prefixes, and each piece's offsets into them."""
    code_points, piece_offsets = characters.normalize_letters(pieces)
    is_word_end = code_points == characters.SPACE_CODE_POINT
    word_offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
    lengths = positions_in_segment(word_offsets) + 1
    prefix_sums = np.append(
        np.uint64(0), splitmix64((lengths << 21) | code_points).cumsum()
    )
    is_stem = (lengths >= _STEM_LENGTHS[0]) & (lengths <= _STEM_LENGTHS[1])
    end_idx = np.flatnonzero(is_stem | (is_word_end & (lengths > 1)))
    features = prefix_sums[end_idx + 1] - prefix_sums[end_idx + 1 - lengths[end_idx]]
    return features.view(np.int64), np.searchsorted(end_idx, piece_offsets)
