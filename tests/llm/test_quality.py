import math
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from quadpulse.llm import quality, queries
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    table,
    with_conflicting_columns,
)


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, label int")


def test_text_statistics_match_hand_computed_values():
    _, row, _ = quality.text_statistics(
        pa.array(["before go", "Go go go\n42 | ahead. ", ""])
    )
    ratios = {
        "capitals": 1 / 11,
        "digits": 2 / 15,
        "symbols": 1 / 15,
        "letterless_words": 2 / 6,
        "short_words": 3 / 6,
        "sentence_ends": 1 / 6,
        "repeated_words": 2 / 6,
        "commonest_word": 2 / 6,
        "repeated_word_pairs": 1 / 6,
    }
    sizes = {"words": 7, "letters_per_word": 12 / 5, "words_per_line": 7 / 2}
    expected = {name: math.asin(ratio**0.5) for name, ratio in ratios.items()}
    expected |= {name: math.log(size) for name, size in sizes.items()}
    assert dict(zip(quality.STATISTICS, row)) == pytest.approx(expected)


def test_log_odds_match_gaussians_with_covariance_shrinkage():
    rng = np.random.default_rng(1)
    labels = (rng.random(300) < 0.7).astype(int)
    features = (rng.normal(size=(300, 4)) * (1 + labels[:, None])) @ rng.normal(
        size=(4, 4)
    )
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = class_covs[0] * (1 - labels.mean()) + class_covs[1] * labels.mean()

    def log_density(label):
        blended_cov = 0.75 * class_covs[label] + 0.25 * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(0.1 * blended_cov.diagonal() + 1e-4)
        centered = features - features[labels == label].mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        prior = (labels == label).sum() + 1
        return np.log(prior) - (distances + np.linalg.slogdet(covariance)[1]) / 2

    model = quality.fit_from_moments(quality.class_moments(features, labels), 0.25, 0.1)
    assert model.log_odds(features) == pytest.approx(log_density(1) - log_density(0))


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rng = Random(1)
    good = [generate_text(rng, rng.randint(30, 300)) for _ in range(40)]
    bad = [text.upper().replace(" ", "!! ") for text in good[:10]]
    bad += ["buy " * 9 * n for n in range(1, 11)]
    edge_cases = [
        (100 + n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 400_000)])
    ]
    rows = [*enumerate(good + bad), *edge_cases, (0, good[0]), (None, bad[0])]
    labels = [(n, int(n < 40)) for n in range(0, 60, 2)] + [
        (1, None),
        (None, 1),
        (3, 0),
        (3, 1),
    ]
    stats_df = quality.with_statistics(
        with_conflicting_columns(make_documents_with_ids(spark, rows), "label", "score")
    )
    stats_df = stats_df.drop("text").cache()
    scored_df = quality.with_scores(
        stats_df, quality.fit(stats_df, make_labels(spark, labels))
    )
    scores = [(row.doc_id, row.score) for row in scored_df.collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert len(set(scores)) == len(rows) - 1
    assert [dict(scores)[n] >= 0.5 for n in (*range(60), None)] == [True] * 40 + [
        False
    ] * 21


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    stats_df = quality.with_statistics(make_documents(spark, ["one text", None]))
    scored_df = quality.with_scores(
        stats_df, quality.fit(stats_df, make_labels(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([share, share])


def test_empty_input_returns_no_scores(spark):
    stats_df = quality.with_statistics(make_documents(spark, []))
    model = quality.fit(stats_df, make_labels(spark, [(1, 1)]))
    assert quality.with_scores(stats_df, model).collect() == []


def test_quality_query_is_accurate_on_held_out_fold(spark, sample_dir):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 5 == 0) for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows.values())
    held_out = [
        label
        for label in read_rows(sample_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [rows[label["doc_id"]].predicted == label["quality"] for label in held_out]
        )
        > 0.97
    )
