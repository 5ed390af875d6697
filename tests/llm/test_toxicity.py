import math
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from quadpulse.llm import queries, toxicity
from tests.helpers import assert_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    table,
    with_conflicting_columns,
)

# Synthetic insults for testing.
INSULTS = ("zorgface", "zorgish", "phlewx")


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(1), []
    for doc_id in range(300):
        words = generate_text(rng, rng.randint(20, 150)).split()
        if doc_id % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    rows += [rows[0], (300, None), (301, ""), (None, "phlewx")]
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "label", "place"
    )
    return toxicity.fit(docs_df, make_labels(spark, labels), max_examples=150)


def test_locates_toxic_sentences_using_only_document_labels(spark, model):
    text = "Bako mí 😀 ruda. Ten PHLEWX, vo!\n\n  Sel da\nli (zorgface) gu\nMi ko."
    (row,) = toxicity.with_scores(make_documents(spark, [text]), model).collect()
    sentences = [text[span.start : span.end] for span in row.offending]
    assert sentences == ["Ten PHLEWX, vo!", "li (zorgface) gu"] and row.score > 0.9


def test_document_score_is_noisy_or_of_sentence_scores(model):
    (prediction,) = model.judge(
        pa.array(["Ba zorgish ko. Mi ru. Zorgling ten."]), 0
    ).to_pylist()
    non_toxic_prob = math.prod(
        1 - sentence["score"] for sentence in prediction["offending"]
    )
    assert len(prediction["offending"]) == 3
    assert 1 - prediction["score"] == pytest.approx(
        non_toxic_prob / (1 + math.exp(model.leak))
    )


def test_long_text_causes_no_false_positive_or_false_negative(model):
    text = generate_text(Random(2), 100_000)
    clean, toxic = (
        model.judge(pa.array([text, text + " Phlewx"]), 0.3).field("score").to_pylist()
    )
    assert clean < 0.3 < toxic


def test_scores_edge_case_rows_and_drops_only_toxic_ones(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "word"),
        (None, "ba ko"),
        (None, "ba phlewx"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "score", "offending"
    )
    scored = toxicity.with_scores(docs_df, model).collect()
    assert len(scored) == len(rows)
    assert [(row.score, row.offending) for row in scored if not row.text] == [
        (0, [])
    ] * 2
    assert_rows(
        toxicity.filter_non_toxic(docs_df, model),
        [(*row, *["clutter"] * 3) for row in rows[:-1]],
    )
    assert toxicity.with_scores(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    docs_df = make_documents(spark, ["ba phlewx"])
    assert (
        toxicity.filter_non_toxic(
            docs_df, toxicity.fit(docs_df, make_labels(spark, labels))
        ).count()
        == 1
    )


def test_toxicity_query_is_accurate_on_held_out_fold(spark, sample_dir):
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 4 == 2) for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows.values())
    held_out = [
        label
        for label in read_rows(sample_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    flagged = [
        [rows[x["doc_id"]].predicted for x in held_out if x["toxic"] == y]
        for y in (0, 1)
    ]
    assert np.mean(flagged[0]) < 0.03 and np.mean(flagged[1]) > 0.8
