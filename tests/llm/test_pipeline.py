from random import Random

import pytest

import corpus_pipeline
from quadpulse.sources.scratch import write_scratch_table
from tests.llm.corpus import generate_text, table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write clean documents 0-79, followed by test cases for each stage. The toxic term is synthetic."""
    rng = Random(1)
    directory = tmp_path_factory.mktemp("corpus")
    footer = generate_text(rng, 60)
    texts = {n: generate_text(rng, 100) + f"\n{footer}" * (n < 20) for n in range(80)}
    texts |= {
        100: None,
        101: "",
        102: "12 345 | 6",
        103: "Это выдуманный текст на другом языке",
    }
    texts |= {
        n: f"{generate_text(rng, 40)} Zorgface {generate_text(rng, 40)}"
        for n in range(200, 220)
    }
    texts |= {300: footer.upper(), 400: texts[30], 401: texts[31] + " Bako mi."}
    texts |= {402: texts[0].split("\n")[0]}
    rows = [
        (n, text, "xx", "site", len(text or ""))
        for n, text in texts.items()
        if n != 103
    ]
    rows += [
        rows[40],
        (103, texts[103], None, None, None),
        (None, generate_text(rng, 50), *[None] * 3),
    ]
    with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "score", "n_lines", "kept", "url"
    ).write.parquet(f"{directory}/documents.parquet")
    labels = [(n, int(n >= 200)) for n in (*range(0, 80, 2), *range(200, 215))]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    schema, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, write_scratch_table(stage(spark, docs, corpus_dir))
        assert docs.dtypes == schema
        dropped_ids[name] = {r.doc_id for r in input_docs.collect()} - {
            r.doc_id for r in docs.collect()
        }
    assert dropped_ids == {
        "language_id": {100, 101, 102, 103},
        "toxicity": set(range(200, 220)),
        "line_dedup": {300},
        "jaccard_join": {400, 401, 402},
    }
    rows = docs.collect()
    assert len(rows) == 81
    assert all("\n" not in row.text and row.n_chars == len(row.text) for row in rows)


def test_run_plans_batches_for_retained_documents(spark, corpus_dir):
    plan = corpus_pipeline.run(spark, corpus_dir).collect()
    assert len(plan) == 81 and {row.doc_id for row in plan} == {*range(80), None}
    assert all(row.batch_id is not None for row in plan)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), corpus_dir).collect() == []
