"""Check that classifier scores depend only on document text and training labels."""

import pytest
from pyspark.sql import functions as F

from quadpulse.llm import queries


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, tiny_dir, tmp_path, query, label
):
    baseline_rows = query(spark, tiny_dir).collect()
    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in baseline_rows if row.held_out]
    )
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels, docs = (
        queries.read_table(spark, tiny_dir, name) for name in ("labels", "documents")
    )
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")

    scores = {row.doc_id: row.score for row in baseline_rows}
    new_scores = {
        row.doc_id: row.score for row in query(spark, str(tmp_path)).collect()
    }
    assert new_scores == pytest.approx(scores) and max(scores.values()) > 0.5 > min(
        scores.values()
    )
