"""Five-stage pipeline that cleans raw documents and assigns them to training batches.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of input tables used to
train the two classifiers. Each stage's output is written as Parquet to shared storage and read
back by the next, so losing an executor only requires recomputing its own tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.llm import jaccard_join, language, language_model, toxicity
from quadpulse.llm.line_dedup import drop_repeated_lines
from quadpulse.llm.packing import bucket_batches
from quadpulse.llm.queries import BYTE_TOKENIZER, read_documents, read_labels
from quadpulse.llm.token_counts import count_tokens
from quadpulse.llm.tokenizer_files import resolve_tokenizer_path
from quadpulse.session import build_session
from quadpulse.sources import folders
from quadpulse.sources.scratch import clear_scratch, scratch_folder
from quadpulse.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no confident match to a corpus language.

    Null and empty texts are dropped. All other rows pass through unchanged, including duplicates
    and rows with a null id or source.
    """
    return language.filter_by_language(
        docs, language_model.fit(read_documents(spark, sf_dir))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Other rows, including null and empty texts, are kept."""
    model = toxicity.fit(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    return toxicity.filter_non_toxic(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents, and recompute `n_chars`.

    Documents left with only whitespace are dropped. Other rows and columns are unchanged.
    """
    cleaned_df = drop_repeated_lines(docs, with_counts=False).where(
        F.col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates, and deduplicate rows.

    Rows with a null id or no words never match another row and are kept.
    """
    return jaccard_join.deduplicate_by_cluster(
        docs, jaccard_join.cluster_similar_documents(docs)
    )


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's sequences to a length bucket and batch. Empty texts get neither."""
    return bucket_batches(count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER)))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    If `output_dir` is set, each stage's output is saved there under the stage name. Otherwise it
    goes to a scratch table that is deleted once the next stage has read it.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}" if output_dir else scratch_folder(spark)
        with clear_scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir and not output_dir:
            folders.remove_if_owned(spark, previous_dir)
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--to", required=True, help="a new folder for the stages' tables"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.to)
