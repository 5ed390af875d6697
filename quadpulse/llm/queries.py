"""Predefined corpus queries over a directory of `<table>.parquet` inputs.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.llm import bpe, language, language_model, neighbours, quality, toxicity
from quadpulse.llm.embedding_dedup import find_near_duplicates
from quadpulse.llm.jaccard_join import cluster_similar_documents
from quadpulse.llm.line_dedup import drop_repeated_lines
from quadpulse.llm.packing import bucket_batches
from quadpulse.llm.token_counts import count_tokens
from quadpulse.llm.tokenizer_files import resolve_tokenizer_path
from quadpulse.sources.scratch import write_scratch_table
from quadpulse.sources.tables import repartition_small_scan

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
# Classifiers predict label 1 at or above this score.
DECISION_THRESHOLD = 0.3
# (number of folds, held-out fold) for each classifier.
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)
LANGUAGE_FOLD = (5, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def length_buckets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into sequences and assign each a length bucket, batch and slot."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bucket_batches(count_tokens(read_documents(spark, data_dir), tokenizer_path))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in at least ten documents.

    Returns each document's total and dropped line counts and a digest of the remaining text.
    """
    cleaned = drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 1,024-token limit."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on all but the held-out fold."""
    docs = read_documents(spark, data_dir)
    features_df = write_scratch_table(
        quality.with_statistics(docs).select("doc_id", "statistics")
    )
    labels = read_labels(spark, data_dir, "quality").where(~_is_held_out(QUALITY_FOLD))
    scored = quality.with_scores(features_df, quality.fit(features_df, labels))
    return scored.select(*_prediction_columns(QUALITY_FOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic sentence count and highest-scoring span."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic").where(~_is_held_out(TOXICITY_FOLD))
    by_score = F.transform(
        "offending", lambda span: F.struct(span["score"], span.alias("span"))
    )
    top_span = F.array_max(by_score)["span"]
    return toxicity.with_scores(docs, toxicity.fit(docs, labels)).select(
        *_prediction_columns(TOXICITY_FOLD),
        F.size("offending").alias("n_offending"),
        top_span["start"].alias("worst_start"),
        top_span["end"].alias("worst_end"),
    )


def language_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page; each row has a `doc_id` or `page_id`.

    The text model is trained on the documents outside the held-out fold. A document's source is
    used as its host; a page supplies its URL and the language declared in its HTML.
    """
    docs = read_documents(spark, data_dir)
    model = language_model.fit(docs.where(~_is_held_out(LANGUAGE_FOLD)))
    pages = language.parse_html_pages(
        repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    )
    combined = docs.select("doc_id", "text", F.col("source").alias("url")).unionByName(
        pages.select("page_id", "text", "url", "declared_lang"),
        allowMissingColumns=True,
    )
    predictions = language.identify_languages(
        combined, model, keep=["doc_id", "page_id"]
    )
    return predictions.withColumn(
        "held_out", F.coalesce(_is_held_out(LANGUAGE_FOLD), F.lit(True))
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    return cluster_similar_documents(read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine similarity 0.95, its cluster and a keep flag."""
    return find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def _is_held_out(fold: tuple[int, int]) -> Column:
    num_folds, held_out_fold = fold
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold


def _prediction_columns(fold: tuple[int, int]) -> list[Column]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        _is_held_out(fold).alias("held_out"),
        F.col("score"),
        predicted,
    ]
