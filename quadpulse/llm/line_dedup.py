"""Remove lines that appear in many documents, using only built-in DataFrame functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.json_values import evaluate_once
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import write_scratch_table

_ASCII_WHITESPACE = " \t\n\v\f\r"
# Use 128 bits: at web-crawl scale, 64-bit hash collisions would mark some rare lines as frequent.
_HASH_COLUMNS = ("hash_high", "hash_low")
# The text hash distinguishes rows with duplicate or null ids.
_ROW_KEY_COLUMNS = ("doc_id", "text_hash")


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    with_counts: bool = True,
) -> DataFrame:
    """Drop every line whose key appears in at least `min_documents` documents.

    Text is split on "\\n". A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; lines with keys shorter than `min_length` code points are never dropped. Only hashes
    and positions are shuffled to count and flag lines. Each text is shuffled at most once, to join
    it with the positions to drop.

    Returns every row, with the remaining lines as `text`. `with_counts` adds `n_lines` (the
    original line count) and `n_dropped`, overwriting any columns with those names; all others pass
    through. A null or empty text is one empty line, and long texts are not truncated. Rows that
    share a `doc_id` count as one document, as do all rows with a null id, but each row is cleaned
    independently. Empty input produces empty output.
    """
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    line_hashes = write_scratch_table(_hash_lines(keyed_docs, min_length))
    documents_per_key = (
        line_hashes.select(*_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .count()
    )
    frequent_hashes = documents_per_key.where(F.col("count") >= min_documents).drop(
        "count"
    )
    dropped_positions = (
        join_totals(line_hashes, frequent_hashes, *_HASH_COLUMNS, how="left_semi")
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(F.collect_set("position").alias("dropped"))
    )

    flagged = join_totals(
        keyed_docs, dropped_positions, *_ROW_KEY_COLUMNS, how="left"
    ).select(
        "row",
        _split_lines().alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    cleaned_row = F.col("row").withField("text", text)
    if with_counts:
        cleaned_row = cleaned_row.withField("n_lines", F.size("lines").cast("long"))
        cleaned_row = cleaned_row.withField("n_dropped", F.size("dropped").cast("long"))
    # Stop a downstream filter on `text` from inlining this expression and re-splitting per line.
    return flagged.select(evaluate_once(cleaned_row).alias("row")).select("row.*")


def _split_lines() -> Column:
    return F.split(F.coalesce("row.text", F.lit("")), "\n")


def _hash_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    # Hash the text in a separate projection so that it is not rehashed for every exploded line.
    lines = keyed_docs.select(*_ROW_KEY_COLUMNS, _split_lines().alias("lines")).select(
        *_ROW_KEY_COLUMNS, F.posexplode_outer("lines").alias("position", "line")
    )
    line = F.btrim("line", F.lit(_ASCII_WHITESPACE))
    # `lower` is much faster than `translate`, but changes more than A-Z on non-ASCII lines.
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    keyed_lines = lines.where(F.length(line) >= min_length).select(
        *_ROW_KEY_COLUMNS, "position", key.alias("key")
    )
    hash_columns = (
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return keyed_lines.select(*_ROW_KEY_COLUMNS, "position", *hash_columns)
