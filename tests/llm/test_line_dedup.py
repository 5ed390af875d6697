from quadpulse.llm import queries, queries_sql
from quadpulse.llm.line_dedup import drop_repeated_lines
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)


def test_line_keys_normalize_only_ascii_and_count_distinct_documents(spark):
    texts = [
        "Share this\nÉté\nown one\n\ntwice\ntwice\ntwice\nÉTÉ x",
        "own two\n \tSHARE THIS\r\nété\n\ntwice\nÉtÉ X\n",
        "share this\vnot\n\n\fshare this\v\nÉTÉ\nshare this\xa0\nÉtÉ x\nshare this",
        "SHARE this",
        None,
        "",
    ]
    expected = [
        (0, "Été\nown one\n\ntwice\ntwice\ntwice", 8, 2),
        (1, "own two\nété\n\ntwice\n", 7, 2),
        (2, "share this\vnot\n\nÉTÉ\nshare this\xa0", 7, 3),
        (3, "", 1, 1),
        (4, "", 1, 0),
        (5, "", 1, 0),
    ]
    assert_rows(
        drop_repeated_lines(make_documents(spark, texts), min_documents=3), expected
    )


def test_rows_with_duplicate_ids_count_once_and_are_cleaned_independently(spark):
    rows = [
        (1, "ad\nmine"),
        (1, "ad\nmine"),
        (1, "mine\nad"),
        (None, "x\nad"),
        (None, "x"),
    ]
    cleaned = drop_repeated_lines(make_documents_with_ids(spark, rows), min_documents=2)
    assert_rows(
        cleaned, [(1, "mine", 2, 1)] * 3 + [(None, "x", 2, 1), (None, "x", 1, 0)]
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    names = ("row", "lines", "dropped", "text_hash", "position", "count", "n_lines")
    docs = with_conflicting_columns(
        make_documents(spark, ["ad\nab\none", "ab\nad\nlong"]), *names
    )
    cleaned = drop_repeated_lines(
        docs, min_documents=1, min_length=3, with_counts=False
    )
    assert cleaned.columns == docs.columns
    assert_rows(
        cleaned, [(0, "ad\nab", *["clutter"] * 8), (1, "ab\nad", *["clutter"] * 8)]
    )


def test_preserves_line_order_in_large_document(spark):
    lines = [f"line {n}" for n in range(100_000)]
    docs = make_documents(spark, ["\n".join(lines), "\n".join(lines[::2])])
    expected = [(0, "\n".join(lines[1::2]), 100_000, 50_000), (1, "", 50_000, 50_000)]
    cleaned = drop_repeated_lines(docs, min_documents=2)
    assert_rows(cleaned, expected)
    optimized_plan = (
        cleaned.where("text <> ''")._jdf.queryExecution().optimizedPlan().toString()
    )
    assert optimized_plan.count("split(") == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    result = queries.line_dedup(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.LINE_DEDUP)
    assert result.where("n_dropped > 0").count() > 0
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
