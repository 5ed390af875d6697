import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quadpulse.llm import queries
from quadpulse.llm.token_counts import balanced_batches, count_tokens
from quadpulse.llm.tokenizer_files import resolve_tokenizer_path
from quadpulse.llm.words import WHITESPACE
from tests.helpers import assert_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    with_conflicting_columns,
)


def reference_token_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_when_texts_are_split(spark, name):
    rng = Random(1)
    count = reference_token_counter(resolve_tokenizer_path(name))
    noise = [
        "".join(rng.choices(WHITESPACE + "    ab's.;1é▁" * 4, k=300)) for _ in range(40)
    ]
    texts = [*EDGE_CASE_TEXTS, *noise, generate_text(rng, 3000), "x" * 9000 + " y"]
    counts_df = count_tokens(
        make_documents(spark, texts), resolve_tokenizer_path(name), batch_bytes=100
    )
    expected = [
        (n, len((text or "").encode()), count(text)) for n, text in enumerate(texts)
    ]
    assert_rows(counts_df.drop("text").coalesce(1), expected)


def test_batches_are_balanced_by_bytes_regardless_of_text_length():
    texts = ["tiny", "", generate_text(Random(2), 20_000), "", "last one"]
    batches = list(balanced_batches(pa.array(texts), 10_000))
    sizes = [len("".join(chunks.to_pylist())) for chunks, _, _ in batches]
    assert max(sizes) < 10_020 and max(sizes) - min(sizes) < 40
    reassembled = [""] * len(texts)
    for chunks, row_indices, first_chunk_flags in batches:
        for chunk, row_index, is_first in zip(
            chunks.to_pylist(), row_indices, first_chunk_flags
        ):
            assert is_first == (reassembled[row_index] == "")
            reassembled[row_index] += chunk
    assert reassembled == texts


def test_preserves_edge_case_rows_and_extra_columns(spark):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [(1, "a b"), (1, "a b"), (None, None)]),
        "n_tokens",
    )
    counts_df = count_tokens(docs_df.coalesce(1), path)
    assert counts_df.columns == ["doc_id", "text", "n_tokens", "odd.name", "n_bytes"]
    assert_rows(
        counts_df, [(1, "a b", 2, "clutter", 3)] * 2 + [(None, None, 0, "clutter", 0)]
    )
    assert count_tokens(make_documents(spark, []), path).collect() == []


def test_rejects_tokenizer_that_merges_across_word_boundaries(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_text()
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "of the"},
        "content": "of",
    }
    (tmp_path / "joining.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="span the end of a word"):
        count_tokens(make_documents(spark, []), str(tmp_path / "joining.json"))


def test_token_counts_query_covers_every_document(spark, tiny_dir):
    count = reference_token_counter(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    counts = [(doc, count(doc["text"])) for doc in read_rows(tiny_dir, "documents")]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 1024) for doc, n in counts
    ]
    assert_rows(queries.token_counts(spark, tiny_dir), expected)
