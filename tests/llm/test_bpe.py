from functools import cache
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadpulse.llm import bpe, queries
from quadpulse.llm.arrays import sizes_to_offsets
from quadpulse.llm.merge_table import MergeTable
from quadpulse.llm.tokenizer_files import resolve_tokenizer_path
from tests.helpers import assert_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    table,
    with_conflicting_columns,
)

codec = cache(bpe.BpeCodec)
library = cache(Tokenizer.from_file)


def reference_round_trip(path, texts):
    encodings = library(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    ids = [encoding.ids for encoding in encodings]
    return ids, library(path).decode_batch(ids, skip_special_tokens=False)


def assert_matches_reference(path, texts):
    ids = codec(path).encode(pa.array(texts, pa.string()))
    actual = zip(texts, ids.to_pylist(), codec(path).decode(ids).to_pylist())
    expected = zip(texts, *reference_round_trip(path, texts))
    assert [
        row
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ] == []


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text(st.sampled_from(" \naeiost'!.") | st.characters(codec="utf-8")))
)
def test_round_trip_matches_reference_for_arbitrary_text(tokenizer_path, texts):
    assert_matches_reference(tokenizer_path, texts)


def test_unicode_character_classes_match_reference(tokenizer_path):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x34000, 7),
    ]
    assert_matches_reference(
        tokenizer_path, [f"a{chr(code_point)}!" for code_point in code_points]
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_match_naive_bpe(seed):
    rng, merges = Random(seed), {}
    while len(merges) < 25:
        vocab_size = 3 + len(merges)
        merges.setdefault(
            (rng.randrange(vocab_size), rng.randrange(min(vocab_size, 8))), vocab_size
        )

    def naive_encode(word):
        while candidates := [
            (merges[p], n) for n, p in enumerate(pairwise(word)) if p in merges
        ]:
            token, position = min(candidates)
            word = [*word[:position], token, *word[position + 2 :]]
        return word

    words = [
        rng.choices(range(3), k=rng.choice([1, 2, 3, 5, 8, 13, 70])) for _ in range(200)
    ]
    symbols = np.concatenate(words)
    offsets = sizes_to_offsets(list(map(len, words)))
    merge_table = MergeTable(
        range(3), [(*pair, token) for pair, token in merges.items()], 28
    )

    def split_words(tokens, token_offsets):
        return [tokens[start:end].tolist() for start, end in pairwise(token_offsets)]

    proposal = merge_table.propose(symbols, offsets)
    mismatches = [
        n
        for n, proposed in enumerate(split_words(*proposal))
        if proposed != naive_encode(words[n])
    ]
    assert merge_table.failing_words(*proposal).tolist() == mismatches
    assert split_words(*merge_table.encode(symbols, offsets)) == list(
        map(naive_encode, words)
    )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="one merge"):
        MergeTable(range(2), [(3, 0, 2), (0, 1, 3)], 4)


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "word"),
        (99, generate_text(Random(1), 40_000)),
    ]
    doc_ids, texts = zip(*rows)
    ids, decoded = reference_round_trip(tokenizer_path, texts)
    encoded = bpe.encode(
        with_conflicting_columns(make_documents_with_ids(spark, rows), "ids").coalesce(
            1
        ),
        tokenizer_path,
    )
    assert_rows(encoded, list(zip(doc_ids, ids)))
    assert_rows(bpe.decode(encoded, tokenizer_path), list(zip(doc_ids, decoded)))


def test_byte_level_decoding_restores_text_and_skips_invalid_ids(spark):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    texts = EDGE_CASE_TEXTS[1:]
    ids = [
        *codec(path).encode(pa.array(texts)).to_pylist(),
        None,
        [64, None, -1, 10**6, 65],
    ]
    encoded = table(spark, enumerate(ids), "doc_id long, ids array<int>").coalesce(1)
    assert_rows(bpe.decode(encoded, path), list(enumerate([*texts, "", "ab"])))
    assert bpe.round_trip(make_documents(spark, []), path).collect() == []


def test_query_digests_match_reference_for_every_document(spark, tiny_dir):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    docs = read_rows(tiny_dir, "documents")
    results = reference_round_trip(
        resolve_tokenizer_path(queries.WORD_TOKENIZER), [doc["text"] for doc in docs]
    )
    expected = [
        (doc["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        for doc, ids, decoded in zip(docs, *results)
    ]
    assert_rows(queries.bpe_round_trip(spark, tiny_dir), expected)
