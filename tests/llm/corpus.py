"""Small corpora, and brute-force answers for them. All texts are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadpulse.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "  Two  spaces,\ttabs\r\nand\n\nblank lines ",
    "no-break\xa0 \xa0and\N{IDEOGRAPHIC SPACE}wide \x85spaces \x1c \x1f",
    "It's what we've said: I'M, they'LL, 'd",
    "ΣΟΦΟΣ İstanbul Straße ǅ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "日本語のテキストです。" * 12 + " 😀😀😀",
    "a<|endoftext|> <|startoftext|><|endoftext|>b <|ENDOFTEXT|> <|endof <s> ▁ x▁ y",
    "nul\0inside and unassigned \U0003fffd\N{REPLACEMENT CHARACTER}",
    "a" * 301 + " " + "!" * 77 + " 12345678901234567890",
]


def table(spark, rows, schema):
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def make_documents(spark, texts):
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark, ids_and_texts):
    return table(spark, ids_and_texts, "doc_id long, text string")


def make_embeddings(spark, ids_and_vectors):
    return table(spark, ids_and_vectors, "vec_id long, embedding array<double>")


def with_conflicting_columns(df, *names):
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("clutter") for name in (*names, "odd.name")})


def generate_text(
    rng,
    num_words,
    syllables=("ba", "ko", "mi", "ru", "sel", "ten", "vo", "da", "li", "gu"),
):
    """Generate random pseudo-words, grouped into eight-word sentences."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


def connected_components(ids, adjacency):
    """Return {id: (degree, lowest id in its component)} for an adjacency matrix over ascending ids."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    roots = np.arange(len(ids))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = next_roots
    return {ids[n]: (int(adjacency[n].sum()), ids[roots[n]]) for n in range(len(ids))}


def shingle_set(text, width=5):
    words = (text or "").lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_components(texts_by_id, threshold=0.8):
    ids = sorted(texts_by_id)
    shingle_sets = [
        frozenset(map(hash, shingle_set(texts_by_id[doc_id]))) for doc_id in ids
    ]
    adjacency = np.zeros((len(ids), len(ids)), bool)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and 0.5 < len(right) / len(left) < 2
                and (overlap := len(left & right))
            ):
                adjacency[i, j] = adjacency[j, i] = (
                    overlap / (len(left) + len(right) - overlap) >= threshold
                )
    return connected_components(ids, adjacency)
