from random import Random

import numpy as np
import pytest

from quadpulse.llm import language, language_model, queries
from tests.helpers import assert_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

# Syllables for two synthetic test languages.
SYLLABLES = {
    "de": ("ung", "sch", "keit", "ö", "ber"),
    "fr": ("eau", "oi", "é", "que", "ment"),
}
ITEM_SCHEMA = "doc_id long, text string, url string, declared_lang string"


def generate_language_text(lang, num_words=60):
    return generate_text(Random(num_words), num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 100 + n), lang)
        for n, lang in enumerate(["de", "fr"] * 20)
    ]
    rows += [(None, None, "de"), (50, "xyz", None), (51, "xyz", ""), (52, "xyz", "und")]
    return language_model.fit(
        table(spark, rows, "doc_id long, text string, lang string"), 10
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    german = generate_language_text("de")
    french = generate_language_text("fr")
    rows = [(0, german, "https://a.site.example/x", "de")] * 30
    rows += [(0, french, "other.example", "fr-CA")] * 30
    rows += [(0, french, "https://b.site.example", None)] * 10
    rows += [
        (1, "", "http://user@A.Site.example:80/y?z", None),
        (2, "", "//new.site.example", None),
        (3, "", "https://shop.invented.fr/", None),
        (4, None, None, " FR_be"),
        (5, french, "https://a.site.example/fr", "de"),
        (6, "Это выдуманный текст на другом языке", "https://a.site.example/ru", None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, ITEM_SCHEMA), "host", "votes", "prior", "language", "kept"
    )
    return {
        row.doc_id: row for row in language.identify_languages(docs, model).collect()
    }


def test_empty_text_falls_back_to_host_prior_then_weaker_domain_prior(verdicts):
    assert verdicts[1].language == verdicts[2].language == "de"
    assert verdicts[1].confidence > verdicts[2].confidence
    assert not verdicts[1].accepted


def test_url_prior_uses_hierarchical_smoothing(verdicts):
    # Vote counts for (und, de, fr) from the other domain, the sibling host and the row's own host.
    prior = np.full(3, 1 / 3)
    for votes in ([0, 0, 30], [0, 0, 10], [1, 30, 1]):
        prior = (np.array(votes) + 20 * prior) / (sum(votes) + 20)
    assert verdicts[1].confidence == pytest.approx(prior[1])


def test_falls_back_to_country_tld_or_declared_language(verdicts):
    global_french_prior = (41 + 20 / 3) / (72 + 20)
    assert verdicts[3].language == "fr"
    assert verdicts[3].confidence == pytest.approx(0.7 + 0.3 * global_french_prior)
    assert verdicts[4].language == "fr"


def test_unambiguous_text_overrides_host_prior_and_declared_language(verdicts):
    assert (verdicts[5].language, verdicts[5].accepted) == ("fr", True)
    assert (verdicts[6].language, verdicts[6].accepted) == ("und", False)


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = [
        "<HTML class=a LANG='de-AT'><script>x='</p>'</script><p>Ein&amp;Aus<!-- <b> --></html>",
        "<html xml:lang=fr><nav>Home</nav>Oui<style>never closed",
        None,
    ]
    parsed = language.parse_html_pages(
        table(spark, enumerate(pages), "page_id long, html string")
    )
    actual = [
        ((row.text or "").split(), row.declared_lang)
        for row in sorted(parsed.collect())
    ]
    assert actual == [(["Ein", "Aus"], "de-AT"), (["Oui"], "fr"), ([], None)]


def test_filter_returns_only_accepted_rows_unchanged(spark, model):
    accepted_rows = [(50, generate_language_text("de"), "a")] * 2 + [
        (None, generate_language_text("de", 400_000), None)
    ]
    rejected_rows = [
        (50, "123 456", "a"),
        (None, None, None),
        (51, generate_language_text("fr"), "a"),
    ]
    rows = (
        [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
        + accepted_rows
        + rejected_rows
    )
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string"), "content"
    )
    filtered = language.filter_by_language(docs, model, languages=["de"])
    assert_rows(filtered, [(*row, "clutter", "clutter") for row in accepted_rows])


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert language.identify_languages(make_documents(spark, []), model).collect() == []
    empty_model = language_model.fit(
        table(spark, [], "doc_id long, text string, lang string")
    )
    predictions = language.identify_languages(
        make_documents(spark, ["abc"]), empty_model
    )
    assert_rows(predictions, [(0, "und", 1.0, "und", False)])


def test_query_is_accurate_on_held_out_documents_and_pages(spark, sample_dir):
    rows = queries.language_ids(spark, sample_dir).collect()
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")}
    pages = {page["page_id"]: page["html"] for page in read_rows(sample_dir, "pages")}
    assert len(rows) == len(labels) + len(pages)
    held_out = [row for row in rows if row.held_out and row.page_id is None]
    assert (
        np.mean(
            [row.accepted and row.language == labels[row.doc_id] for row in held_out]
        )
        > 0.99
    )
    matches_declared = [
        f'lang="{r.text_language}"' in pages[r.page_id]
        for r in rows
        if r.doc_id is None
    ]
    assert np.mean(matches_declared) > 0.97
