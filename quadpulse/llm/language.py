"""Language identification that combines a text's content with metadata about its source.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | URL)

The last two factors are estimated from the input itself by grouped aggregation, with each item
casting soft votes based on its text alone. The URL prior is smoothed hierarchically, from the
global level through suffix and domain to host. Each level excludes the votes of the level below,
so no vote is counted twice and no item contributes to its own prior.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.literals import array_literal
from quadpulse.llm.arrays import matrix_to_list_array
from quadpulse.llm.language_model import UNKNOWN_LANGUAGE, LanguageModel, language_index
from quadpulse.llm.sides import prepare_join_side
from quadpulse.llm.tasks import apply_text_udf
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import write_scratch_table

# Country-code TLDs of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Priors before any votes: the probability mass reserved for a country's language under its
# suffix, and how often the language declared in markup is correct.
_COUNTRY_PRIOR_WEIGHT = 0.7
_DECLARED_LANG_WEIGHT = 0.9

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z_-]+)"""
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
)


def parse_html_pages(pages: DataFrame) -> DataFrame:
    """Add the visible `text` and `declared_lang` from `html`, as input for `identify_languages`."""
    return pages.withColumns(
        {
            "text": F.regexp_replace("html", _MARKUP_PATTERN, " "),
            "declared_lang": F.regexp_extract("html", _HTML_LANG_PATTERN, 1),
        }
    )


def identify_languages(
    items: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.6,
    smoothing: float = 20.0,
) -> DataFrame:
    """Return each item's predicted `language`, its `confidence`, and whether it is `accepted`.

    Items need a `text`, and may have a `url` (or bare hostname) and a `declared_lang`. Evidence
    that is missing, null or names an unknown language is ignored. `smoothing` is the weight of the
    parent prior, in votes. `text_language` is the prediction from the text alone. An item is
    accepted if it contains letters and has a known language with at least `min_confidence`.

    A null or empty text is classified from the remaining evidence and is never accepted. Long texts
    are not truncated. Ties resolve to "und", then alphabetically. Every input row, including
    duplicates, votes and produces one output row; empty input produces empty output. Only the
    columns in `keep` are passed through.
    """
    languages = model.languages
    evidence = write_scratch_table(_extract_evidence(items, model, keep))
    votes = np.zeros((len(languages), len(languages)))
    for declared, sums in _sum_votes(evidence, len(languages), "declared").collect():
        votes[declared] = sums
    likelihood_table = array_literal(
        _declared_lang_likelihoods(votes, smoothing), "array<double>"
    )
    declared_likelihoods = F.get(likelihood_table, "declared")

    host_priors = _host_priors(evidence, languages, votes.sum(axis=0), smoothing)
    prior = _smoothed_shares(
        F.col("host_votes"), F.col("votes"), F.col("prior"), smoothing
    )
    log_prior = F.zip_with(
        prior, declared_likelihoods, lambda p_url, p_declared: F.log(p_url * p_declared)
    )
    scored = join_totals(evidence, host_priors, "host").select(
        "kept",
        "text",
        F.zip_with("text.evidence", log_prior, lambda a, b: a + b).alias("fused"),
    )
    with_max_score = scored.withColumn("highest", F.array_max("fused"))
    normalizer = F.aggregate(
        "fused", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("highest"))
    )
    predictions = with_max_score.select(
        "kept",
        "text.letters",
        _most_likely_language(languages, F.col("text.evidence")).alias("text_language"),
        _most_likely_language(languages, F.col("fused")).alias("language"),
        (1 / normalizer).alias("confidence"),
    )
    is_confident = (F.col("language") != UNKNOWN_LANGUAGE) & (
        F.col("confidence") >= min_confidence
    )
    accepted = (is_confident & (F.col("letters") > 0)).alias("accepted")
    return predictions.select(
        "kept.*", "language", "confidence", "text_language", accepted
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    url_column: str = "source",
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Return the original rows accepted by `identify_languages`, optionally only in `languages`.

    Rows with the same `doc_id`, text and URL are kept or dropped together, even if the id is null.
    """
    content_hash = F.xxhash64(docs["text"], docs[url_column])
    items = docs.select(
        "doc_id", content_hash.alias("content"), "text", docs[url_column].alias("url")
    )
    predictions = identify_languages(
        items, model, ["doc_id", "content"], min_confidence
    )
    is_allowed = F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    rejected = prepare_join_side(
        predictions.where(~(F.col("accepted") & is_allowed)).select("doc_id", "content")
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        content_hash == rejected["content"]
    )
    return docs.join(rejected, join_condition, "left_anti")


def _extract_evidence(
    items: DataFrame, model: LanguageModel, keep: Sequence[str]
) -> DataFrame:
    """Reduce each item to its language scores and metadata. This is the only pass over the text."""
    broadcast_model = items.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        evidence, letter_counts = broadcast_model.value.log_likelihoods(texts)
        likelihoods = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        votes = (
            likelihoods
            / likelihoods.sum(axis=1, keepdims=True)
            * (letter_counts > 0)[:, None]
        )
        fields = (
            matrix_to_list_array(evidence),
            matrix_to_list_array(votes),
            letter_counts,
        )
        return pa.StructArray.from_arrays(fields, ["evidence", "votes", "letters"])

    def normalize_optional_column(name: str) -> Column:
        return (
            F.lower(F.trim(F.coalesce(name, F.lit(""))))
            if name in items.columns
            else F.lit("")
        )

    primary_tag = F.regexp_extract(
        normalize_optional_column("declared_lang"), "^[a-z]*", 0
    )
    result_type = "struct<evidence: array<double>, votes: array<double>, letters: long>"
    scored = items.select(
        F.struct(*keep).alias("kept"),
        F.regexp_extract(normalize_optional_column("url"), _HOST_PATTERN, 1).alias(
            "host"
        ),
        F.greatest(language_index(model.languages, primary_tag), F.lit(0)).alias(
            "declared"
        ),
        apply_text_udf(items.sparkSession, score_texts, result_type).alias("text"),
    )
    text = F.col("text")
    return scored.withColumns(
        {"votes": text["votes"], "text": text.dropFields("votes")}
    )


def _declared_lang_likelihoods(
    votes: np.ndarray, smoothing: float
) -> list[list[float]]:
    """Estimate P(declared | language) from votes grouped by declared language.

    Row 0 (no declaration) is uniform. Page templates declare English regardless of their content,
    so some declarations turn out to be less informative than others.
    """
    num_known = len(votes) - 1
    prior = _DECLARED_LANG_WEIGHT * np.eye(num_known + 1)[1:] + (
        1 - _DECLARED_LANG_WEIGHT
    ) / max(num_known, 1)
    counts = votes[1:] + smoothing * prior
    return [[1.0] * len(votes), *(counts / counts.sum(axis=0)).tolist()]


def _host_priors(
    evidence: DataFrame,
    languages: Sequence[str],
    global_votes: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each `host` with its `host_votes` and a `prior` estimated from all other hosts."""
    num_languages = len(languages)
    suffix, domain = (
        F.regexp_extract("host", pattern, 1)
        for pattern in (r"\.([^.]+)$", _DOMAIN_PATTERN)
    )
    hosts = write_scratch_table(
        _sum_votes(evidence, num_languages, "host").withColumns(
            {"suffix": suffix, "domain": domain}
        )
    )
    domains = _sum_votes(hosts, num_languages, "suffix", "domain").withColumnRenamed(
        "votes", "domain_votes"
    )
    suffixes = _sum_votes(hosts, num_languages, "suffix").withColumnRenamed(
        "votes", "suffix_votes"
    )

    def update_prior(
        df: DataFrame, parent_votes: Column, child_column: str
    ) -> DataFrame:
        return df.withColumn(
            "prior",
            _smoothed_shares(
                parent_votes, F.col(child_column), F.col("prior"), smoothing
            ),
        )

    with_uniform_prior = suffixes.withColumn(
        "prior", F.array_repeat(F.lit(1 / num_languages), num_languages)
    )
    by_suffix = update_prior(
        with_uniform_prior,
        array_literal(global_votes.tolist(), "double"),
        "suffix_votes",
    )
    by_suffix = by_suffix.withColumn("prior", _apply_country_prior(languages))
    by_domain = update_prior(
        join_totals(domains, by_suffix, "suffix"), F.col("suffix_votes"), "domain_votes"
    )
    by_host = update_prior(
        join_totals(hosts, by_domain, "suffix", "domain"),
        F.col("domain_votes"),
        "votes",
    )
    return by_host.select("host", F.col("votes").alias("host_votes"), "prior")


def _apply_country_prior(languages: Sequence[str]) -> Column:
    suffix_cases = (
        F.when(F.col("suffix").isin(*COUNTRY_SUFFIXES[name]), index)
        for index, name in enumerate(languages)
        if name in COUNTRY_SUFFIXES
    )
    dominant_index = F.coalesce(*suffix_cases, F.lit(-1))
    weight = F.when(dominant_index >= 0, _COUNTRY_PRIOR_WEIGHT).otherwise(0.0)
    return F.transform(
        "prior",
        lambda p, index: p + weight * ((index == dominant_index).cast("int") - p),
    )


def _sum_votes(df: DataFrame, num_languages: int, *keys: str) -> DataFrame:
    sums = (F.sum(F.col("votes")[index]) for index in range(num_languages))
    return df.groupBy(*keys).agg(F.array(*sums).alias("votes"))


def _smoothed_shares(
    votes: Column, child_votes: Column, prior: Column, smoothing: float
) -> Column:
    """Return each language's share of `votes` excluding `child_votes`, smoothed toward `prior`."""
    remaining_votes = F.zip_with(
        votes, child_votes, lambda a, b: F.greatest(a - b, F.lit(0.0))
    )
    counts = F.zip_with(
        remaining_votes, prior, lambda count, share: count + smoothing * share
    )
    return F.aggregate(
        remaining_votes,
        F.lit(float(smoothing)),
        lambda acc, count: acc + count,
        lambda total: F.transform(counts, lambda count: count / total),
    )


def _most_likely_language(languages: Sequence[str], scores: Column) -> Column:
    best_index = F.array_position(scores, F.array_max(scores)).cast("int") - 1
    return F.get(array_literal(languages, "string"), best_index)
