"""Identify the language of web pages by combining their text, markup and URL.

    P(language | page) ∝ P(text | language) * P(declared | language) * P(language | host)

Only the text model needs labels. The other two factors are estimated by aggregating text-only
predictions. A host's prior is shrunk hierarchically towards those of its domain, its suffix and the
whole crawl, leaving out the page itself at each level. The text likelihood therefore dominates for
long texts, while short ones rely on the declared language and the host prior.

A page may also be in a language that has no profile. Its probability relative to the profiled
languages depends on how novel the text is, and its label comes from the declaration or the suffix.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    exp,
    expr,
    get,
    greatest,
    lit,
    log,
    map_from_arrays,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from shorecount.llm.columns import let
from shorecount.llm.language_profiles import LanguageProfiles, with_log_likelihoods
from shorecount.llm.markup import declared_language, decode_references, visible_text
from shorecount.llm.urls import canonical_host, host_suffix, registered_domain
from shorecount.operators.tables.joins import broadcast_if_few, join_parent
from shorecount.session import checkpoint, stored

# Maps each country-code suffix to the country's main language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
}

_HOST_LEVELS = ("suffix", "domain", "host")
_MAX_BROADCAST_VOTES = 500_000

# Prior probability that a declared language is correct, and the prior's pseudocount in pages.
_DECLARED_RIGHT, _DECLARED_WEIGHT = 0.9, 10.0

# Prior for an unprofiled language when only the suffix suggests one, and when nothing does.
_OTHER_BY_SUFFIX, _OTHER_UNNAMED = 0.5, 0.01


def identify_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    shrinkage: float = 5.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Predict the most probable ``lang`` and its ``confidence`` for each ``(page_id, url, html)``.

    ``text_lang``, ``declared`` and ``prior_lang`` are the predictions from each signal alone.
    ``other`` is the probability of an unprofiled language, and ``posterior`` is the conditional
    distribution over profiled ones. If ``other`` is most probable, ``lang`` is the unprofiled
    language that is declared or suggested by the suffix, or else null. ``shrinkage`` is the
    pseudocount, in pages, for each level's parent prior and for the ``suffix_languages`` entry.

    A missing text, declared language or host contributes no evidence, so an all-null page gets the
    crawl-wide prior. Long pages are processed in chunks, not truncated. Ties are broken by language
    name. Each input row counts as a page and produces one output row. Other columns are ignored.
    """
    languages = list(profiles.languages)
    evidence = _extract_evidence(pages, profiles)
    declaration_votes = _votes_by_declaration(evidence, languages)
    hosts = checkpoint(_aggregate_host_votes(evidence, len(languages)))
    hosts = broadcast_if_few(hosts, _MAX_BROADCAST_VOTES // (len(languages) + 1))

    prior = _language_prior(
        declaration_votes.sum(axis=0), languages, shrinkage, suffix_languages
    )
    declared_lookup = array(
        *map(_vector_literal, _declared_log_likelihoods(declaration_votes))
    )
    log_likelihoods = _add_vectors(
        col("log_likelihoods"), declared_lookup[_declared_language_index(languages)]
    )
    posterior = _softmax(
        _add_vectors(log_likelihoods, transform("prior", lambda prob: log(prob)))
    )
    scored = (
        join_parent(evidence, hosts, ["host"])
        .withColumn("prior", prior)
        .withColumn("posterior", posterior)
        .withColumns(_other_language_columns(languages, suffix_languages))
    )
    confidence = (1 - col("other")) * array_max("posterior")
    labels = lit(languages).cast("array<string>")

    def argmax_language(values: str) -> Column:
        return get(labels, array_position(values, array_max(values)).cast("int") - 1)

    return scored.select(
        "page_id",
        when(confidence >= col("other"), argmax_language("posterior"))
        .otherwise(col("other_lang"))
        .alias("lang"),
        greatest(confidence, "other").alias("confidence"),
        when(_has_known_text(), argmax_language("vote")).alias("text_lang"),
        "declared",
        argmax_language("prior").alias("prior_lang"),
        "host",
        map_from_arrays(labels, "posterior").alias("posterior"),
        "other",
    )


def _other_language_columns(
    languages: Sequence[str], suffix_languages: Mapping[str, str]
) -> dict[str, Column]:
    """Build columns for the probability and label of an unprofiled language."""
    unprofiled = {
        suffix: lang
        for suffix, lang in suffix_languages.items()
        if lang not in languages
    }
    suffixes, labels = (
        lit(list(v)).cast("array<string>") for v in (unprofiled, unprofiled.values())
    )
    suffix_lang = try_element_at(map_from_arrays(suffixes, labels), col("suffix"))
    declared_lang = when(_declared_language_index(languages) == 0, col("declared"))
    prior = (
        when(declared_lang.isNotNull(), _DECLARED_RIGHT)
        .when(col("declared").isNull() & suffix_lang.isNotNull(), _OTHER_BY_SUFFIX)
        .otherwise(_OTHER_UNNAMED)
    )
    profiled_logits = zip_with(
        "log_likelihoods",
        "prior",
        lambda log_likelihood, prob: log_likelihood + log(prob),
    )
    other_logit = col("other_log_likelihood") + log(prior / (1 - prior))
    return {
        "other": _softmax(array_prepend(profiled_logits, other_logit))[0],
        "other_lang": coalesce(declared_lang, suffix_lang),
    }


def _extract_evidence(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Extract each page's host, declared language, text log-likelihoods and text-only ``vote``."""
    parsed = pages.select(
        "page_id",
        canonical_host("url").alias("host"),
        declared_language("html").alias("declared"),
        visible_text("html").alias("text"),
    )
    vote_weight = _has_known_text().cast("double")
    vote = transform(_softmax(col("log_likelihoods")), lambda prob: prob * vote_weight)
    scored = with_log_likelihoods(parsed, profiles, decode_references)
    return stored(scored.withColumn("vote", vote), "page-evidence")


def _has_known_text() -> Column:
    return array_max("log_likelihoods") > col("other_log_likelihood")


def _declared_language_index(languages: Sequence[str]) -> Column:
    """Return the 1-based index of the declared language in ``languages``, or 0 if not found."""
    index = array_position(lit(list(languages)).cast("array<string>"), col("declared"))
    return zeroifnull(index).cast("int")


def _votes_by_declaration(evidence: DataFrame, languages: Sequence[str]) -> np.ndarray:
    votes = np.zeros((len(languages) + 1, len(languages)))
    grouped = evidence.groupBy(_declared_language_index(languages)).agg(
        _sum_vectors("vote", len(languages))
    )
    for index, total in grouped.collect():
        votes[index] = total
    return votes


def _declared_log_likelihoods(votes: np.ndarray) -> np.ndarray:
    """Estimate log P(declared | language), indexed by ``_declared_language_index`` and language."""
    num_languages = votes.shape[1]
    prior = np.where(
        np.eye(num_languages),
        _DECLARED_RIGHT,
        (1 - _DECLARED_RIGHT) / max(num_languages - 1, 1),
    )
    counts = votes[1:] + _DECLARED_WEIGHT * prior
    return np.vstack([np.zeros(num_languages), np.log(counts / counts.sum(axis=0))])


def _aggregate_host_votes(evidence: DataFrame, num_languages: int) -> DataFrame:
    """Return each ``host`` with its ``suffix`` and vote totals at host, domain and suffix level."""
    hosts = checkpoint(
        evidence.filter("host != ''")
        .groupBy("host")
        .agg(_sum_vectors("vote", num_languages).alias("host_votes"))
        .withColumn("domain", registered_domain(col("host")))
        .withColumn("suffix", host_suffix(col("host")))
    )
    joined = hosts
    for level in _HOST_LEVELS[:-1]:
        totals = hosts.groupBy(level).agg(
            _sum_vectors("host_votes", num_languages).alias(f"{level}_votes")
        )
        joined = join_parent(joined, totals, [level])
    return joined.drop("domain")


def _language_prior(
    crawl_votes: np.ndarray,
    languages: Sequence[str],
    shrinkage: float,
    suffix_languages: Mapping[str, str],
) -> Column:
    def leave_one_out(votes: Column) -> Column:
        totals = coalesce(votes, col("vote"))
        return zip_with(
            totals, "vote", lambda total, vote: greatest(total - vote, lit(0.0))
        )

    def suffix_pseudocount(language: str) -> Column:
        suffixes = [
            suffix for suffix, lang in suffix_languages.items() if lang == language
        ]
        return when(col("suffix").isin(suffixes), shrinkage).otherwise(0.0)

    prior = _normalise(
        transform(leave_one_out(_vector_literal(crawl_votes)), lambda votes: votes + 1)
    )
    for level in _HOST_LEVELS:
        counts = leave_one_out(col(f"{level}_votes"))
        if level == "suffix":
            counts = _add_vectors(
                counts, array(*map(suffix_pseudocount, languages)).cast("array<double>")
            )
        prior = _normalise(
            zip_with(counts, prior, lambda count, prob: count + shrinkage * prob)
        )
    return prior


def _vector_literal(values: np.ndarray) -> Column:
    elements_sql = ", ".join(f"{value!r}D" for value in values.tolist())
    return expr(f"array({elements_sql})").cast("array<double>")


def _sum_vectors(vector_col: str, size: int) -> Column:
    return array(*(F.sum(col(vector_col)[i]) for i in range(size))).cast(
        "array<double>"
    )


def _add_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda v: exp(v - max_logit)),
        )

    return _normalise(let(logits, shifted_exp))
