"""Tests for evidence fusion in language identification. Languages, pages and URLs are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shorecount.errors import SetupError
from shorecount.llm.inputs import SCHEMAS
from shorecount.llm.language_id import identify_languages
from shorecount.llm.language_profiles import train_profiles
from shorecount.llm.markup import declared_language, decode_references, visible_text
from tests.llm.corpus import make_documents, random_text, with_clashing_columns
from tests.support import table

LETTERS = {"de": "aeinrstuu", "fr": "aeinrstué"}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, random_text(1, 20_000, letters=letters), lang)
        for lang, letters in LETTERS.items()
    ]
    return train_profiles(
        make_documents(spark, [*rows, (2, "unlabelled", None), (3, None, "xx")])
    )


def page(host, lang=None, declared=None, words=200, seed=0):
    text = random_text(seed, words, letters=LETTERS[lang]) if lang else ""
    return (
        f"https://{host}/",
        f'<html lang="{declared or ""}"><body><p>{text}</p></body></html>',
    )


def identify(spark, profiles, pages):
    pages_df = table(
        spark, SCHEMAS["pages"], [(n, *fields) for n, fields in enumerate(pages)]
    )
    return (
        identify_languages(with_clashing_columns(pages_df), profiles)
        .orderBy("page_id")
        .collect()
    )


def test_extracts_declared_language_and_strips_markup(spark):
    markup = [
        '<HTML class=a xml:lang="DE-at"><script>x="</p>"</script><nav>menu</nav>a&amp;<!-- c -->b',
        "<meta content='fr' http-equiv='Content-Language'><p lang=en>c<style>never closed",
        f"<nav-bar>caf&eacute;</nav-bar>&nbsp;&#1103;&#x44F; &lt;p&gt; &#{'9' * 5000}; &#xD800;",
    ]
    html_df = table(spark, "html string", zip(markup))
    declared, texts = zip(
        *html_df.select(declared_language("html"), visible_text("html")).collect()
    )
    assert declared == ("de", "fr", None)
    assert decode_references(pa.array(texts)).to_pylist() == [
        "a& b",
        "c",
        "café яя <p> \ufffd",
    ]
    assert decode_references(pa.array(["x", "y", "&#122;"])[1:]).to_pylist() == [
        "y",
        "z",
    ]


def test_strips_boilerplate_only_up_to_matching_end_tag(spark):
    # Synthetic pages, most of which deliberately omit an end tag.
    expected = {
        "<div><nav>menu</div><article>long text</article>": "menu long text",
        "<div><ASIDE class=a>note</div>text<footer>end": "note text end",
        "<div><nav>menu</div>text<nav>links</nav>more": "menu text more",
        "a<aside>b<aside>c</aside>d</ASIDE >e": "a e",
        "a<footer>b<nav>c</footer>d</nav>e": "a d e",
        "<div><nav>a</div>b<!-- </nav> --><script>'</nav>'</script>c": "a b c",
        "a<script>b<p>c": "a",
        "a<!-- b<p>c": "a",
        "<nav>" * 100_000 + "text": "text",
        None: "",
    }
    html_df = table(spark, "html string", zip(expected))
    assert [text for (text,) in html_df.select(visible_text("html")).collect()] == [
        *expected.values()
    ]


def test_entity_encoded_text_scores_same_as_plain_text(spark, profiles):
    plain_text = random_text(0, 6, letters=LETTERS["fr"])
    pages = [
        (None, plain_text),
        (None, "".join(f"&#{ord(c)};" for c in plain_text)),
        (None, "&nbsp;"),
    ]
    plain, encoded, blank = identify(spark, profiles, pages)
    assert encoded.text_lang == "fr" and encoded.posterior == pytest.approx(
        plain.posterior
    )
    assert blank.text_lang is None


def test_domains_under_same_public_suffix_have_separate_priors(spark, profiles):
    crawl = [page("a.large.co.zz", "de")] * 40 + [page("a.small.co.zz", "fr")] * 10
    results = identify(
        spark, profiles, [page("b.small.co.zz"), page("b.large.co.zz"), *crawl]
    )
    assert [row.lang for row in results[:2]] == ["fr", "de"]


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, profiles):
    crawl = [page("a.one.test", "fr", "fr")] * 20 + [page("b.one.test", "de", "de")] * 8
    crawl += [page("two.test", "de", "de")] * 60
    expected = {
        page("two.test", "fr", "de"): "fr",
        page("new.invalid", declared="fr"): "fr",
        page("user@B.one.test:80"): "de",
        page("c.one.test"): "fr",
        page("new.fr"): "fr",
        (None, None): "de",
    }
    results = identify(spark, profiles, [*expected, *crawl])
    assert [row.lang for row in results[: len(expected)]] == list(expected.values())
    assert results[5].posterior == pytest.approx({"de": 69 / 91, "fr": 22 / 91})
    assert results[5].text_lang is None


def test_fusion_outperforms_text_only_on_short_pages(spark, profiles):
    labels = [("de", "fr")[n % 2] for n in range(600)]
    pages = [
        page(f"h{n % 20}.test", lang, lang if n % 3 else "de", words=1, seed=n)
        for n, lang in enumerate(labels)
    ]
    results = identify(spark, profiles, pages)
    num_correct = {
        key: sum(row[key] == label for row, label in zip(results, labels))
        for key in ("text_lang", "lang")
    }
    assert num_correct["text_lang"] < 0.8 * 600 and num_correct["lang"] > 0.9 * 600


def test_handles_empty_long_and_duplicate_input(spark, profiles):
    pages_df = table(
        spark, SCHEMAS["pages"], [(None, *page("a.test", "fr", words=60_000))] * 2
    )
    assert [row.lang for row in identify_languages(pages_df, profiles).collect()] == [
        "fr",
        "fr",
    ]
    assert identify_languages(pages_df.limit(0), profiles).count() == 0
    empty_profiles = train_profiles(make_documents(spark, []))
    assert [
        row.lang for row in identify_languages(pages_df, empty_profiles).collect()
    ] == [None, None]


def test_unknown_language_falls_back_to_markup_tld_or_null(spark, profiles):
    russian = random_text(1, letters="аеинорстлу")
    italian = random_text(1, letters="aeinorstlzcg")
    expected = {
        ("https://a.test/", f'<html lang="it">{italian}'): "it",
        ("https://a.ru/", russian): "ru",
        ("https://a.test/", f'<html lang="de">{russian}'): None,
        page("b.ru", "fr", "ja"): "fr",
    }
    results = identify(spark, profiles, expected)
    assert [row.lang for row in results] == list(expected.values())
    assert [round(row.other) for row in results] == [1, 1, 1, 0]


def test_tie_resolves_to_first_language(spark, profiles):
    (result,) = identify(spark, profiles, [(None, None)])
    assert (result.lang, result.posterior) == ("de", {"de": 0.5, "fr": 0.5})


def test_raises_when_profiles_exceed_size_limit(spark):
    with pytest.raises(SetupError, match="1 languages of 5 trigrams"):
        train_profiles(make_documents(spark, [(1, "abcd")]), most_cells=4)


def test_posterior_matches_bayes_rule_reference(spark, profiles):
    def extract_trigrams(text):
        padded = b"\xff\xff" + text.encode() + b"\xff"
        return [padded[pos : pos + 3] for pos in range(len(padded) - 2)]

    def normalize(weights):
        return weights / weights.sum(axis=-1, keepdims=True)

    counts = [
        Counter(extract_trigrams(random_text(1, 20_000, letters=letters)))
        for letters in LETTERS.values()
    ]

    def compute_likelihood(text):
        frequencies = np.array(
            [
                [counter[gram] / counter.total() for counter in counts]
                for gram in extract_trigrams(text)
            ]
        )
        smoothed = (
            0.95 * frequencies
            + 0.05 * (frequencies.sum(axis=1, keepdims=True) + 2**-24) / 3
        )
        return smoothed.prod(axis=0) ** (1 / 3)

    hosts = [f"h{n % 4}.d{n % 3}.s{n % 2}" for n in range(40)]
    declared = np.array([n % 5 > 1 for n in range(40)], int)
    pages = [page(hosts[n], "de", [*LETTERS][declared[n]], 2, n) for n in range(40)]
    text_probs = normalize(
        np.array(
            [
                compute_likelihood(random_text(n, 2, letters=LETTERS["de"]))
                for n in range(40)
            ]
        )
    )
    results = identify(spark, profiles, pages)
    soft_counts = text_probs * [[row.text_lang is not None] for row in results]
    declared_likelihood = normalize(
        (np.eye(2)[declared].T @ soft_counts + [[9, 1], [1, 9]]).T
    ).T
    for n, row in enumerate(results):
        prior = normalize(soft_counts.sum(axis=0) - soft_counts[n] + 1)
        for start in (6, 3, 0):
            same_suffix = [host[start:] == hosts[n][start:] for host in hosts]
            prior = normalize(
                soft_counts[same_suffix].sum(axis=0) - soft_counts[n] + 5 * prior
            )
        expected = normalize(text_probs[n] * declared_likelihood[declared[n]] * prior)
        assert row.posterior == pytest.approx(dict(zip(LETTERS, expected)), abs=1e-4)
