"""Tests for quality signals and their risk-controlled cutoffs. The low-quality texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from pyspark.sql.functions import col, xxhash64

from shorecount.llm.columns import document_key
from shorecount.llm.quality import (
    QualityPolicy,
    QualityRule,
    allowed_errors,
    calibrate_cutoffs,
    evaluate_quality,
    filter_by_quality,
)
from shorecount.llm.quality_signals import compute_signals
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import table

LABELS_SCHEMA = "doc_id bigint, quality int"
SYMBOLS_ONLY = [QualityRule("symbols", "n_symbols", "n_words", lenient=3.1, strict=0.0)]


def test_signals_match_hand_computed_values(spark):
    text = "a b c d e f\n\nX& a b c d e f é\n \n\na b c d e f"
    (signals,) = (
        make_documents(spark, [(1, text)]).select(compute_signals("text")).first()
    )
    assert signals.asDict() == {
        "n_words": 20,
        "word_chars": 21,
        "n_symbols": 1,
        "n_capitals": 1,
        "n_non_letters": 1,
        "n_lines": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 18,
    }


def test_allowed_errors_match_exact_binomial_tail(spark):
    def exact_allowed_errors(trials):
        terms = (comb(trials, k) * 19 ** (trials - k) for k in range(trials // 20 + 1))
        return sum(Fraction(tail, 20**trials) <= 0.01 for tail in accumulate(terms)) - 1

    trials = [0, 1, 89, 90, 129, 130, 1000, 16_000]
    trials_df = table(spark, "n bigint", zip(trials))
    actual_df = trials_df.select("n", allowed_errors(col("n"), 0.05, 0.01))
    assert dict(actual_df.collect()) == {n: exact_allowed_errors(n) for n in trials}


def test_false_rejection_bound_holds_per_stratum_when_classes_overlap(spark):
    # Good documents are uniform over 0 to 3 symbols per word. The bad majority, at 1.5 to 3, would
    # lower an unconstrained cutoff until it rejected half of the good documents.
    rng, rows, labels = random.Random(4), [], []
    for doc_id in range(20 * 900):
        is_good = doc_id // 20 < 300
        n_symbols = rng.randrange(1 if is_good else 150, 301)
        rows.append(
            (doc_id, random_text(0, 100) + "#" * n_symbols, f"lang{doc_id % 20}")
        )
        labels.append((doc_id, int(is_good)))
    policy = QualityPolicy(SYMBOLS_ONLY, false_rejection=0.2)
    cutoffs = calibrate_cutoffs(
        make_documents(spark, rows), table(spark, LABELS_SCHEMA, labels), policy
    ).collect()
    true_rates = [(3 - row.symbols) / 3 for row in cutoffs]
    assert (
        len(true_rates) == 20
        and 0.05 < min(true_rates)
        and max(true_rates) <= 0.2 + 1e-9
    )


def test_strata_with_few_labels_are_pooled_or_have_rules_disabled(spark):
    sizes = {"large": 120, "small": 50, "tiny": 50}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [(n, random_text(n), lang) for n, lang in enumerate(langs)]
    labels_df = table(spark, LABELS_SCHEMA, [(row[0], 1) for row in rows])
    bad_rows = [
        (-1, random_text(0) + "#" * 999, "large"),
        (-2, random_text(0) + "#" * 999, "unlabelled"),
    ]
    docs_df = make_documents(spark, rows + bad_rows)

    def get_failed_rules(labels_df):
        rejected_df = evaluate_quality(
            docs_df, labels_df, QualityPolicy(SYMBOLS_ONLY)
        ).filter("NOT kept")
        return dict(rejected_df.select("doc_id", "failed_rules").collect())

    assert get_failed_rules(labels_df) == {-1: ["symbols"], -2: ["symbols"]}
    assert get_failed_rules(labels_df.filter("doc_id < 170")) == {-1: ["symbols"]}

    def get_guarantees(labels_df):
        evaluated_df = evaluate_quality(docs_df, labels_df, QualityPolicy(SYMBOLS_ONLY))
        return dict(
            evaluated_df.filter("doc_id < 0").select("doc_id", "guarantee").collect()
        )

    assert get_guarantees(labels_df) == {-1: "own", -2: "pooled"}
    assert get_guarantees(labels_df.filter("doc_id < 170")) == {-1: "own", -2: "none"}


def test_rule_unsuited_to_stratum_does_not_disable_other_rules(spark):
    def make_unspaced_text(seed):
        return random_text(seed, 144, line_words=6).replace(" ", "")

    rows = [
        (n, make_unspaced_text(n), "long") if n % 2 else (n, random_text(n), "short")
        for n in range(600)
    ]
    bad_rows = [
        (-1, make_unspaced_text(1) + "#" * 99, "long"),
        (-2, make_unspaced_text(2), "short"),
    ]
    labels_df = table(spark, LABELS_SCHEMA, [(row[0], 1) for row in rows])
    rejected_df = evaluate_quality(
        make_documents(spark, rows + bad_rows), labels_df
    ).filter("NOT kept")
    assert dict(rejected_df.select("doc_id", "failed_rules").collect()) == {
        -1: ["symbols"],
        -2: ["long_words"],
    }


def test_cutoffs_match_exhaustive_search(spark):
    rng = random.Random(6)
    is_good = {n: n % 3 > 0 for n in range(1200)}
    symbol_counts = {
        n: int(rng.gauss(80 if is_good[n] else 170, 30)) % 300 | 1 for n in is_good
    }
    docs_df = make_documents(
        spark,
        [
            (n, random_text(0, 100) + "#" * symbol_counts[n], str(n % 2))
            for n in is_good
        ],
    )
    doc_hashes = dict(
        docs_df.select("doc_id", xxhash64(document_key("lang"))).collect()
    )

    def find_best_cutoff(stratum):
        doc_ids = [n for n in is_good if n % 2 == stratum]
        good_counts = [
            symbol_counts[n] for n in doc_ids if is_good[n] and doc_hashes[n] % 16
        ]
        bad_counts = [symbol_counts[n] for n in doc_ids if not is_good[n]]
        errors = {}
        for cutoff in range(310, -1, -10):
            n_rejected, n = sum(count > cutoff for count in good_counts), len(
                good_counts
            )
            if (
                sum(
                    comb(n, k) * 0.05**k * 0.95 ** (n - k)
                    for k in range(n_rejected + 1)
                )
                > 0.05 / 2
            ):
                break
            errors[cutoff] = n_rejected + sum(count <= cutoff for count in bad_counts)
        tied = [cutoff for cutoff in errors if errors[cutoff] == min(errors.values())]
        return tied[(len(tied) - 1) // 2]

    labels_df = table(
        spark, LABELS_SCHEMA, [(n, int(label)) for n, label in is_good.items()]
    )
    actual_df = evaluate_quality(
        docs_df, labels_df, QualityPolicy(SYMBOLS_ONLY)
    ).select("doc_id", "kept")
    cutoffs = find_best_cutoff(0), find_best_cutoff(1)
    assert dict(actual_df.collect()) == {
        n: symbol_counts[n] <= cutoffs[n % 2] for n in is_good
    }


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    labels_df = table(
        spark, LABELS_SCHEMA, [(None, 1), (7, None), (8, 0), (8, 1), (8, 1), (999, 0)]
    )
    expected_df = docs_df.filter(
        "doc_id NOT BETWEEN 100 AND 199 OR doc_id IS NULL AND text IS NOT NULL"
    )
    actual_df = filter_by_quality(docs_df, with_clashing_columns(labels_df))
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
    assert evaluate_quality(docs_df.limit(0), labels_df.limit(0)).count() == 0
