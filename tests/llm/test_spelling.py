"""Tests for spelling variants against a brute-force edit search. All misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from shorecount.llm import one_edit, queries
from shorecount.llm.spelling import SpellingConfig, group_variants, extract_letter_runs
from tests.llm.corpus import make_documents, make_edge_case_rows, with_clashing_columns
from tests.support import assert_same_rows, table


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force_edit_pairs(words):
    """Find word pairs at edit distance 1 by looking up every deletion and substitution."""
    alphabet, pairs = set("".join(words)), set()
    for word in words:
        for pos in range(len(word)):
            for letter in ("", *alphabet):
                candidate = word[:pos] + letter + word[pos + 1 :]
                if candidate in words and (not letter or candidate < word):
                    pairs.add((candidate, word))
    return sorted(pairs)


def brute_force_variants(occurrences, min_length=6, min_count=5):
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in counts}
    for left, right in brute_force_edit_pairs(counts):
        neighbours[left].append(right)
        neighbours[right].append(left)
    top_neighbour = {
        w: min(others, key=lambda o: (-counts[o], o))
        for w, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def make_words_df(spark, words):
    return table(spark, "word string", [(word,) for word in words])


def test_sample_corpus_variants_match_brute_force(spark, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    expected = brute_force_variants(
        word for text in texts for word in extract_words(text)
    )
    assert any(row[1] for row in expected)
    assert_same_rows(queries.spelling_variants(spark, sample_dir), expected)


def test_handles_ties_thresholds_and_chained_corrections(spark):
    counts = {"harbour": 3125, "harbor": 625, "harbir": 125, "herbir": 25, "herbik": 5}
    counts |= {"marshé": 25, "marshy": 25, "marsha": 5, "estuary": 24, "estuery": 5}
    counts |= {"tides": 99, "tidess": 4, None: 9, "": 9}
    actual_df = group_variants(
        with_clashing_columns(make_words_df(spark, Counter(counts).elements()))
    )
    expected = [
        ("harbour", None, "harbour", 3125, 1, None),
        ("harbor", "harbour", "harbour", 625, 2, 3125),
        ("harbir", "harbor", "harbour", 125, 2, 625),
        ("herbir", "harbir", "harbour", 25, 2, 125),
        ("herbik", "herbir", "harbour", 5, 1, 25),
        ("marshé", None, "marshé", 25, 2, None),
        ("marshy", None, "marshy", 25, 2, None),
        ("marsha", "marshy", "marshy", 5, 2, 25),
        ("estuary", None, "estuary", 24, 1, None),
        ("estuery", None, "estuery", 5, 1, None),
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("pairs_per_bucket", [2, 4096])
def test_bucket_splitting_preserves_all_pairs(spark, pairs_per_bucket):
    rng = random.Random(3)
    words = {"".join(rng.choices("aé😀", k=rng.randint(1, 9))) for _ in range(1500)}
    stem = "ab😀" * 30
    words |= {
        stem[:pos] + c + stem[pos + 1 :]
        for pos in (0, 44, 45, 89)
        for c in ("", "a", "é", "éé")
    }
    pairs_df = one_edit.find_one_edit_pairs(
        make_words_df(spark, words), pairs_per_bucket
    )
    assert_same_rows(pairs_df, brute_force_edit_pairs(words))


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    words = {"a" * 20 + "".join(suffix) for suffix in product("abcdefgh", repeat=4)}
    captured_dfs = []
    original_verified = one_edit._verified
    monkeypatch.setattr(
        one_edit,
        "_verified",
        lambda df: captured_dfs.append(df) or original_verified(df),
    )
    assert_same_rows(
        one_edit.find_one_edit_pairs(make_words_df(spark, words)),
        brute_force_edit_pairs(words),
    )
    side_counts = Counter(
        map(tuple, captured_dfs[0].select("bucket", "chunked").collect())
    )
    assert (
        max(
            side_counts[bucket, True] * side_counts[bucket, False]
            for bucket, _ in side_counts
        )
        <= 4096
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (9, "ÉCOLES écoles Écoles×ÿĀx")]
    words_df = extract_letter_runs(with_clashing_columns(make_documents(spark, rows)))
    expected = brute_force_variants(
        [word for row in rows for word in extract_words(row[1])], 6, 1
    )
    assert_same_rows(group_variants(words_df, SpellingConfig(fewest=1)), expected)


def test_very_long_words_are_compared_without_truncation(spark):
    word = "ab" * 100_000
    pairs_df = one_edit.find_one_edit_pairs(
        make_words_df(spark, [word, word + "c", word[:-2] + "cc", "c" + word[1:]])
    )
    assert_same_rows(pairs_df, [(word, word + "c"), (word, "c" + word[1:])])


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(group_variants(extract_letter_runs(make_documents(spark, []))), [])


def test_rejects_dominance_that_allows_correction_cycles():
    pytest.raises(ValueError, SpellingConfig, dominance=1)
