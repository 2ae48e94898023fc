"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shorecount.llm import crowds, near_dedup
from shorecount.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shorecount.llm.shingles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_dedup(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    components = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 5 * len(left & right) >= 4 * len(left | right):
            components[components == max(components[i], components[j])] = min(
                components[i], components[j]
            )
    return [
        (n, len(shingle_sets[n]), min_id, min_id == n)
        for n, min_id in enumerate(components.tolist())
    ]


def make_near_duplicates(count, seed):
    """Generate texts by editing a few words of earlier ones, with many near the similarity threshold."""
    rng = random.Random(seed)
    word_lists = [random_text(n, 80).split() for n in range(3)]
    while len(word_lists) < count:
        words = list(rng.choice(word_lists[: rng.choice([3, count])]))
        for _ in range(rng.randrange(7)):
            words[rng.randrange(80)] = f"edit{rng.randrange(999)}"
        word_lists.append(words)
    return rng.sample([" ".join(words) for words in word_lists], count)


@pytest.mark.parametrize(("size", "block"), [(5, 512), (2, 6)])
def test_matches_brute_force_regardless_of_block_size(spark, size, block):
    texts = (
        make_near_duplicates(300, size)
        + EDGE_CASE_TEXTS * 2
        + ["a b c d e", "a b c d e f"]
    )
    similarity = Similarity(shingle_words=size, block_documents=block)
    groups_df = near_duplicate_groups(
        make_documents(spark, enumerate(texts)), similarity
    )
    assert sorted(groups_df.collect()) == brute_force_near_dedup(texts, size)


@pytest.fixture
def sizes(monkeypatch):
    """Record the number of documents in each comparison task that the test runs."""
    task_sizes = []
    original_spanning_links = near_dedup._spanning_links

    def record_task_sizes(tasks_df, *args):
        task_sizes.extend(
            row["count"] for row in tasks_df.groupBy("anchor", "task").count().collect()
        )
        return original_spanning_links(tasks_df, *args)

    monkeypatch.setattr(near_dedup, "_spanning_links", record_task_sizes)
    return task_sizes


def test_large_duplicate_cluster_takes_linear_work_in_small_tasks(spark, sizes):
    docs_df = make_documents(
        spark, [(n, f"{random_text(0, 200)} tail{n}") for n in range(3000)]
    )
    groups_df = near_duplicate_groups(docs_df, Similarity(block_documents=50))
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert max(sizes) < 200 and sum(sizes) < 4 * 3000


def test_pages_sharing_a_template_take_linear_work(spark, sizes):
    # Any two pages share 62% to 78% of their shingles, so only the added copies are near-duplicates.
    pages = [
        f"{random_text(0, 200)} {random_text(n + 1, 28 + n % 32)}" for n in range(3000)
    ]
    docs_df = make_documents(
        spark, enumerate(pages + [f"{page} again" for page in pages[:20]])
    )
    similarity = Similarity(block_documents=50)
    groups_df = near_duplicate_groups(docs_df, similarity).select(
        "doc_id", "component_id"
    )
    assert dict(groups_df.collect()) == {n: n % 3000 for n in range(3020)}
    assert max(sizes) < 200 and sum(sizes) < similarity.bands * 3020


def test_splits_oversized_boilerplate_bucket_without_missing_duplicates(spark, sizes):
    rng = random.Random(5)
    phrases = [random_text(n + 1, 5) for n in range(40)]
    samples = [rng.sample(phrases, 10) for _ in range(1400)]
    samples += [[*sample[2:], *rng.sample(phrases, 2)] for sample in samples[:100]]
    pages = [" ".join([random_text(0), *sample]) for sample in samples]
    similarity = Similarity(shingle_words=2, block_documents=64)
    actual = near_duplicate_groups(
        make_documents(spark, enumerate(pages)), similarity
    ).collect()
    assert sorted(actual) == brute_force_near_dedup(pages, 2)
    assert sum(not row.kept for row in actual) >= 90
    assert max(sizes) < 200 and sum(sizes) < similarity.bands * len(pages)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_larger_band_size_does_not_increase_false_negative_rate(threshold):
    similarity = Similarity(threshold=threshold).with_band_size(18)
    assert (1 - threshold**18) ** similarity.bands <= (1 - threshold**6) ** 40


def test_every_duplicate_pair_in_oversized_bucket_shares_a_task(spark):
    rng = random.Random(3)
    suffixes = [
        random_text(rng.randrange(1, 150), rng.randrange(40)) for _ in range(200)
    ]
    rows = [
        (n % 190, f"{random_text(0, 100)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    members_df = spark.range(190).selectExpr(
        "0L AS anchor", "id AS doc_id", "0.5 AS load"
    )
    roots_df = spark.range(8).selectExpr("id AS node", "0L AS root")
    docs_df = make_documents(spark, rows).select("doc_id", "text")
    tasks_by_doc = {n: set() for n in range(190)}
    for row in crowds.plan_comparisons(
        members_df, roots_df, docs_df, 5, Fraction(4, 5)
    ).collect():
        tasks_by_doc[row.doc_id].add(row.task)

    shingle_sets = [(n, shingles(text, 5)) for n, text in rows]
    duplicate_pairs = [
        (i, j)
        for (i, left), (j, right) in combinations(shingle_sets, 2)
        if i != j and max(i, j) >= 8 and 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert duplicate_pairs and all(
        tasks_by_doc[i] & tasks_by_doc[j] for i, j in duplicate_pairs
    )
    assert not all(tasks_by_doc.values())


def test_overlaps_are_exact():
    texts = make_near_duplicates(120, 1) + [random_text(9, 3000)] * 20 + ["", "one"]
    shingle_sets = [shingles(text, 2) for text in texts]
    expected = np.triu(
        [[len(left & right) for right in shingle_sets] for left in shingle_sets], 1
    )
    assert np.array_equal(ShingleSets.of(pa.array(texts), 2).overlaps(), expected)


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    texts = [f"a{n} b{n} {side}{n}" for n in range(4000) for side in "xy"]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(16)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.75 * 0.25 / 32


def test_handles_edge_case_rows(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, [*make_edge_case_rows(), (9, random_text(5).upper())])
    )
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (9, 105)").distinct()
    assert Counter(drop_near_duplicates(docs_df).collect()) == Counter(
        expected_df.collect()
    )
    assert near_duplicate_groups(docs_df.limit(0)).count() == 0
