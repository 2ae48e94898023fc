"""Tests for line deduplication over sliding windows."""

import random
from collections import Counter

import pytest

from shorecount.llm.line_dedup import cut_repeated_lines, remove_repeated_lines
from tests.llm.corpus import make_documents, make_edge_case_rows, with_clashing_columns


def reference_line_dedup(texts, window_size):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank) - window_size + 1):
            indices, window = zip(*non_blank[start : start + window_size])
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), len(removed)


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_implementation(spark, size):
    rng = random.Random(size)
    lines = ["a", " a", "b\r", "c", "d", "e", "f", "ab", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60)]
    actual = (
        cut_repeated_lines(make_documents(spark, enumerate(texts)), size)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_removed_lines) for row in actual] == list(
        reference_line_dedup(texts, size)
    )


def test_merges_overlapping_windows_and_drops_emptied_documents(spark):
    docs_df = make_documents(
        spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny\nb\nc\nd"), (3, "b\nc\nd\n")]
    )
    spans = {
        row.doc_id: row.removed_spans for row in cut_repeated_lines(docs_df).collect()
    }
    assert spans == {1: [], 2: [(1, 4), (6, 8)], 3: [(0, 2)]}
    deduped_df = remove_repeated_lines(docs_df).select("doc_id", "text", "n_chars")
    assert sorted(deduped_df.collect()) == [(1, "a\nb\nc\nd", 7), (2, "x\ny", 3)]


def test_edge_case_rows_without_duplicates_are_unchanged(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, make_edge_case_rows())
    ).filter("NOT doc_id <=> 108")
    assert Counter(remove_repeated_lines(docs_df).collect()) == Counter(
        docs_df.collect()
    )
    assert remove_repeated_lines(docs_df.limit(0)).count() == 0


def test_null_doc_id_counts_as_first_occurrence(spark):
    docs_df = make_documents(
        spark, [(1, "a\nb\nc\nx"), (None, "a\nb\nc\ny"), (1, "a\nb\nc\nx")]
    )
    actual = Counter(row[:2] for row in cut_repeated_lines(docs_df).collect())
    assert actual == {(None, "a\nb\nc\ny"): 1, (1, "x"): 2}
