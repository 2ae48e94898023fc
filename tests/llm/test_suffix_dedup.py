"""Tests for merged BWTs against sorted suffixes, and for removed bytes against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shorecount.llm import queries, suffix_dedup
from shorecount.llm.burrows_wheeler import BwtShards, transform
from shorecount.llm.suffix_dedup import RepeatConfig, cut_repeats, remove_repeats
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=12).map(bytes), min_size=1
)


def sorted_suffixes(strings):
    return sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )


def reference_suffix_dedup(rows, width):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        t[pos : pos + width] for t in texts for pos in range(len(t) - width + 1)
    )
    results = []
    for (doc_id, *_), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if counts[text[pos : pos + width]] > 1:
                removal_mask[pos : pos + width] = b"x" * width
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


def assert_matches_reference(spark, rows, config):
    actual = cut_repeats(
        with_clashing_columns(make_documents(spark, rows)), config
    ).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in actual
    ]
    assert Counter(actual) == Counter(
        reference_suffix_dedup(rows, config.shortest_bytes)
    )


@given(STRINGS)
@settings(deadline=None)
def test_bwt_lists_symbol_preceding_each_sorted_suffix(strings):
    expected = [
        strings[n][pos - 1] + 1 if pos else 0 for _, n, pos in sorted_suffixes(strings)
    ]
    assert transform(strings).tolist() == expected


@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 13))
@settings(deadline=None)
def test_merged_shards_match_global_bwt_and_lcp_array(shards, depth):
    transforms = list(map(transform, shards))
    strings = sum(shards, [])
    order, _ = BwtShards(transforms).merge(13)
    assert np.concatenate(transforms)[order].tolist() == transform(strings).tolist()

    suffixes = [suffix[:depth] for suffix, *_ in sorted_suffixes(strings)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert BwtShards(transforms).merge(depth)[1].tolist() == expected_lcp


def test_sample_corpus_dedup_matches_reference(spark, tiny_dir):
    corpus = pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_suffix_dedup(
            list(zip(*corpus.to_pydict().values())), 200
        )
    ]
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    assert_same_rows(queries.repeated_passages(spark, tiny_dir), expected)


def test_handles_edge_case_rows_thresholds_overlaps_and_document_boundaries(spark):
    short, long, split = (
        random_text(seed)[:size] for seed, size in ((20, 199), (21, 200), (22, 250))
    )
    texts = [
        f"<{short}>",
        f"[{short}]",
        f"<{long}>",
        f"[{long}]",
        split[:99],
        split[99:],
        split,
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        "é" * 90_000 + "!",
        f"{random_text(23)}|{random_text(23)}",
    ]
    texts.append(random_text(7, 60_000)[30_000:70_000])
    assert_matches_reference(
        spark, [*make_edge_case_rows(), *enumerate(texts, start=20)], RepeatConfig()
    )


@pytest.mark.parametrize("width", [1, 9, 16])
def test_small_shards_and_merge_groups_do_not_change_results(spark, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(60)]
    assert_matches_reference(
        spark, [*rows, (60, "c")], RepeatConfig(width, 100, shards_per_merge=3)
    )


def test_merge_size_stays_bounded_for_highly_repeated_passage(spark, monkeypatch):
    original_merge = suffix_dedup._merge_shards

    def merge_with_size_limit(shard_group, window):
        if sum(map(len, shard_group["transform"].to_pylist())) > 200_000:
            raise MemoryError("too many segments in one merge")
        return original_merge(shard_group, window)

    monkeypatch.setattr(suffix_dedup, "_merge_shards", merge_with_size_limit)
    rows = [
        (n, f"{random_text(n, 40)} {random_text(0, 50)} {random_text(n + 999, 40)}")
        for n in range(1, 900)
    ]
    rows += [(n, random_text(5000)) for n in range(1000, 1500)]
    assert_matches_reference(spark, rows, RepeatConfig(shard_bytes=2048))


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    rows = [(1, "one éthe same😀 two"), (2, "©the same😁"), (3, None), (4, "short")]
    expected_rows = [(1, "one  two"), (2, ""), (3, None), (4, "short")]
    actual_df = remove_repeats(
        with_clashing_columns(make_documents(spark, rows)), RepeatConfig(8)
    )
    expected_df = with_clashing_columns(make_documents(spark, expected_rows))
    assert actual_df.schema.names == expected_df.schema.names
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert cut_repeats(make_documents(spark, [])).isEmpty()
