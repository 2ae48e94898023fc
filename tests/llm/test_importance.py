"""Tests for importance resampling against a pure-Python word n-gram reference."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shorecount.llm import queries
from shorecount.llm.importance import SamplingConfig, rank_by_importance, resample
from shorecount.llm.word_features import NgramConfig
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, ngram_config):
    words = extract_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + size])) % ngram_config.buckets
        for size in range(1, ngram_config.longest + 1)
        for start in range(len(words) - size + 1)
    ]


def reference_importance_scores(rows, targets, percent=5, ngram_config=NgramConfig()):
    corpus_counts = Counter(
        bucket for row in rows for bucket in hash_ngrams(row[1], ngram_config)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, ngram_config)
    )
    corpus_total = corpus_counts.total() + ngram_config.buckets
    target_total = target_counts.total() + ngram_config.buckets
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in range(ngram_config.buckets)
    ]
    scored, eligible = [], []
    for doc_id, text, *_ in rows:
        buckets = hash_ngrams(text, ngram_config)
        digest = hashlib.sha256(
            f"42:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        log_weight = sum(log_ratios[bucket] for bucket in buckets)
        scored.append(
            [doc_id, len(buckets), log_weight, log_weight + gumbel_noise, None]
        )
        if len(extract_words(text)) >= 20:
            eligible.append(scored[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return list(map(tuple, scored))


def make_texts_df(spark, texts):
    return table(spark, "text string", [(text,) for text in texts])


def test_sample_corpus_ranking_matches_reference(spark, sample_dir):
    corpus = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    targets = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected = reference_importance_scores(
        list(zip(*corpus.to_pydict().values())), targets
    )
    assert_same_rows(queries.benchmark_importance(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "features", [NgramConfig(), NgramConfig(1, 7), NgramConfig(5, 100_000)]
)
def test_edge_case_rows_and_multi_chunk_texts_match_reference(spark, features):
    long_words = f"{'é' * 100_000} {'b' * 70_000}{'.' * 200_000}c,d{' ' * 70_000}"
    rows = [*make_edge_case_rows(), (9, long_words), (10, "_" * 70_000)]
    targets = [None, "", random_text(3)]
    corpus_df, target_df = map(
        with_clashing_columns,
        (make_documents(spark, rows), make_texts_df(spark, targets)),
    )
    ranked_df = rank_by_importance(
        corpus_df, target_df, SamplingConfig(share=0.7), features
    )
    assert_same_rows(
        ranked_df, reference_importance_scores(rows, targets, 70, features)
    )


def test_breaks_ties_by_id_regardless_of_partitioning(spark):
    rows = [(doc_id, random_text(1, 20)) for doc_id in range(1600)] + [
        (1600, random_text(1, 19))
    ]
    expected = reference_importance_scores(rows, [], 29)
    assert len({row[3] for row in expected if row[4]}) < 464
    ranked_df = rank_by_importance(
        make_documents(spark, rows).repartition(7),
        make_texts_df(spark, []),
        SamplingConfig(0.29),
    )
    assert_same_rows(ranked_df, expected)


def test_sampled_documents_resemble_target_and_preserve_columns(spark):
    rows = [
        (n, random_text(n, letters="ab" if n % 10 == 0 else "aeinorstlu"))
        for n in range(200)
    ]
    corpus_df = with_clashing_columns(make_documents(spark, rows))
    sampled_df = resample(
        corpus_df,
        make_texts_df(spark, [random_text(-n, letters="ab") for n in range(300, 400)]),
    )
    assert sampled_df.schema.names == corpus_df.schema.names
    assert [row.doc_id % 10 for row in sampled_df.collect()] == [0] * 10


def test_empty_corpus_returns_no_rows(spark):
    assert_same_rows(
        rank_by_importance(make_documents(spark, []), make_texts_df(spark, ["one"])), []
    )


def test_rejects_invalid_config():
    for make_config in (
        lambda: SamplingConfig(share=1.5),
        lambda: NgramConfig(0),
        lambda: NgramConfig(3, 2**30),
    ):
        pytest.raises(ValueError, make_config)
