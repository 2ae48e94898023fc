"""Tests for the context-mixing model and the word unigram baseline."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shorecount.llm.bit_models import ContextPredictors, Mixer
from shorecount.llm.context_mixing import score_texts, train_model
from shorecount.llm.grams import iter_gram_batches
from shorecount.llm.inputs import read_table
from shorecount.llm.unigram import unigram_scores
from tests.llm.byte_coder import reference_byte_bits
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

SMALL_CONTEXTS = ContextPredictors(table_bits=20)


@pytest.fixture(scope="module")
def corpus(spark, tiny_dir):
    return read_table(spark, tiny_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return train_model(corpus.filter("doc_id % 5 > 0"), SMALL_CONTEXTS)


def total_bits(df, model):
    return sum(row.bits for row in score_texts(df, model).collect())


def test_ngrams_are_padded_with_end_marker_on_both_sides():
    (batch,) = iter_gram_batches(pa.array(["skipped", "ab", ""])[1:], 2)
    assert batch.grams.tolist() == [0xFFFF61, 0xFF6162, 0x6162FF, 0xFFFFFF]
    assert (batch.starts.tolist(), batch.owners.tolist()) == ([0, 3], [0, 1])


@pytest.mark.parametrize("context", [b" the ", b"\xff" * 5, b"\x00\x01zq9"])
def test_next_byte_probabilities_sum_to_one(model, context):
    grams = np.arange(256, dtype=np.uint64) + np.uint64(int.from_bytes(context) << 8)
    assert (2.0 ** -model.costs(grams)).sum() == pytest.approx(1, abs=1e-4)


def test_learned_mixing_outperforms_uniform_mixing_and_deflate_on_held_out_text(
    corpus, model
):
    held_out_df = corpus.filter("doc_id % 5 = 0")
    uniform_model = replace(
        model, parameters=Mixer(len(SMALL_CONTEXTS.orders)).parameters
    )
    deflated = zlib.compress(
        "".join(row.text for row in held_out_df.collect()).encode(), 9
    )
    learned_bits = total_bits(held_out_df, model)
    assert learned_bits < 0.95 * total_bits(
        held_out_df, uniform_model
    ) and learned_bits < 0.8 * 8 * len(deflated)
    assert (
        total_bits(held_out_df.selectExpr("doc_id", "reverse(text) AS text"), model)
        > 2 * learned_bits
    )


def test_model_is_independent_of_partitioning(corpus, model):
    retrained = train_model(
        corpus.filter("doc_id % 5 > 0").repartition(5), SMALL_CONTEXTS
    )
    assert np.array_equal(retrained.parameters, model.parameters)
    assert sorted(retrained.counts.collect()) == sorted(model.counts.collect())
    assert retrained.known.toArrow().sort_by("gram") == model.known.toArrow().sort_by(
        "gram"
    )


def reference_ngrams(text, order):
    padded = b"\xff" * order + text.encode() + b"\xff"
    return [
        int.from_bytes(padded[n : n + order + 1]) for n in range(len(padded) - order)
    ]


def context_bit_pairs(grams, order):
    bit_strings = [f"{gram:064b}"[-8 * order - 8 :] for gram in grams]
    return [(bits[:pos], bits[pos]) for bits in bit_strings for pos in range(-8, 0)]


def reference_ngram_cost(gram, bit_counts, orders, parameters):
    weights = parameters[: -256 * 25].astype(float).reshape(len(orders), -1)
    calibration_curves = parameters[-256 * 25 :].reshape(256, 25)
    cost, partial_byte = 0, 1
    for pairs_by_order in zip(*(context_bit_pairs([gram], order) for order in orders)):
        weight_set, logits = 0, []
        for order_index, (context, bit) in enumerate(pairs_by_order):
            zeros, ones = bit_counts[context, "0"], bit_counts[context, "1"]
            logits.append(round(256 * math.log((ones + 0.3) / (zeros + 0.3))) / 256)
            if zeros + ones:
                weight_set = 4 * order_index + sum(
                    zeros + ones >= threshold for threshold in (1, 3, 9, 33)
                )
        mixed_logit = min(max(weights[:, weight_set] @ logits, -12), 12)
        p_one = 1 / (
            1
            + math.exp(
                -mixed_logit
                - np.interp(
                    mixed_logit, range(-12, 13), calibration_curves[partial_byte]
                )
            )
        )
        cost -= math.log2(p_one if bit == "1" else 1 - p_one)
        partial_byte = 2 * partial_byte + int(bit)
    return cost


@pytest.mark.parametrize("orders", [(0, 1, 2, 3, 4, 5), (1, 7)])
def test_context_counts_are_exact_regardless_of_broadcast_size(spark, settings, orders):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    # Synthetic test data.
    training_texts = [random_text(1, 300), random_text(2, 300), "é é é " * 40]
    texts = [
        training_texts[0],
        random_text(3, 100),
        random_text(3, 100),
        "é é é Ж#7 " * 9,
        "",
    ]
    trained_model = train_model(
        make_documents(spark, list(enumerate(training_texts))),
        ContextPredictors(orders, 4),
    )
    df = make_documents(spark, [(None, text) for text in texts])
    actual_bits = [row.bits for row in score_texts(df, trained_model).collect()]

    grams = [
        gram for text in training_texts for gram in reference_ngrams(text, orders[-1])
    ]
    bit_counts = Counter(
        pair for order in orders for pair in context_bit_pairs(grams, order)
    )
    for text, bits in zip(texts, actual_bits, strict=True):
        grams = reference_ngrams(text, orders[-1])
        costs = [
            reference_ngram_cost(gram, bit_counts, orders, trained_model.parameters)
            for gram in grams
        ]
        assert bits == pytest.approx(reference_byte_bits(text, costs))

    large_table_model = replace(trained_model, contexts=ContextPredictors(orders))
    assert [
        row.bits for row in score_texts(df, large_table_model).collect()
    ] == actual_bits


def test_edge_case_rows_are_scored_independently(spark, model):
    df = with_clashing_columns(make_documents(spark, make_edge_case_rows())).coalesce(1)
    results = score_texts(df, model, carried=["doc_id", "text"]).collect()
    assert [row[:2] for row in results] == [row[:2] for row in make_edge_case_rows()]
    grams = [
        np.array(reference_ngrams(row.text or "", 5), np.uint64) for row in results
    ]
    costs = np.split(
        model.costs(np.concatenate(grams)),
        np.cumsum([len(row_grams) for row_grams in grams]),
    )
    for row, row_costs in zip(results, costs):
        assert row.n_bytes == len(row_costs)
        assert row.bits == pytest.approx(reference_byte_bits(row.text or "", row_costs))
        assert row.score == pytest.approx(
            -row.bits_per_byte * row.n_bytes * math.log10(2)
        )
    assert score_texts(df.limit(0), model).count() == 0


def test_repeated_passage_costs_fewer_bits_per_repetition(spark, model):
    df = make_documents(
        spark,
        [(repeats, f"{random_text(1, 200)} " * repeats) for repeats in (1, 2, 50)],
    )
    bits_1x, bits_2x, bits_50x = (
        row.bits for row in sorted(score_texts(df, model).collect())
    )
    assert bits_2x - bits_1x < bits_1x / 2 and bits_50x - bits_2x < 48 * bits_1x / 10


def test_untrained_model_costs_eight_bits_per_byte(spark):
    df = make_documents(spark, [(1, "é")])
    assert (
        total_bits(df, train_model(df.limit(0), ContextPredictors(table_bits=8))) == 24
    )


@pytest.mark.parametrize("common_tokens", [0, 2, 100])
def test_unigram_scores_are_independent_of_broadcast_size(spark, common_tokens):
    training_df = make_documents(spark, [(1, "a A a b É"), (2, None)])
    df = with_clashing_columns(
        make_documents(spark, [(3, "A B é"), (3, "A B é"), (None, None)])
    )
    results = unigram_scores(df, training_df, common_tokens).orderBy("key").collect()
    assert [row[1:] for row in results] == [
        (1, 1, 7, pytest.approx(math.log10(3 / 12))),
        (4, 3, 7, pytest.approx(math.log10(4 * 2 * 1 * 3 / 12**4))),
    ]
