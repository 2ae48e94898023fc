"""Tests for adaptive match prediction within a text, checked against a byte-by-byte reference."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shorecount.llm.grams import CHUNK_GRAMS, iter_gram_batches
from shorecount.llm.recall import predict_matches, compute_bit_savings
from tests.llm.byte_coder import reference_byte_bits
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text


def compute_coded_bits(texts, cost_fn, chunk_size=CHUNK_GRAMS, predictors=3):
    bits = np.zeros(len(texts))
    for batch in iter_gram_batches(pa.array(texts), 0, chunk_size):
        costs = cost_fn(batch.grams)
        _, sources, outcomes, bounds = predict_matches(batch, predictors)
        batch.add_up(costs, bits)
        text_indices = batch.owners.repeat(np.diff(bounds))
        np.subtract.at(
            bits, text_indices, compute_bit_savings(outcomes, costs[sources], bounds)
        )
    return bits


def uneven(grams):
    return 0.25 + grams % 7


@pytest.mark.parametrize("stretch", [50, CHUNK_GRAMS])
def test_matches_reference_regardless_of_adjacent_texts(stretch):
    texts = [
        random_text(n % 30, 40 * (n % 30), letters="ab") for n in range(60)
    ] + EDGE_CASE_TEXTS[1:]
    texts += ["12345678", "12345678", "a" * 500, random_text(1) * 9]
    byte_arrays = [np.frombuffer(text.encode() + b"\xff", np.uint8) for text in texts]
    expected = [
        reference_byte_bits(text, uneven(data), stretch)
        for text, data in zip(texts, byte_arrays)
    ]
    actual = compute_coded_bits(texts, uneven, stretch)
    assert actual == pytest.approx(expected, rel=1e-5)
    assert actual.tolist() == [
        compute_coded_bits([text], uneven, stretch)[0] for text in texts
    ]


def test_continuation_probabilities_sum_to_one():
    prefix = "abaabbab" * 5
    texts = [prefix] + [prefix + "".join(suffix) for suffix in product("ab", repeat=9)]
    bits = []
    for text in texts:
        (batch,) = iter_gram_batches(pa.array([text]), 0)
        *_, outcomes, bounds = predict_matches(
            batch._replace(grams=batch.grams[:-1]), 3
        )
        bits.append(
            len(text)
            - compute_bit_savings(outcomes, np.ones(len(outcomes)), bounds).sum()
        )
    assert np.exp2(bits[0] - np.array(bits[1:])).sum() == pytest.approx(1, abs=1e-4)


def test_saves_no_bits_without_predictors():
    assert compute_coded_bits(
        ["ab" * 50], lambda grams: np.ones(len(grams)), predictors=0
    ).tolist() == [101]
