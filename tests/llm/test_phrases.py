"""Tests for predicting phrases repeated in a corpus, checked against a reference implementation."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from shorecount.llm.bit_models import ContextPredictors
from shorecount.llm.context_mixing import score_texts, train_model
from shorecount.llm.grams import iter_gram_batches
from shorecount.llm.phrases import split_phrases
from tests.llm.byte_coder import (
    reference_byte_bits,
    reference_phrase_bits,
    split_reference_phrases,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.llm.test_language_models import reference_ngrams

# Synthetic texts. After the shared prefix, two suffixes are equally frequent and a third is rarer.
ONCE, TWICE, OPENING = (random_text(seed, 400) for seed in (1, 2, 3))
SHARED_PREFIX_TEXTS = [
    f"{OPENING} {random_text(seed, 100)}" for seed in (4, 4, 5, 5, 6)
]
TRAINING_TEXTS = [ONCE, TWICE, TWICE, *SHARED_PREFIX_TEXTS, "", ""]
TEXTS = [
    ONCE,
    TWICE,
    *SHARED_PREFIX_TEXTS[1:],
    f"{random_text(7)} Ж {TWICE[500:]} Ж {TWICE[500:]}",
    OPENING,
    "",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        make_documents(spark, enumerate(TRAINING_TEXTS)),
        ContextPredictors(table_bits=4),
    )


@pytest.fixture(scope="module")
def costs(model):
    ngrams = [np.array(reference_ngrams(text, 5), np.uint64) for text in TEXTS]
    return np.split(
        model.costs(np.concatenate(ngrams)),
        np.cumsum([len(text_ngrams) for text_ngrams in ngrams]),
    )


@pytest.fixture(scope="module")
def bits(spark, model):
    return score_sample_texts(spark, model)


def score_sample_texts(spark, model):
    return [
        row.bits
        for row in score_texts(make_documents(spark, enumerate(TEXTS)), model).collect()
    ]


def test_phrase_boundaries_match_reference_regardless_of_adjacent_texts():
    texts = (
        [random_text(n, 7 * n) for n in range(80)]
        + EDGE_CASE_TEXTS[1:]
        + ["\x00" * 500]
    )
    (batch,) = iter_gram_batches(pa.array(texts), 5)
    data = batch.grams.astype(np.uint8).tobytes()
    bounds = split_phrases(batch).bounds
    actual = [data[start:stop] for start, stop in pairwise(bounds)]
    assert actual == [
        phrase for text in texts for phrase in split_reference_phrases(text)
    ]
    assert 100 < len(data) / len(actual) < 200 and len(actual[-1]) == 501


def test_scores_match_reference_implementation(bits, costs):
    expected = [
        reference_phrase_bits(*pair, TRAINING_TEXTS) for pair in zip(TEXTS, costs)
    ]
    assert bits == pytest.approx(expected)


def test_saves_bits_only_for_text_repeated_in_training_corpus(bits, costs):
    assert bits[0] == pytest.approx(reference_byte_bits(ONCE, costs[0]))
    assert 0 < bits[1] < reference_byte_bits(TWICE, costs[1]) / 4


def test_scores_are_independent_of_broadcast_table_size(spark, model, bits):
    assert (
        score_sample_texts(spark, replace(model, contexts=ContextPredictors())) == bits
    )


def test_phrase_prediction_can_be_disabled(spark):
    base_model = train_model(
        make_documents(spark, enumerate(SHARED_PREFIX_TEXTS)),
        ContextPredictors((5,), phrases=False),
    )
    assert base_model.sequels.isEmpty()
