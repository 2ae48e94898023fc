"""Tests that byte n-grams do not depend on how texts are chunked."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shorecount.llm.grams import iter_gram_batches
from tests.llm.corpus import random_text


def reference_ngrams(text, order):
    padded = b"\xff" * order + text.encode() + b"\xff"
    return [
        int.from_bytes(padded[i : i + order + 1]) for i in range(len(padded) - order)
    ]


@given(
    texts=st.lists(st.text(max_size=60), min_size=1, max_size=12),
    order=st.integers(0, 7),
    chunk_size=st.integers(1, 40),
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_bounded_batches_contain_all_ngrams_in_order(texts, order, chunk_size):
    actual = [[] for _ in texts]
    for batch in iter_gram_batches(
        pa.array(["sliced off", *texts])[1:], order, chunk_size
    ):
        assert len(batch.grams) <= 11 * chunk_size
        for text_index, grams in zip(
            batch.owners, np.split(batch.grams, batch.starts[1:]), strict=True
        ):
            actual[text_index] += grams.tolist()
    assert actual == [reference_ngrams(text, order) for text in texts]


def test_identical_texts_have_equal_sums_regardless_of_position():
    texts = pa.array([random_text(1, 400), "between", random_text(1, 400)])
    totals = np.zeros(3)
    for batch in iter_gram_batches(texts, order=2, stretch=37):
        batch.add_up(np.log(batch.grams), totals)
    assert totals[0] == totals[2]
    assert np.allclose(
        totals, [np.log(reference_ngrams(text, 2)).sum() for text in texts.to_pylist()]
    )
