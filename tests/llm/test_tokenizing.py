"""Tests that word-by-word tokenization matches full-text tokenization."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shorecount.llm import tokenizing
from shorecount.llm.chat import ChatCodec
from shorecount.llm.inputs import tokenizer_path
from shorecount.llm.tokenizing import BroadcastTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *"  \n\n\t\r\x85\xa0\u1680\u2003\u3000'.,!1aÉж字😀",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def byte_level(spark):
    return BroadcastTokenizer(spark, tokenizer_path(TOKENIZER), literal_specials=True)


def assert_same_ids(tokenizer, texts):
    for actual, expected in zip(
        tokenizer.encode_by_spaced_word(texts), tokenizer.encode(texts)
    ):
        assert np.array_equal(actual, expected)


@given(texts=st.lists(TEXTS, max_size=6))
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_per_word_encoding_matches_full_text_encoding(byte_level, texts):
    assert byte_level.is_byte_level()
    assert_same_ids(byte_level, texts)


def test_full_cache_does_not_change_token_ids(byte_level, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_KNOWN_BYTES", 0)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "a  ",
        "b\n\n",
        "c",
        random_text(1, 5000),
        "x" * 50_000,
    ]
    assert_same_ids(byte_level, texts)
    assert_same_ids(byte_level, texts)


def test_multi_word_token_is_not_split(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    tokenizer.add_tokens(["high tide"])
    tokenizer.save(str(tmp_path / "extended.json"))
    # The chat turn is synthetic.
    _, ids, _ = ChatCodec(spark, str(tmp_path / "extended.json")).encode(
        [("user", "high tide")]
    )
    assert ids[1:-1].tolist() == [tokenizer.token_to_id("high tide")]
