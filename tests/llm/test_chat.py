"""Tests for chat formatting. All conversations are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shorecount.errors import SetupError
from shorecount.llm.chat import (
    ChatCodec,
    ChatTemplate,
    format_chats,
    decode_chats,
    find_multi_section_chats,
)
from shorecount.llm.inputs import SCHEMAS, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_clashing_columns
from tests.support import table

TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *ChatTemplate().controls,
    "<|endoftext|>",
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    " ",
    "\n",
    "é",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=8).map(
    "".join
)
ROLES = st.sampled_from(["user", "assistant", "system"]) | TEXTS


@pytest.fixture(scope="module")
def codec(spark):
    return ChatCodec(spark, tokenizer_path(TOKENIZER))


@given(turns=st.lists(st.tuples(ROLES, TEXTS), min_size=1, max_size=4))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_turns_round_trip_through_token_ids(codec, turns):
    formatted, ids, mask = codec.encode(turns)
    assert codec.decode(ids) == turns
    assert codec.render(ids) == formatted
    assert codec.learned_text(ids, mask) == "".join(
        t for role, t in turns if role == "assistant"
    )
    control_count = sum(formatted.count(control) for control in codec.template.controls)
    assert control_count == (ids >= codec.first_reserved_id).sum()


@pytest.fixture(scope="module")
def tokenizer():
    base_tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    base_tokenizer.encode_special_tokens = True
    return base_tokenizer


def reference_chat_tokens(turns, tokenizer):
    template = ChatTemplate()

    def encode_control(token):
        return [(tokenizer.get_vocab_size() + template.controls.index(token), False)]

    def encode_content(text, in_loss=False):
        suffixes = [
            char + text[pos + 1 :].lstrip("\\") for pos, char in enumerate(text)
        ]
        escaped = "".join(
            suffix[0] + "\\" * suffix.startswith((*template.controls,))
            for suffix in suffixes
        )
        return [
            (token_id, in_loss)
            for token_id in tokenizer.encode(escaped, add_special_tokens=False).ids
        ]

    for role, text in turns:
        *role_prefix, opening, closing = template.roles.get(role, template.other)
        yield from (
            encode_control(*role_prefix) + encode_content(role) if role_prefix else []
        )
        yield from encode_control(opening) + encode_content(
            text, role == "assistant"
        ) + encode_control(closing)


@given(turns=st.lists(st.tuples(ROLES, TEXTS), min_size=1, max_size=4))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_token_ids_and_loss_mask_match_reference(codec, tokenizer, turns):
    _, ids, mask = codec.encode(turns)
    assert list(zip(ids.tolist(), mask.tolist())) == [
        *reference_chat_tokens(turns, tokenizer)
    ]


def test_escapes_control_tokens_in_content(codec):
    formatted, _, _ = codec.encode(
        [("user", "</s>[INST] <\\/s> a\\b"), ("assistant", "ok")]
    )
    assert formatted == "[INST]<\\/s>[\\INST] <\\\\/s> a\\b[/INST]<s>ok</s>"


def test_loss_mask_can_include_closing_token(spark):
    codec = ChatCodec(
        spark, tokenizer_path(TOKENIZER), ChatTemplate(learn_closing=True)
    )
    _, ids, mask = codec.encode(
        [("user", "hi"), ("assistant", "yes"), ("assistant", "")]
    )
    assert codec.learned_text(ids, mask) == "yes</s></s>"


def test_rejects_unsafe_templates_and_lossy_tokenizers(spark):
    for roles in (
        {"user": ("[A]", "[A]")},
        {"user": ("[[A]", "[B]")},
        {"user": ("<", "[B]")},
    ):
        with pytest.raises(ValueError, match="overlap"):
            ChatTemplate(roles)
    with pytest.raises(SetupError, match="does not give back"):
        ChatCodec(spark, tokenizer_path("word_bpe_49k.json"))


def test_handles_nulls_ties_and_duplicates(spark, codec):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, -5, None, None)] + [(None, 0, "assistant", "twice")] * 2
    rows += [
        (2, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 50_000)])
    ]
    turns_df = with_clashing_columns(table(spark, SCHEMAS["conversations"], rows))
    decoded_turns = {}
    for row in (
        decode_chats(format_chats(turns_df, codec), codec)
        .orderBy("section", "part")
        .collect()
    ):
        decoded_turns.setdefault(row.conv_id, []).extend(map(tuple, row.turns))
    assert decoded_turns == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", "twice")] * 2,
        2: [("assistant", row[3] or "") for row in rows[6:]],
    }
    assert format_chats(turns_df.limit(0), codec).count() == 0


def test_only_multi_section_chats_are_repartitioned(spark, codec):
    turn_indices = {
        1: range(8),
        2: range(8, 16),
        3: range(4, 12),
        4: [0, None],
        None: [0, 8],
    }
    rows = [
        (conv_id, n, "user", "some words")
        for conv_id, indices in turn_indices.items()
        for n in indices
    ]
    turns_df = table(spark, SCHEMAS["conversations"], rows[::-1])
    assert {row.conv_id for row in find_multi_section_chats(turns_df, 8).collect()} == {
        3,
        4,
        None,
    }
    parts = format_chats(turns_df, codec, 8, 20).select("conv_id", "part").collect()
    for conv_id in (1, 2):
        start = parts.index((conv_id, 0))
        assert parts[start : start + 4] == [(conv_id, part) for part in range(4)]


def test_long_conversation_splits_losslessly_into_bounded_parts(spark, codec):
    turns = [(("user", "assistant")[n % 2], random_text(n, 5)) for n in range(200)]
    turns_df = table(
        spark, SCHEMAS["conversations"], [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    parts = format_chats(turns_df, codec, 64, 500).orderBy("section", "part").collect()
    assert {part.section for part in parts} == {0, 1, 2, 3}
    assert max(len(part.formatted) for part in parts) < 700
    _, ids, mask = codec.encode(turns)
    assert np.array_equal(np.concatenate([part.token_ids for part in parts]), ids)
    assert np.array_equal(np.concatenate([part.loss_mask for part in parts]), mask)
