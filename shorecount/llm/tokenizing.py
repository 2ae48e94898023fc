"""Run Hugging Face tokenizers inside Spark tasks."""

import os
import string
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shorecount.errors import SetupError
from shorecount.llm.batches import (
    to_list_array,
    chunk_by_size,
    split_keeping_spaces,
    split_words,
)

_CHARACTERS_PER_CALL = 20_000
_MAX_CACHED_WORDS = 500_000
_MOST_KNOWN_BYTES = 16 << 20

# The Latin, Greek and Cyrillic letters. No two of them combine under Unicode normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


class BroadcastTokenizer:
    """A ``tokenizers`` file that is broadcast so executors do not need a local copy.

    Each Python worker caches the objects it builds from the file in the broadcast value, so they
    are reused across all of the job's tasks on that worker.
    """

    def __init__(
        self, spark: SparkSession, path: str, literal_specials: bool = False
    ) -> None:
        """If ``literal_specials`` is set, special token strings are encoded as ordinary text."""
        if not Path(path).is_file():
            raise SetupError(f"there is no tokenizer file at {path}")
        self._literal_specials = literal_specials
        self._shared = spark.sparkContext.broadcast(
            {"file": Path(path).read_text("utf-8")}
        )

    @property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, loaded on first access."""
        worker_cache = self._shared.value
        if "tokenizer" not in worker_cache:
            # A task has one core, so the library's own threads would only compete for it.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(worker_cache["file"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = self._literal_specials
            worker_cache["tokenizer"] = tokenizer
        return worker_cache["tokenizer"]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts and each text's offsets into it."""
        return _flatten_ids(_encode_each(self.tokenizer, texts))

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but encode each distinct word once. The tokenizer must drop whitespace."""
        return self._recall(*split_words(texts))

    def encode_by_spaced_word(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode_by_word``, but keep each word's leading space, for byte-level tokenizers."""
        return self._recall(*split_keeping_spaces(texts))

    def is_byte_level(self) -> bool:
        """Return whether the only preprocessing is splitting on the byte-level regex."""
        tokenizer = self.tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(token.special and self._literal_specials for token in added_tokens)
        )

    def drops_white_space(self) -> bool:
        """Return whether a probe with all ASCII whitespace types encodes the same as its words."""
        probe = " It's 12\tbig,\n\n(odd)  wörds .\r\n- 's\x0b3\x0cend "
        return np.array_equal(self.encode([probe])[0], self.encode(probe.split())[0])

    def _recall(
        self, words: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs via the word cache, with ``bounds`` converted to token offsets."""
        worker_cache = self._shared.value
        if "words" not in worker_cache:
            worker_cache["words"] = _WordCache(self.tokenizer)
        dict_array = words.cast(pa.string()).dictionary_encode()
        ids_per_word = (
            worker_cache["words"].ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[bounds],
        )


class _WordCache:
    """A cache of token IDs by word. Once full, it stops adding entries and never evicts.

    Normalisation and pre-tokenization account for about 80% of the time to encode a word. To skip
    them, the cache probes once for how they map each letter and which punctuation ends a word. A
    word made of those letters, optionally followed by that punctuation, is passed directly to the
    model. This includes its leading space, which byte-level tokenizers treat as part of the word.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._spellings, self._marks = _letters_and_marks(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = to_list_array(*_flatten_ids([]))

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, encoding cache misses. ``words`` must be distinct."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        encoded = self._encode(misses.to_numpy(zero_copy_only=False))
        ids = pa.concat_arrays([self._ids, to_list_array(*_flatten_ids(encoded))])
        if (
            len(self._words) < _MAX_CACHED_WORDS
            and self._words.nbytes < _MOST_KNOWN_BYTES
        ):
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def _encode(self, words: Iterable[str]) -> Iterator[list[int]]:
        def encode_with_pipeline(text: str) -> list[int]:
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        letters = frozenset(map(chr, self._spellings)) - {" "}
        tokenize = self._tokenizer.model.tokenize
        encode_suffix = cache(encode_with_pipeline)
        for word in words:
            stem = word.rstrip(self._marks)
            if (stripped := stem.removeprefix(" ")) and letters.issuperset(stripped):
                tokens = tokenize(stem.translate(self._spellings))
                yield [token.id for token in tokens] + encode_suffix(word[len(stem) :])
            else:
                yield encode_with_pipeline(word)


def _letters_and_marks(tokenizer: Tokenizer) -> tuple[dict[int, str], str]:
    """Return a translation table for space and non-splitting letters, and word-ending punctuation."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if pre_tokenizer is None or any(token[0].isalpha() for token in added_tokens):
        return {}, ""

    def preprocess(text: str) -> list[str]:
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    char_map = {ord(" "): "".join(preprocess(" "))}
    for letter in _LETTERS:
        mapped = "".join(preprocess(letter))
        if preprocess(f"a{letter}a{letter}") == [f"a{mapped}a{mapped}"]:
            char_map[ord(letter)] = mapped
    return char_map, "".join(
        c for c in string.punctuation if preprocess(f"a{c}") == ["a", *preprocess(c)]
    )


def _encode_each(tokenizer: Tokenizer, texts: Sequence[str]) -> Iterator[list[int]]:
    for start, stop in chunk_by_size(
        np.fromiter(map(len, texts), np.int64), _CHARACTERS_PER_CALL
    ):
        for encoding in tokenizer.encode_batch_fast(
            texts[start:stop], add_special_tokens=False
        ):
            yield encoding.ids


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        bounds.append(len(ids))
    return np.array(ids, np.uint32), np.array(bounds)
