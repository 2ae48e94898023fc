"""Hashed word n-gram features, built from pre-tokenised words and their offsets.

No training is required: the pre-tokeniser splits on a single regular expression. Each n-gram is
represented by a pair of offsets, from the start of its first word to the end of its last.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from shorecount.llm.batches import slice_by_text_size

# All ASCII characters except digits and lowercase letters. Anything else is a word character.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The pre-tokeniser uses on the order of 100 times its input size in memory, so input is chunked.
_CHUNK_BYTES = 2**16
_SLICE_BYTES = 2**22

# Capped because the Spark driver and every task hold an array with one value per bucket.
MAX_BUCKETS = 2**20


@dataclass(frozen=True)
class NgramConfig:
    """Settings for hashing n-grams of 1 to ``longest`` words by CRC-32 modulo ``buckets``."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need at least one word, and 1 to {MAX_BUCKETS} buckets"
            )

    @property
    def dtype(self) -> np.dtype:
        """The dtype used to encode bucket indices in the ``features`` column."""
        return np.dtype("<u2" if self.buckets <= 2**16 else "<u4")

    def unpack(self, features: pa.Array) -> Iterator[np.ndarray]:
        """Decode each value of the ``features`` column into an array of bucket indices."""
        return (np.frombuffer(value.as_buffer(), self.dtype) for value in features)


def with_hashed_ngrams(texts: DataFrame, config: NgramConfig) -> DataFrame:
    """Replace ``text``, which must not be null, with ``n_words`` and the packed ``features``."""
    output_columns = {
        "n_words": lit(None).cast("long"),
        "features": lit(None).cast("binary"),
    }
    schema = texts.drop("text").withColumns(output_columns).schema
    return texts.mapInArrow(lambda batches: _hash_texts(batches, config), schema)


def count_features_by_bucket(hashed: DataFrame, config: NgramConfig) -> np.ndarray:
    """Count features per bucket across all rows. Each task emits one partial count per bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(config.buckets, np.int64)
        for batch in batches:
            for buckets in config.unpack(batch["features"]):
                np.add.at(counts, buckets, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = hashed.select("features").mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(config.buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _hash_texts(
    batches: Iterable[pa.RecordBatch], config: NgramConfig
) -> Iterator[pa.RecordBatch]:
    splitter = Split(Regex(_SEPARATORS), "removed")
    for batch in slice_by_text_size(batches, _SLICE_BYTES):
        lowercased = pc.ascii_lower(batch["text"]).cast(pa.large_binary()).to_pylist()
        word_counts, packed = zip(
            *(_hash_text(text, splitter, config) for text in lowercased)
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(word_counts, pa.int64()))
            .append_column("features", pa.array(packed, pa.binary()))
        )


def _hash_text(text: bytes, splitter: Split, config: NgramConfig) -> tuple[int, bytes]:
    """Return the word count and packed bucket indices. Chunks overlap so n-grams can span them."""
    n_words, packed, overlap = 0, [], ()
    for chunk in _iter_text_chunks(text):
        pretokenized = PreTokenizedString(" ".join([*overlap, chunk]))
        splitter.pre_tokenize(pretokenized)
        splits = pretokenized.get_splits(
            offset_referential="normalized", offset_type="byte"
        )
        if len(splits) == len(overlap):
            continue
        words, offsets, _ = zip(*splits)
        joined = " ".join(words).encode()
        spans = _iter_ngram_offsets(offsets, len(overlap), config.longest)
        hashes = np.array([crc32(joined[start:end]) for start, end in spans], np.uint32)
        packed.append((hashes % config.buckets).astype(config.dtype).tobytes())
        n_words += len(words) - len(overlap)
        overlap = words[max(len(words) - config.longest + 1, 0) :]
    return n_words, b"".join(packed)


def _iter_ngram_offsets(
    offsets: Iterable[tuple[int, int]], n_overlap: int, max_n: int
) -> Iterator[tuple[int, int]]:
    """Yield offsets into the space-joined text for n-grams ending after the ``n_overlap`` words."""
    lengths = np.diff(np.fromiter(chain.from_iterable(offsets), np.int64))[::2]
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends.tolist()
    return chain.from_iterable(
        zip(
            starts[max(n_overlap - n_preceding, 0) :],
            ends[max(n_overlap, n_preceding) :],
        )
        for n_preceding in range(max_n)
    )


def _iter_text_chunks(text: bytes) -> Iterator[str]:
    """Split the text into chunks at word boundaries. Invalid UTF-8 is replaced with U+FFFD."""
    separators = re.compile(_SEPARATORS.encode())
    start = 0
    while start < len(text):
        boundary = separators.search(text, start + _CHUNK_BYTES)
        stop, next_start = boundary.span() if boundary else (len(text), len(text))
        yield text[start:stop].decode(errors="replace")
        start = next_start
