"""Extract byte n-grams from texts of any length in bounded-size batches.

Each n-gram is a byte and its preceding context, packed into 64 bits with the current byte least
significant. A text has one n-gram per byte, plus one for the end marker.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shorecount.llm.batches import END_MARKER, sizes_to_offsets, chunk_by_size

CHUNK_GRAMS = 1 << 18

_CHUNKS_PER_BATCH = 10


class GramBatch(NamedTuple):
    """Consecutive ``grams``, with each chunk's offset in ``starts`` and text index in ``owners``."""

    grams: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    def add_up(self, values: np.ndarray, totals: np.ndarray) -> None:
        """Add each n-gram's value to its text's entry in ``totals``, in place."""
        np.add.at(
            totals, self.owners, np.add.reduceat(values, self.starts, dtype=np.float64)
        )


def count_grams_per_text(texts: pa.Array) -> np.ndarray:
    """Return the number of n-grams in each text."""
    return pc.binary_length(texts).to_numpy().astype(np.int64) + 1


def iter_gram_batches(
    texts: pa.Array, order: int, stretch: int = CHUNK_GRAMS
) -> Iterator[GramBatch]:
    """Yield batches of n-grams of ``order + 1`` bytes, in text order.

    Each text is split into chunks of ``stretch`` n-grams from its own start, so floating-point
    rounding in its sum doesn't depend on the other texts in the batch.
    """
    counts = count_grams_per_text(texts)
    mask = np.uint64(2 ** (8 * order + 8) - 1)
    padded = pc.binary_join_element_wise(
        END_MARKER * 7, texts.cast(pa.binary()), END_MARKER, b""
    )
    text_offsets = sizes_to_offsets(counts + 7)
    windows = np.ndarray(text_offsets[-1] - 7, ">u8", padded.buffers()[2], strides=(1,))

    chunk_counts = -(-counts // stretch)
    text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    offsets = (
        np.arange(len(text_indices)) - sizes_to_offsets(chunk_counts)[text_indices]
    ) * stretch
    chunk_starts = text_offsets[text_indices] + offsets
    sizes = np.minimum(counts[text_indices] - offsets, stretch)
    for first, last in chunk_by_size(sizes, _CHUNKS_PER_BATCH * stretch):
        start = chunk_starts[first]
        stop = chunk_starts[last - 1] + sizes[last - 1]
        # Drop the seven windows before each padded text, as they cross a text boundary.
        boundaries = (
            text_offsets[text_indices[first] + 1 : text_indices[last - 1] + 1] - start
        )
        is_valid = np.ones(stop - start, bool)
        is_valid[boundaries[:, None] - np.arange(1, 8)] = False
        grams = (windows[start:stop] & mask)[is_valid]
        yield GramBatch(
            grams, sizes_to_offsets(sizes[first:last])[:-1], text_indices[first:last]
        )


def hash_to_buckets(grams: np.ndarray, num_bits: int) -> np.ndarray:
    """Map each n-gram to one of ``2 ** num_bits`` buckets using Fibonacci hashing."""
    hashes = grams * np.uint64(0x9E3779B97F4A7C15)
    hashes >>= 64 - num_bits
    return hashes.view(np.int64)
