"""Helpers for the Arrow batches of texts that tasks receive."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# UTF-8 never has this byte. It ends a text, and stands for what precedes its start.
END_MARKER = b"\xff"

# Per byte: whether it is the first in UTF-8 only of characters that are not white space.
_IS_WORD_START_BYTE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xEE])


def chunk_by_size(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs ``(start, stop)`` that exceed ``budget`` by at most their last item."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(before // budget, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slices with about ``most_bytes`` in the column ``text``, which must have no nulls."""
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), most_bytes
        ):
            yield batch.slice(start, stop - start)
            # Arrow would keep what the slice's work has freed, where NumPy can't use it.
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and the bounds of each text's words in it."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(is_word), sizes_to_offsets(is_word)[parts.offsets.to_numpy()]


def split_keeping_spaces(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Pieces that join up to the texts, in one array, and the bounds of each text's pieces in it.

    The space before a word opens the word's piece, and the newline before one is a piece itself.
    """
    encoded = [text.encode() for text in texts]
    bounds = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64))
    data = np.frombuffer(b"".join([*encoded, END_MARKER]), np.uint8)
    opens = _IS_WORD_START_BYTE[data]
    opens[bounds] = False
    space, newline = (opens[1:] & (data[:-1] == byte) for byte in b" \n")

    cuts = np.append(space | newline, False)
    cuts[1:] |= newline
    cuts[bounds] = True
    starts = np.flatnonzero(cuts)
    pieces = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, data))
    )
    return pieces, np.searchsorted(starts, bounds)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Each text as its words, with A to Z in lower case and one space between them."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.binary_join(
        pc.ascii_split_whitespace(trimmed), pa.scalar(" ", texts.type)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """One list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
