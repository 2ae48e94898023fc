"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

An array counts the open windows at each fill level. Each document is placed in the existing or new
window that minimizes the sum of squared counts (Csirik et al., 2006). This keeps gaps of all sizes
available, so most windows end up exactly full.

Each task tokenizes and packs its own partition in a streaming pass. No shuffle is needed, and a
task holds only its open windows in memory.
"""

import heapq
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, spark_partition_id, xxhash64

from shorecount.errors import SetupError
from shorecount.llm.batches import slice_by_text_size
from shorecount.llm.columns import null_to_empty
from shorecount.llm.tokenizing import BroadcastTokenizer

ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "copy", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)
_TEXT_BYTES_PER_BATCH = 2 << 20
_TOKENS_PER_BATCH = 1 << 20

# Each additional copy of a document is delayed by up to this many tokens before packing.
_COPY_DELAY_TOKENS = 1 << 22


class Piece(NamedTuple):
    """A slice of token ``ids`` from one copy of a document, beginning at position ``start``."""

    doc_id: int | None
    copy: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` ids and the remainder, which may be empty."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class SumOfSquaresPacker:
    """Online bin packer that tracks one task's open windows by fill level."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.counts = np.zeros(window + 1, np.int32)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)
        self._tokens = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any completed windows. Split it only if it exceeds a window."""
        self._tokens += len(piece.ids)
        while len(piece.ids) >= self.window:
            head, piece = piece.cut(self.window)
            yield [head]
        if size := len(piece.ids):
            level = self.best_level(size)
            pieces = self._open[level].pop() if level else []
            self.counts[level] -= bool(level)
            # Copy the ids: a view would keep a long document in memory while the window is open.
            pieces.append(piece._replace(ids=piece.ids.copy()))
            if level + size == self.window:
                yield pieces
            else:
                self._open[level + size].append(pieces)
                self.counts[level + size] += 1

    def best_level(self, size: int) -> int:
        """Return the best fill level for an item, or 0 for a new window. Ties go to the highest."""
        levels = np.flatnonzero(self.counts[: self.window - size + 1] > 0)[::-1]
        added_costs = np.where(
            levels + size < self.window, 2 * self.counts[levels + size] + 1, 0
        )
        cost_deltas = added_costs - (2 * self.counts[levels] - 1)
        if len(levels) and cost_deltas.min() <= 2 * self.counts[size] + 1:
            return int(levels[cost_deltas.argmin()])
        return 0

    def finish(self, max_padding_ratio: float) -> Iterator[list[Piece]]:
        """Flush the open windows, redistributing the emptiest while padding exceeds the limit."""
        open_windows = [
            (level, pieces)
            for level in sorted(self._open)
            for pieces in self._open[level]
        ]
        padding = sum(self.window - level for level, _ in open_windows)
        unassigned: list[Piece] = []
        num_removed = 0
        while padding >= self.window and padding > max_padding_ratio * self._tokens:
            unassigned.extend(open_windows[num_removed][1])
            num_removed = num_removed + 1
            padding = padding - self.window
        for level, pieces in open_windows[num_removed:]:
            while unassigned and level < self.window:
                head, remainder = unassigned.pop().cut(self.window - level)
                pieces.append(head)
                level += len(head.ids)
                if len(remainder.ids):
                    unassigned.append(remainder)
            yield pieces


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 4096,
    pad_id: int = 0,
    max_padding_ratio: float = 0.005,
    by_word: bool = False,
) -> DataFrame:
    """Pack documents into rows of ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    ``eos_id`` is appended to every document, so a null or empty text is one token. ``token_ids``
    holds little-endian uint32 ids, padded to ``window`` unless ``n_tokens`` is a power of two. Each
    piece maps ``length`` of a document's ``doc_tokens`` ids, beginning at ``start``, to ``offset``
    in the sequence. Every row is packed; ``copy`` numbers the rows with the same (possibly null)
    ``doc_id`` within a partition, and copies share a sequence only by chance. Ties between windows
    go to the fullest. Other columns are ignored, and empty input produces no sequences.

    A document that fits in a window is split only at the end of a partition, and only as needed to
    reduce padding to ``max_padding_ratio`` of the partition's tokens. ``by_word`` encodes each
    distinct word once, which is several times faster but only correct for tokenizers that drop
    whitespace.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_file)
    if by_word and not tokenizer.drops_white_space():
        raise SetupError(
            f"{tokenizer_file} encodes white space, so it can't go word by word"
        )
    encode = (
        tokenizer.encode_by_word
        if by_word
        else lambda texts: tokenizer.encode(texts.tolist())
    )
    eos = np.array([eos_id], np.uint32)

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in slice_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            ids, offsets = encode(batch["text"])
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield doc_id, np.concatenate([ids[start:stop], eos])

    def iter_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = SumOfSquaresPacker(window)
        for piece in _space_out_duplicates(tokenize(batches)):
            yield from packer.add(piece)
        yield from packer.finish(max_padding_ratio)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            numbered = enumerate(
                iter_windows(chain([first], batches)), first["shard"][0].as_py() << 32
            )
            for sequences in batched(numbered, max(_TOKENS_PER_BATCH // window, 1)):
                yield _to_record_batch(sequences, window, pad_id)

    # Sort so that task retries see the same row order. The hash also randomizes document order.
    rows = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    ordered = rows.sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
    return ordered.withColumn("shard", spark_partition_id()).mapInArrow(
        pack_partition, _SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``token_ids``."""
    slice_expr = (
        f"substring(token_ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    pieces = sequences.select("sequence_id", inline("pieces"), "token_ids")
    return pieces.withColumn("token_ids", expr(slice_expr))


def _space_out_duplicates(
    documents: Iterable[tuple[int | None, np.ndarray]],
) -> Iterator[Piece]:
    """Number each id's copies and delay the later ones so a model can't repeat them from context."""
    rng = random.Random(0)
    pending = []
    tokens_seen = 0
    for doc_id, copies in groupby(documents, key=lambda document: document[0]):
        for copy, (_, ids) in enumerate(copies):
            tokens_seen += len(ids)
            release_at = tokens_seen + (
                rng.randrange(_COPY_DELAY_TOKENS) if copy else 0
            )
            heapq.heappush(
                pending,
                (release_at, tokens_seen, Piece(doc_id, copy, len(ids), 0, ids)),
            )
            while pending and pending[0][0] <= tokens_seen:
                yield heapq.heappop(pending)[-1]
    yield from (piece for *_, piece in sorted(pending))


def _to_record_batch(
    sequences: Iterable[tuple[int, list[Piece]]], window: int, pad_id: int
) -> pa.RecordBatch:
    columns = defaultdict(list)
    for sequence_id, pieces in sequences:
        ids = np.full(window, pad_id, "<u4")
        offset = 0
        piece_metadata = []
        for doc_id, copy, doc_tokens, start, piece_ids in pieces:
            piece_metadata.append(
                (doc_id, copy, start, len(piece_ids), doc_tokens, offset)
            )
            ids[offset : offset + len(piece_ids)] = piece_ids
            offset += len(piece_ids)
        columns["sequence_id"].append(sequence_id)
        columns["n_tokens"].append(offset)
        columns["token_ids"].append(
            ids[: offset if offset.bit_count() == 1 else window].tobytes()
        )
        columns["pieces"].append(piece_metadata)
    return pa.record_batch(
        {**columns, "pieces": pa.array(columns["pieces"], _PIECES_TYPE)}
    )
