"""Minimizer-based text segmentation: identical windows fall in segments with identical anchors.

A window's *anchor* is its minimizer: the fixed-length substring with the lowest hash, leftmost on
ties. It depends only on the window's content. A *segment* is a run of windows with the same anchor
position, so every window belongs to exactly one segment, and adjacent segments overlap.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_digest

from shorecount.llm.batches import sizes_to_offsets, slice_by_text_size

_SLICE_BYTES = 2**22

# Number of windows processed at a time, chosen so that their arrays fit in the CPU cache.
_STRIDE = 2**15

# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1


def split_into_segments(
    texts: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    """Replace the binary ``text`` with one row of ``start, length, anchor, digest`` per segment.

    ``anchor`` and ``digest`` hash the anchor's and the segment's bytes. Sizes are in bytes.
    """
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, start int, length int, anchor long, digest long"
    return texts.mapInArrow(
        lambda batches: _segment_batches(batches, window_size, anchor_size), schema
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], window_size: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_size(batches, _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        data = b"".join(texts)
        offsets = sizes_to_offsets([len(text) for text in texts])
        # Windows starting at or after a text's limit would extend into the next text.
        start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
        edges = np.union1d(offsets, start_limits)
        for run_offsets, anchor_positions in _iter_anchor_runs(
            np.frombuffer(data, np.uint8), window_size, anchor_size
        ):
            splits = np.union1d(
                run_offsets, edges[(edges > run_offsets[0]) & (edges < run_offsets[-1])]
            )
            row = np.searchsorted(offsets, splits[:-1], "right") - 1
            in_bounds = splits[:-1] < start_limits[row]
            row = row[in_bounds]
            start = splits[:-1][in_bounds]
            stop = splits[1:][in_bounds] + window_size - 1
            anchor_start = anchor_positions[
                np.searchsorted(run_offsets, start, "right") - 1
            ]
            yield (
                batch.drop_columns("text")
                .take(row)
                .append_column("start", pa.array(start - offsets[row], pa.int32()))
                .append_column("length", pa.array(stop - start, pa.int32()))
                .append_column(
                    "anchor",
                    _hash_slices(data, anchor_start, anchor_start + anchor_size),
                )
                .append_column("digest", _hash_slices(data, start, stop))
            )


def _iter_anchor_runs(
    data: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of offsets and anchor positions for runs of windows that share an anchor."""
    num_windows = len(data) - window_size + 1
    run_offsets = anchor_positions = np.empty(0, np.int64)
    for start in range(0, num_windows, _STRIDE):
        selected = start + _select_anchors(
            data[start : start + _STRIDE + window_size - 1], window_size, anchor_size
        )
        run_starts = np.flatnonzero(
            np.diff(
                selected, prepend=anchor_positions[-1] if len(anchor_positions) else -1
            )
        )
        run_offsets = np.append(run_offsets, start + run_starts)
        anchor_positions = np.append(anchor_positions, selected[run_starts])
        if len(run_offsets) > _STRIDE:
            yield run_offsets, anchor_positions[:-1]
            run_offsets = run_offsets[-1:]
            anchor_positions = anchor_positions[-1:]
    if len(run_offsets):
        yield np.append(run_offsets, num_windows), anchor_positions


def _select_anchors(data: np.ndarray, window_size: int, anchor_size: int) -> np.ndarray:
    """Return the position of each window's anchor."""
    hashes = data.astype(np.uint32)
    for step in _doubling_shifts(anchor_size):
        hashes = (
            hashes[:-step] * np.uint32(pow(_HASH_MULTIPLIER, step, 2**32))
            + hashes[step:]
        )
    hashes *= np.uint32(_HASH_MULTIPLIER)
    min_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    for step in _doubling_shifts(window_size - anchor_size + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    return min_keys & (2**31 - 1)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``width`` by repeated doubling."""
    span = 1
    while span < width:
        yield min(span, width - span)
        span *= 2


def _hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    digests = [
        xxh3_64_digest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())
    ]
    return pa.array(np.frombuffer(b"".join(digests), "<i8"))
