"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

A BWT has one *row* per suffix, in sorted order, which holds the symbol preceding that suffix.
Every string has its own terminator that sorts before all bytes, so the first rows are the strings'
empty suffixes, in order, and no common prefix extends past a terminator.

BWTs are merged without comparing or sorting any suffix again (Holt and McMillan, 2014). Given an
interleave of their rows that is sorted on the first ``h`` symbols, one pass over the BWTs yields
one sorted on ``h + 1``. The pass that separates two adjacent rows gives the length of their longest
common prefix, or LCP (Egidi and Manzini, 2017). A block of rows can split only if the block of its
shorter suffixes just did, so each pass reads only those blocks and long repeats cost nothing extra.
"""

from collections.abc import Sequence

import numpy as np

from shorecount.llm.batches import sizes_to_offsets

# A symbol is a byte value plus one, or the string terminator.
SYMBOL = np.dtype("<u2")
_END_SYMBOL = 0


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one or more strings, sorting their suffixes by prefix doubling."""
    ends = np.cumsum([len(string) for string in strings])
    symbols = np.insert(
        np.frombuffer(b"".join(strings), np.uint8).astype(SYMBOL) + 1, ends, _END_SYMBOL
    )
    tied = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int64)
    keys, width = _pack_prefix_keys(symbols, len(strings))
    while len(tied):
        order = np.argsort(keys)
        tied = tied.take(order)
        run_starts = np.flatnonzero(_change_mask(keys.take(order)))
        _, sizes, _ = _split(block_ids, tied, run_starts)
        tied = tied.compress((sizes > 1).repeat(sizes))
        keys = block_ids.take(tied) * len(symbols) + block_ids.take(tied + width)
        width = 2 * width
    bwt = np.empty_like(symbols)
    bwt[block_ids] = np.roll(symbols, 1)
    return bwt


class BwtShards:
    """The BWTs of several shards, with rows and strings numbered globally."""

    def __init__(self, transforms: Sequence[np.ndarray]) -> None:
        offsets = sizes_to_offsets([len(bwt) for bwt in transforms])
        inverse_lf = np.concatenate(
            [
                offset + np.argsort(bwt, kind="stable")
                for offset, bwt in zip(offsets, transforms)
            ]
        )
        self._before = np.concatenate(transforms)
        self._first = self._before[inverse_lf]
        # LF mapping: the row of the suffix that starts one symbol earlier.
        self._longer = np.empty_like(inverse_lf)
        self._longer[inverse_lf] = np.arange(len(inverse_lf))

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sorted on their first ``depth`` symbols, and the capped LCP array."""
        active = np.argsort(self._first, kind="stable")
        first = self._first.take(active)
        block_ids = np.zeros(len(first), np.int32)
        lcp = np.full(len(first), depth, np.int32)
        positions, _, _ = _split(
            block_ids,
            active,
            np.flatnonzero(_change_mask(first) | (first == _END_SYMBOL)),
        )
        lcp[positions] = 0
        for prefix_len in range(1, depth):
            symbols = self._before.take(active)
            order = np.argsort(symbols, kind="stable")[
                np.count_nonzero(symbols == _END_SYMBOL) :
            ]
            if not len(order):
                break
            active = active.take(order)
            run_starts = np.flatnonzero(
                _change_mask(symbols.take(order)) | _change_mask(block_ids.take(active))
            )
            active = self._longer.take(active)
            positions, sizes, is_split = _split(block_ids, active, run_starts)
            lcp[positions.compress(is_split)] = prefix_len
            is_split[:-1] |= is_split[1:]
            active = active.compress(is_split.repeat(sizes))
        # Rows still in the same block after the last pass stay in shard order.
        return np.argsort(block_ids, kind="stable"), lcp

    def suffixes(self, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, string id and length of every suffix of at least ``min_length`` bytes.

        All strings are traversed backwards from their terminators, so no suffix array is stored.
        """
        rows = np.flatnonzero(self._first == _END_SYMBOL)
        string_ids = np.arange(len(rows))
        length = 0
        results = [np.empty((3, 0), np.int64)]
        while len(rows):
            if length >= min_length:
                results.append(np.stack([rows, string_ids, np.full(len(rows), length)]))
            has_more = self._before[rows] != _END_SYMBOL
            rows = self._longer[rows[has_more]]
            string_ids = string_ids[has_more]
            length = length + 1
        return tuple(np.concatenate(results, axis=1))

    def repeats(
        self, width: int, copy_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the string id and length of each suffix whose ``width``-byte prefix is duplicated.

        Such suffixes form an interval of the merged order. Strings are weighted by ``copy_counts``.
        """
        order, lcp = self.merge(width)
        interval_ids = np.empty_like(order)
        interval_ids[order] = np.cumsum(lcp < width)
        rows, string_ids, lengths = self.suffixes(width)
        is_repeated = (
            np.bincount(interval_ids[rows], copy_counts[string_ids])[interval_ids[rows]]
            > 1
        )
        return string_ids[is_repeated], lengths[is_repeated]


def _pack_prefix_keys(symbols: np.ndarray, strings: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an int64; return the keys and symbols per key."""
    bits = (strings + 256).bit_length()
    digits = symbols + np.int64(strings)
    digits[symbols == _END_SYMBOL] = np.arange(strings)
    keys = np.zeros_like(digits)
    for offset in range(63 // bits):
        keys = keys << bits | np.roll(digits, -offset)
    return keys, 63 // bits


def _change_mask(values: np.ndarray) -> np.ndarray:
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return changes


def _split(
    block_ids: np.ndarray, members: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split blocks into the runs that begin at ``run_starts``, updating ``block_ids`` in place.

    ``members`` lists all members of those blocks in order. A block's id is its start position.
    Returns each run's position and size, and whether a new block boundary precedes it.
    """
    old_ids = block_ids.take(members.take(run_starts))
    was_boundary = _change_mask(old_ids)
    positions = old_ids + run_starts - np.maximum.accumulate(run_starts * was_boundary)
    sizes = np.concatenate([run_starts[1:], [len(members)]]) - run_starts
    block_ids[members] = positions.astype(block_ids.dtype).repeat(sizes)
    return positions, sizes, ~was_boundary
