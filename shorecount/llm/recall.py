"""Adaptive match model that predicts bytes from long, hashed contexts earlier in the same text.

Each predictor tracks the byte that last followed the preceding 8, 16, 24, ... bytes. The one with
the longest previously seen context makes a *prediction*, which adds one bit to the byte's code:
hit or miss. The log-odds of that bit are the corpus model's log-odds for the predicted byte plus a
weight. A gate selects the weight by context length and by whether the source byte was itself
predicted correctly.

Weights start at 0 and are learned online. If ``q`` is the corpus model's probability of the
predicted byte, each weight is the Mantel-Haenszel log odds ratio of its gate's earlier predictions:

    ln((1 + sum of (1 - q) over hits) / (1 + sum of q over misses))

This requires only cumulative sums, so it can be vectorized over whole texts. As in a block
compressor, the match history and weights are reset for each chunk of a text.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shorecount.functions.draws import splitmix64_mix
from shorecount.llm.batches import sizes_to_offsets, chunk_by_size
from shorecount.llm.bit_models import COST_STEP
from shorecount.llm.grams import CHUNK_GRAMS, GramBatch

_WINDOW_BYTES = 8
_GRAMS_IN_CACHE = 1 << 15


class MatchPredictions(NamedTuple):
    """Ordered predictions for a batch, with those of chunk ``i`` at ``bounds[i]:bounds[i + 1]``.

    ``targets`` holds the batch position of each prediction, and ``sources`` the earlier position
    it copies from. Each outcome is encoded as ``2 * gate``, plus 1 for a hit.
    """

    targets: np.ndarray
    sources: np.ndarray
    outcomes: np.ndarray
    bounds: np.ndarray


def predict_matches(batch: GramBatch, n_predictors: int) -> MatchPredictions:
    """Run ``n_predictors`` match predictors, using only earlier bytes from the same chunk."""
    bounds = np.append(batch.starts, len(batch.grams))
    block_results = []
    for first, last in chunk_by_size(np.diff(bounds), _GRAMS_IN_CACHE):
        start = bounds[first]
        data = batch.grams[start : bounds[last]].astype(np.uint8)
        targets, sources, outcomes, block_bounds = _predict_block(
            data, bounds[first : last + 1] - start, n_predictors
        )
        block_results.append(
            (targets + start, sources + start, outcomes, np.diff(block_bounds))
        )
    *predictions, counts = map(np.concatenate, zip(*block_results))
    return MatchPredictions(*predictions, sizes_to_offsets(counts))


def compute_bit_savings(
    outcomes: np.ndarray, costs: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return bits saved per prediction, given the corpus model's ``costs`` of the predicted grams."""
    savings = np.zeros(len(outcomes))
    for first, last in chunk_by_size(np.diff(bounds), _GRAMS_IN_CACHE):
        block = slice(bounds[first], bounds[last])
        counts = np.diff(bounds[first : last + 1])
        savings[block] = _compute_block_savings(outcomes[block], costs[block], counts)
    return savings


def _predict_block(
    data: np.ndarray, bounds: np.ndarray, n_predictors: int
) -> MatchPredictions:
    chunk_starts = np.repeat(bounds[:-1], np.diff(bounds))
    offsets = np.arange(len(data)) - chunk_starts
    padded = data.tobytes() + bytes(_WINDOW_BYTES)
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()
    sources = np.full(len(data), -1)
    best_predictor = np.zeros(len(data), np.int8)

    # A context can repeat only where its shorter suffix also repeats.
    is_candidate = np.ones(len(data), bool)
    hashes = np.zeros(len(data), np.uint64)
    for predictor in range(n_predictors):
        length = _WINDOW_BYTES * (predictor + 1)
        positions = np.flatnonzero(is_candidate & (offsets >= length))
        hashes[positions] = context_hashes = splitmix64_mix(
            hashes[positions] + windows[positions - length]
        )

        # Sorting by (hash, offset) puts each context directly after its previous occurrence.
        keys = context_hashes.view(np.int64) & -CHUNK_GRAMS | offsets[positions]
        for start, stop in pairwise(np.searchsorted(positions, bounds).tolist()):
            keys[start:stop].sort()
        pairs = np.flatnonzero((keys[1:] ^ keys[:-1]) & -CHUNK_GRAMS == 0)
        earlier, later = (
            chunk_starts[positions[idx]] + keys[idx] % CHUNK_GRAMS
            for idx in (pairs, pairs + 1)
        )
        is_match = windows[earlier - _WINDOW_BYTES] == windows[later - _WINDOW_BYTES]
        is_match &= chunk_starts[earlier] == chunk_starts[later]
        earlier = earlier[is_match]
        later = later[is_match]

        sources[later], best_predictor[later] = earlier, predictor
        is_candidate[:] = False
        is_candidate[earlier] = is_candidate[later] = True

    targets = np.flatnonzero(sources >= 0)
    hits = np.zeros(len(data), np.int8)
    sources = sources[targets]
    hits[targets] = data[targets] == data[sources]
    gates = 2 * best_predictor[targets] + hits[sources]
    return MatchPredictions(
        targets, sources, 2 * gates + hits[targets], np.searchsorted(targets, bounds)
    )


def _compute_block_savings(
    outcomes: np.ndarray, costs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    order = np.argsort(outcomes >> 1, kind="stable")
    gates = outcomes[order] >> 1
    hits = outcomes[order] & 1
    chunk_ids = np.repeat(np.arange(len(counts)), counts)[order]
    probs = np.exp2(-costs[order].astype(np.float64))
    starts = np.flatnonzero(np.diff(gates, prepend=-1) | np.diff(chunk_ids, prepend=-1))
    sizes = np.diff(starts, append=len(gates))

    def accumulate_evidence(evidence: np.ndarray) -> np.ndarray:
        """Return 1 plus the exclusive prefix sum per gate and chunk, in exact fixed point."""
        prefix_sums = sizes_to_offsets(np.rint(evidence / COST_STEP).astype(np.int64))[
            :-1
        ]
        return 1 + COST_STEP * (prefix_sums - prefix_sums[starts].repeat(sizes))

    odds_ratios = accumulate_evidence(hits * (1 - probs)) / accumulate_evidence(
        (1 - hits) * probs
    )
    gains = np.where(hits, odds_ratios, 1) / (1 + probs * (odds_ratios - 1))
    savings = np.empty(len(gains))
    savings[order] = COST_STEP * np.rint(np.log2(gains) / COST_STEP)
    return savings
