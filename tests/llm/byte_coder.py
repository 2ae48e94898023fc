"""Pure-Python reference implementations of the long-context byte and phrase predictors."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

from xxhash import xxh3_64_digest

from shorecount.llm.grams import CHUNK_GRAMS


def reference_byte_bits(
    text: str, costs: Sequence[float], chunk_size: int = CHUNK_GRAMS
) -> float:
    """Return the bit cost of a text and its end marker, given the corpus model's per-byte costs."""
    return sum(_iter_adaptive_costs(text, costs, chunk_size))


def reference_phrase_bits(
    text: str, costs: Sequence[float], training_texts: Sequence[str]
) -> float:
    """Return the bit cost as in ``reference_byte_bits``, also predicting phrases from ``training_texts``."""
    successor_counts = defaultdict(Counter)
    for context, phrase in (
        pair
        for doc in training_texts
        for pair in pairwise(split_reference_phrases(doc))
    ):
        successor_counts[context][_hash_phrase(phrase)] += 1
    adaptive_costs = _iter_adaptive_costs(text, costs, CHUNK_GRAMS)
    total = 0.0
    for context, phrase in pairwise([None, *split_reference_phrases(text)]):
        bits = sum(islice(adaptive_costs, len(phrase)))
        count, predicted_hash = max(
            ((n, digest) for digest, n in successor_counts[context].items()),
            default=(1, None),
        )
        if count > 1:
            probability = (count - 1) / successor_counts[context].total()
            bits -= math.log2(1 - probability)
            if predicted_hash == _hash_phrase(phrase):
                bits = -math.log2(probability + 2**-bits)
        total += bits
    return total


def split_reference_phrases(text: str) -> list[bytes]:
    """Split a single-chunk text into phrases at boundaries chosen by hashing byte 6-grams."""
    data, boundaries, last_candidate = text.encode() + b"\xff", [0], 0
    for pos in range(1, len(data)):
        gram = int.from_bytes(data[max(pos - 6, 0) : pos].rjust(6, b"\xff"))
        if gram * 0x9E3779B97F4A7C15 % 2**64 < 2**64 // 128:
            boundaries += [pos] if pos - last_candidate >= 16 else []
            last_candidate = pos
    return [data[start:stop] for start, stop in pairwise([*boundaries, len(data)])]


def _hash_phrase(phrase: bytes) -> int:
    return int.from_bytes(xxh3_64_digest(phrase), "little", signed=True)


def _iter_adaptive_costs(
    text: str, costs: Sequence[float], chunk_size: int
) -> Iterator[float]:
    data = text.encode() + b"\xff"
    for pos, byte in enumerate(data):
        if pos % chunk_size == 0:
            last_seen = {}
            hit_positions = set()
            evidence = Counter()
        bits = float(costs[pos])
        contexts = [
            data[pos - length : pos]
            for length in (24, 16, 8)
            if length <= pos % chunk_size
        ]
        if longest_match := next(filter(last_seen.__contains__, contexts), None):
            match_pos = last_seen[longest_match]
            match_state = (len(longest_match), match_pos in hit_positions)
            prior = 2 ** -float(costs[match_pos])
            odds = (
                prior
                / (1 - prior)
                * (1 + evidence[match_state, True])
                / (1 + evidence[match_state, False])
            )
            if data[match_pos] == byte:
                bits -= math.log2(odds / (1 + odds) / prior)
                evidence[match_state, True] += 1 - prior
                hit_positions.add(pos)
            else:
                bits -= math.log2(1 / (1 + odds) / (1 - prior))
                evidence[match_state, False] += prior
        last_seen |= dict.fromkeys(contexts, pos)
        yield bits
