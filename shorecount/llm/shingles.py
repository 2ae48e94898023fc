"""Shingle sets, min-max hash signatures and exact pairwise overlaps for a batch of texts."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shorecount.functions.draws import splitmix64_mix
from shorecount.llm.batches import sizes_to_offsets, chunk_by_size, split_words

TEXT_BYTES_PER_BATCH = 2 << 20

_SHINGLES_IN_CACHE = 1 << 15
_LOW_DOC_FREQUENCY = 16
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes: set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, sorted."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the set of distinct word shingles for each text, with ASCII letters lowercased.

        A text shorter than ``shingle_words`` yields a single shingle of all its words. A text with
        no words yields an empty set.
        """
        words, bounds = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero padding completes a short text's only shingle and stops shingles from spanning texts.
        word_counts = np.diff(bounds)
        shifts = np.arange(len(texts)) * shingle_words
        padded = np.zeros(len(words) + (len(texts) + 1) * shingle_words, np.uint64)
        padded[np.arange(len(words)) + np.repeat(shifts, word_counts)] = hashes[
            encoded.indices.to_numpy()
        ]
        shingles = _combine_hashes(
            padded[i : i - shingle_words] for i in range(shingle_words)
        )

        starts = bounds[:-1] + shifts
        stops = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        sets = [
            _deduplicate_sorted(shingles[start:stop])
            for start, stop in zip(starts, stops)
        ]
        return cls(
            np.concatenate(sets), sizes_to_offsets(np.array([len(s) for s in sets]))
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have the same digest."""
        return [
            xxhash.xxh3_128_digest(self.hashes[a:b]) for a, b in pairwise(self.bounds)
        ]

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return each set's signature: its minimum under each permutation, followed by the maxima.

        Two sets match on any given value with probability equal to their Jaccard similarity. One
        pass yields both the minimum and the maximum, and since a shingle cannot be both, their
        matches are negatively correlated (Ji et al., "Min-max hash for Jaccard similarity", 2013).
        An empty set has an all-zero signature.
        """
        seeds = splitmix64_mix(np.arange(1, n_permutations + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        min_max = np.empty((2, n_permutations, len(non_empty)), np.uint32)
        for first, last in chunk_by_size(self.sizes[non_empty], _SHINGLES_IN_CACHE):
            starts = self.bounds[non_empty[first:last]]
            values = self.hashes[
                starts[0] : self.bounds[non_empty[last - 1] + 1]
            ].astype(np.uint32)
            starts = starts - starts[0]
            for i in range(n_permutations):
                permuted = values * multipliers[i]
                permuted += increments[i]
                np.minimum.reduceat(permuted, starts, out=min_max[0, i, first:last])
                np.maximum.reduceat(permuted, starts, out=min_max[1, i, first:last])
        signatures = np.zeros((len(self.sizes), 2 * n_permutations), np.uint32)
        signatures[non_empty] = min_max.reshape(2 * n_permutations, len(non_empty)).T
        return signatures

    def band_keys(self, n_bands: int, band_size: int) -> np.ndarray:
        """Return a signed 64-bit LSH key for each set and band of consecutive signature values."""
        signatures = self.signatures(-(-n_bands * band_size // 2))[
            :, : n_bands * band_size
        ]
        values = signatures.reshape(-1, n_bands, band_size).astype(np.uint64)
        band_ids = np.arange(1, n_bands + 1, dtype=np.uint64)
        return _combine_hashes([band_ids, *np.moveaxis(values, 2, 0)]).view(np.int64)

    def overlaps(self) -> np.ndarray:
        """Return a matrix of intersection sizes at ``[i, j]`` for sets ``i < j``, zero elsewhere."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        set_ids = np.repeat(np.arange(n_sets), self.sizes)[order]
        shingle_ids = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
        doc_frequency = np.bincount(shingle_ids)[shingle_ids]
        overlap_counts = np.zeros((n_sets, n_sets), np.int32)

        # Sets sharing a shingle are adjacent. Enumerate pairs if it is rare, otherwise use matmul.
        is_rare = (doc_frequency > 1) & (doc_frequency <= _LOW_DOC_FREQUENCY)
        rare_shingle_ids = shingle_ids[is_rare]
        rare_set_ids = set_ids[is_rare]
        for lag in range(1, doc_frequency[is_rare].max(initial=1)):
            is_match = rare_shingle_ids[:-lag] == rare_shingle_ids[lag:]
            flat_indices = (
                rare_set_ids[:-lag][is_match] * n_sets + rare_set_ids[lag:][is_match]
            )
            np.add.at(overlap_counts.reshape(-1), flat_indices, np.int32(1))

        is_frequent = doc_frequency > _LOW_DOC_FREQUENCY
        _, col_ids = np.unique(shingle_ids[is_frequent], return_inverse=True)
        splits = np.flatnonzero(np.diff(col_ids // _COLUMNS_PER_PRODUCT)) + 1
        for rows, cols in zip(
            np.split(set_ids[is_frequent], splits), np.split(col_ids, splits)
        ):
            if len(rows):
                incidence = np.zeros((n_sets, cols[-1] - cols[0] + 1), np.float32)
                incidence[rows, cols - cols[0]] = 1
                overlap_counts += (incidence @ incidence.T).astype(np.int32)
        return np.triu(overlap_counts, 1)


def _combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine several arrays element-wise into an order-dependent hash."""
    combined = np.uint64(0)
    for part in parts:
        combined = splitmix64_mix(combined + part)
    return combined


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
