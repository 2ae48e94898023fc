"""Next-phrase prediction for long repeated passages, using the previous phrase as context.

Content-defined chunking splits a text into *phrases* of about 150 bytes. Boundaries depend on
n-gram hashes, so identical passages are split the same way at any offset. Phrases are identified by
64-bit hashes. A table that grows with the training data maps each phrase to its most frequent
successor.

The prediction adds a binary flag to the next phrase's encoding: either accept the prediction or
encode the phrase byte by byte. Its probability is the leave-one-out estimate
``(times - 1) / total occurrences``, so a text does not get a low cost just for being in the training
data, but one that occurs twice in the corpus does.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log2, rint, struct, when
from xxhash import xxh3_64_digest

from shorecount.llm.bit_models import COST_STEP
from shorecount.llm.grams import GramBatch, hash_to_buckets
from shorecount.operators.tables.joins import join_parent

# On average, one n-gram in 2 ** 7 is a candidate boundary.
_BOUNDARY_BITS = 7

# Skip candidates closer than this to the previous candidate, to avoid tiny phrases.
_MIN_PHRASE_LENGTH = 16


class Phrases(NamedTuple):
    """Phrases of a batch, where phrase ``i`` spans n-grams ``bounds[i]`` to ``bounds[i + 1]``.

    Segment ``i`` of the batch spans phrases ``stretches[i]`` to ``stretches[i + 1]``.
    """

    bounds: np.ndarray
    stretches: np.ndarray
    digests: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, context and digest of every phrase but the first in each segment."""
        indices = np.delete(np.arange(len(self.digests)), self.stretches[:-1])
        return indices, self.digests[indices - 1], self.digests[indices]


def split_phrases(batch: GramBatch) -> Phrases:
    """Split each segment into phrases. A boundary depends only on the preceding bytes."""
    candidates = (
        np.flatnonzero(hash_to_buckets(batch.grams[:-1], _BOUNDARY_BITS) == 0) + 1
    )
    candidates = np.union1d(candidates, batch.starts)
    segment_bounds = np.append(batch.starts, len(batch.grams))
    bounds = np.union1d(
        candidates[1:][np.diff(candidates) >= _MIN_PHRASE_LENGTH], segment_bounds
    )
    data = batch.grams.astype(np.uint8).tobytes()
    digests = [
        xxh3_64_digest(data[start:stop]) for start, stop in pairwise(bounds.tolist())
    ]
    return Phrases(
        bounds,
        np.searchsorted(bounds, segment_bounds),
        np.frombuffer(b"".join(digests), "<i8"),
    )


def predict_next_phrases(pair_counts: DataFrame) -> DataFrame:
    """Return each ``context``'s most frequent successor (``sequel``) and its probability (``chance``).

    Input rows count how many ``times`` a ``digest`` followed a ``context``. Ties go to the highest
    digest. Contexts with no repeated successor are omitted.
    """
    best = F.max(struct("times", "digest")).alias("best")
    return (
        pair_counts.groupBy("context")
        .agg(best, F.sum("times").alias("sightings"))
        .filter("best.times > 1")
        .selectExpr(
            "context", "best.digest AS sequel", "(best.times - 1) / sightings AS chance"
        )
    )


def with_prediction(phrases: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner-join phrases to predictions on ``context`` and flag correct predictions as ``hit``."""
    joined = join_parent(phrases, predictions, ["context"], "inner")
    return joined.withColumn("hit", expr("digest = sequel"))


def bits_saved(probability: Column, hit: Column, literal_bits: Column) -> Column:
    """Return the bits a prediction saves relative to ``literal_bits``; negative for a miss."""
    mixture = probability + (1 - probability) * F.pow(2.0, -literal_bits)
    bits = when(hit, literal_bits + log2(mixture)).otherwise(log2(1 - probability))
    return rint(bits / COST_STEP) * COST_STEP
