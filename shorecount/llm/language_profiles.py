"""Compute per-language text likelihoods using naive Bayes over byte trigrams."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from shorecount.errors import SetupError
from shorecount.llm.batches import to_list_array, slice_by_text_size
from shorecount.llm.columns import ascii_lower
from shorecount.llm.grams import GramBatch, iter_gram_batches, count_grams_per_text
from shorecount.session import checkpoint

_NUM_TRIGRAMS = 1 << 24
_TEXT_BYTES_PER_BATCH = 2 << 20

# Smoothing weight of the background (mean) profile, so that no single trigram rules out a language.
_BACKGROUND_WEIGHT = 0.05

# Weight of the uniform distribution in the unknown-language profile. The rest is the background.
_NOVELTY = 0.5


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained ``languages``, with broadcasts of observed ``trigrams`` and their log probabilities.

    The last row of ``table`` is for unknown languages, and the first column is for unseen trigrams.
    """

    languages: Sequence[str]
    trigrams: Broadcast
    table: Broadcast


def train_profiles(
    labelled: DataFrame, max_languages: int = 256, most_cells: int = 1 << 26
) -> LanguageProfiles:
    """Train profiles on exact trigram counts, skipping rows with no ``lang`` or ``text``.

    The table uses four bytes per language and observed trigram, and is broadcast to every task. Its
    size is checked first: exceeding a limit raises ``SetupError`` rather than merging or dropping
    counts.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            for lang in batch["lang"].unique():
                for gram_batch in _iter_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    unique_grams, counts = np.unique(
                        gram_batch.grams.astype(np.int32), return_counts=True
                    )
                    labels = pa.repeat(lang, len(unique_grams))
                    yield pa.record_batch(
                        {"lang": labels, "trigram": unique_grams, "times": counts}
                    )

    normalised = labelled.select(ascii_lower("lang").alias("lang"), "text")
    trigram_counts = checkpoint(
        normalised.filter("lang != '' AND text != ''")
        .mapInArrow(count_trigrams, "lang string, trigram int, times bigint")
        .groupBy("lang", "trigram")
        .agg(F.sum("times").alias("times"))
    )
    num_languages, num_trigrams = trigram_counts.agg(
        count_distinct("lang"), count_distinct("trigram")
    ).first()
    if num_languages > max_languages or num_languages * num_trigrams > most_cells:
        raise SetupError(
            f"{num_languages} languages of {num_trigrams} trigrams exceed the profiles' limits"
        )

    counts_table = trigram_counts.toArrow()
    languages = sorted(counts_table["lang"].unique().to_pylist())
    row_indices = pc.index_in(
        counts_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    trigrams, col_indices = np.unique(
        counts_table["trigram"].to_numpy(), return_inverse=True
    )
    probs = np.zeros((num_languages, num_trigrams + 1), np.float32)
    probs[row_indices, col_indices + 1] = counts_table["times"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    background = (probs.sum(axis=0) + 1 / _NUM_TRIGRAMS) / (num_languages + 1)
    smoothed = (1 - _BACKGROUND_WEIGHT) * probs + _BACKGROUND_WEIGHT * background
    table = np.log(
        np.vstack([smoothed, (1 - _NOVELTY) * background + _NOVELTY / _NUM_TRIGRAMS])
    )
    broadcast = labelled.sparkSession.sparkContext.broadcast
    return LanguageProfiles(languages, broadcast(trigrams), broadcast(table))


def with_log_likelihoods(
    df: DataFrame, profiles: LanguageProfiles, decode: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Replace ``text``, which must be non-null, with its ``log_likelihoods`` (zeros if empty).

    Also adds ``other_log_likelihood`` for an unprofiled language. ``decode`` converts a batch of
    input texts to plain text in the same form as the training data.
    """
    num_languages = len(profiles.languages)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_to_col = np.zeros(_NUM_TRIGRAMS, np.int32)
        trigram_to_col[profiles.trigrams.value] = (
            np.arange(len(profiles.trigrams.value)) + 1
        )
        for batch in slice_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            texts = decode(batch["text"])
            scores = np.zeros((len(batch), num_languages + 1))
            for gram_batch in _iter_trigrams(texts):
                col_indices = trigram_to_col.take(
                    gram_batch.grams.view(np.int64)
                ).astype(np.int64)
                for profile, totals in zip(profiles.table.value, scores.T):
                    gram_batch.add_up(profile.take(col_indices), totals)
            scores[count_grams_per_text(texts) == 1] = 0
            # Each byte appears in three trigrams but should only be counted once.
            scores /= 3
            log_likelihoods = to_list_array(
                scores[:, :-1].ravel(), np.arange(len(batch) + 1) * num_languages
            )
            yield (
                batch.drop_columns("text")
                .append_column("log_likelihoods", log_likelihoods)
                .append_column("other_log_likelihood", pa.array(scores[:, -1]))
            )

    passthrough_ddl = df.drop("text").schema.toNullable().toDDL()
    scores_ddl = "log_likelihoods array<double>, other_log_likelihood double"
    return df.mapInArrow(score_batches, f"{passthrough_ddl}, {scores_ddl}")


def _iter_trigrams(texts: pa.Array) -> Iterator[GramBatch]:
    return iter_gram_batches(pc.utf8_lower(texts), order=2)
