"""Importance resampling of a corpus to match the distribution of a set of target texts.

The corpus and target are each modelled as a histogram of hashed word n-grams. A document's weight
is its log-likelihood ratio under the two. Taking the top weights after adding Gumbel noise samples
without replacement in proportion to the likelihood ratio. Logarithms are stored as integer
thousandths, so sums are exact and the sample doesn't depend on summation order.

The corpus is tokenised once and its buckets are materialised, at roughly the size of its text. No
text is shuffled, and ranks are computed with a distributed sort.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    expr,
    floor,
    lit,
    ln,
    sha2,
    struct,
    substring,
)

from shorecount.llm.columns import document_key, key_documents, null_to_empty
from shorecount.llm.word_features import (
    NgramConfig,
    count_features_by_bucket,
    with_hashed_ngrams,
)
from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.quantiles import with_running_weight
from shorecount.session import stored

_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample a ``share`` (rounded down) of documents with at least ``fewest_words``."""

    share: float = 0.05
    fewest_words: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError("the share to draw must lie between 0 and 1")


def rank_by_importance(
    documents: DataFrame,
    target: DataFrame,
    sampling_config: SamplingConfig = SamplingConfig(),
    ngram_config: NgramConfig = NgramConfig(),
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score`` and a 1-based ``rank`` (null if not sampled).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A null text in
    either input has no words and a weight of 0. Long texts are processed in chunks, not truncated.
    Ties are broken by ``doc_id``; a null id sorts last and gets the same noise as an empty id.
    Every row, including duplicates, is counted and ranked separately. An empty target is treated as
    uniform over buckets. Empty ``documents`` produce empty output, and other columns are ignored.
    """
    ranked = _rank_documents(documents, target, sampling_config, ngram_config)
    return ranked.select("key.doc_id", "n_features", "weight", "score", "rank")


def resample(
    documents: DataFrame,
    target: DataFrame,
    sampling_config: SamplingConfig = SamplingConfig(),
    ngram_config: NgramConfig = NgramConfig(),
) -> DataFrame:
    """Return the documents sampled by ``rank_by_importance``, with all their columns.

    Rows with the same id and text are all kept if any one of them is sampled.
    """
    sampled_keys = (
        _rank_documents(documents, target, sampling_config, ngram_config)
        .filter("rank IS NOT NULL")
        .select("key")
    )
    return join_parent(
        key_documents(documents), sampled_keys, ["key"], "left_semi"
    ).select("row.*")


def compute_bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute the add-one smoothed target/corpus log ratio per bucket, in integer thousandths."""
    corpus, target = corpus + 1, target + 1
    ratio = (target * float(corpus.sum())) / (corpus * float(target.sum()))
    return np.floor(_UNITS_PER_NAT * np.log(ratio)).astype(np.int64)


def _compute_weights(
    documents: DataFrame, target: DataFrame, ngram_config: NgramConfig
) -> DataFrame:
    """Compute each row's ``key``, ``n_words``, ``n_features`` and importance ``weight``."""
    text = null_to_empty("text").alias("text")
    corpus = stored(
        with_hashed_ngrams(documents.select(document_key(), text), ngram_config),
        "features",
    )
    target_counts = count_features_by_bucket(
        with_hashed_ngrams(target.select(text), ngram_config), ngram_config
    )
    log_ratios = compute_bucket_log_ratios(
        count_features_by_bucket(corpus, ngram_config), target_counts
    )

    def compute_batch_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(buckets), log_ratios[buckets].sum())
                for buckets in ngram_config.unpack(batch["features"])
            ]
            counts, weights = np.array(rows, np.int64).reshape(-1, 2).T
            passthrough_cols = {name: batch[name] for name in ("key", "n_words")}
            yield pa.record_batch(
                {**passthrough_cols, "n_features": counts, "weight": weights}
            )

    passthrough_ddl = corpus.select("key", "n_words").schema.toDDL()
    return stored(
        corpus.mapInArrow(
            compute_batch_weights, f"{passthrough_ddl}, n_features long, weight long"
        ),
        "weights",
    )


def _rank_documents(
    documents: DataFrame,
    target: DataFrame,
    sampling_config: SamplingConfig,
    ngram_config: NgramConfig,
) -> DataFrame:
    doc_id = col("key.doc_id")
    weighted = _compute_weights(documents, target, ngram_config)
    scored = weighted.withColumn(
        "score", col("weight") + _gumbel_noise(doc_id, sampling_config.seed)
    )
    sort_key = struct(
        -col("score"), doc_id.isNull(), "key", "n_features", "weight", "score"
    )
    eligible = (col("n_words") >= sampling_config.fewest_words).alias("eligible")
    row_counts = scored.groupBy(eligible, sort_key.alias("value")).agg(
        count("*").alias("weight")
    )

    fraction = Fraction(sampling_config.share).limit_denominator()
    sample_size_sql = f"total_weight * {fraction.numerator} DIV {fraction.denominator}"
    ranks = expr("explode(sequence(running_weight - weight + 1, running_weight))")
    return (
        with_running_weight(row_counts, ["eligible"])
        .withColumn("rank", ranks)
        .selectExpr(
            "value.*", f"if(eligible AND rank <= {sample_size_sql}, rank, NULL) AS rank"
        )
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return standard Gumbel noise in integer thousandths, determined only by the seed and id."""
    digest = sha2(concat(lit(f"{seed}:"), null_to_empty(doc_id.cast("string"))), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return floor(-_UNITS_PER_NAT * ln(-ln(uniform)))
