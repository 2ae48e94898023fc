"""Unigram model with add-one smoothing, used as a baseline for evaluating language models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    xxhash64,
)

from shorecount.llm.batches import slice_by_text_size, split_words
from shorecount.llm.columns import document_key, null_to_empty
from shorecount.operators.tables.joins import join_parent
from shorecount.session import stored

# End-of-text marker. Words never contain whitespace, so it cannot collide with one.
_END_TOKEN = " "
_TEXT_BYTES_PER_BATCH = 4 << 20
_MAX_COMMON_TOKEN_LENGTH = 64


def unigram_scores(
    documents: DataFrame,
    training_documents: DataFrame,
    max_common_tokens: int = 200_000,
) -> DataFrame:
    """Score each document with a unigram model fitted on ``training_documents``.

    Returns ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per ``document_key``.

    A text is tokenised into ASCII-lowercased words plus one end token; a null text has only the end
    token. The score sums ``log10((c + 1) / (N + V + 1))``, where ``c`` is the token's training
    count, ``N`` the number of training tokens and ``V`` the vocabulary size. Every training row is
    counted, and the training set may be empty.

    Up to ``max_common_tokens`` frequent tokens are broadcast, which keeps most words and all hot
    keys out of the shuffle. The rest are joined to the full vocabulary, so counts remain exact.
    """
    vocabulary = stored(token_counts(training_documents), "vocabulary")
    total_tokens, vocab_size, end_count = vocabulary.selectExpr(
        "nvl(sum(seen), 0)",
        "count(*)",
        f"nvl(sum(seen) FILTER (WHERE token = '{_END_TOKEN}'), 0)",
    ).first()
    short_tokens = vocabulary.filter(octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    common_vocab = (
        most_frequent(short_tokens, "seen", max_common_tokens)
        .toArrow()
        .combine_chunks()
    )
    partial_scores = _compute_partial_scores(
        documents, documents.sparkSession.sparkContext.broadcast(common_vocab)
    )

    # Per-document summary rows have a null token; salt the join key with a hash to avoid skew.
    salted_key = coalesce(
        "token", concat(lit(_END_TOKEN), xxhash64("doc_id", "content"))
    )
    joined = join_parent(
        partial_scores.withColumn("token", salted_key), vocabulary, ["token"]
    )
    totals = joined.groupBy("doc_id", "content").agg(
        expr("count(common) AS rows"),
        expr("max(common.words) + 1 AS n_tokens"),
        expr("sum(common.known) + count(seen) AS known"),
        expr("sum(nvl(common.score, log10(seen + 1))) AS score"),
    )
    return totals.selectExpr(
        "struct(doc_id, content) AS key",
        "n_tokens",
        f"known DIV rows + {int(end_count > 0)} AS n_known",
        f"{total_tokens}L AS train_tokens",
        f"score / rows + log10({end_count + 1}) - n_tokens * log10({total_tokens + vocab_size + 1}) AS base_score",
    )


def token_counts(documents: DataFrame) -> DataFrame:
    """Return each ``token`` with its occurrence count in ``seen``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            words, _ = split_words(pc.ascii_lower(batch["text"]))
            tokens = pa.chunked_array(
                [words, pa.array([_END_TOKEN] * len(batch), words.type)]
            )
            yield pa.record_batch(
                tokens.value_counts().flatten(), names=["token", "seen"]
            )

    texts = documents.select(null_to_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(count_tokens, "token string, seen bigint")
    return partial_counts.groupBy("token").agg(F.sum("seen").alias("seen"))


def most_frequent(counts: DataFrame, count_col: str, most: int) -> DataFrame:
    """Return up to ``most`` rows with the highest ``count_col``, using a histogram-based cutoff."""
    log_bin = floor(4 * log2(count_col))
    cumulative_rows = 0
    for bin_index, bin_size in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        cumulative_rows += bin_size
        if cumulative_rows > most:
            return counts.filter(log_bin > bin_index)
    return counts


def _compute_partial_scores(documents: DataFrame, common_vocab: Broadcast) -> DataFrame:
    """For each document, emit one summary row for ``common`` words and one row per rare ``token``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(np.log10(common_vocab.value["seen"].to_numpy() + 1), 0)
        for batch in slice_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            vocab_indices = (
                pc.index_in(words, common_vocab.value["token"]).fill_null(-1).to_numpy()
            )
            doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            is_rare = vocab_indices < 0
            known_counts = np.bincount(doc_indices[~is_rare], minlength=len(batch))
            scores = np.bincount(
                doc_indices, log_counts[vocab_indices], len(batch)
            ).astype(float)
            summaries = pa.record_batch(
                {"words": np.diff(offsets), "known": known_counts, "score": scores}
            )

            keys = batch.drop_columns("text")
            parts = [
                keys.take(doc_indices[is_rare]).append_column(
                    "token", words.filter(is_rare)
                ),
                keys.append_column("common", summaries.to_struct_array()),
            ]
            combined = pa.concat_tables(map(pa.table, parts), promote_options="default")
            yield from combined.to_batches()

    texts = documents.select(document_key(), "text").select(
        "key.*", null_to_empty("text").alias("text")
    )
    extra_fields = (
        "token string, common struct<words: bigint, known: bigint, score: double>"
    )
    return texts.mapInArrow(
        score_batches,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {extra_fields}",
    )
