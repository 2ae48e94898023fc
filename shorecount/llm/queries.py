"""Queries that run the text operators on a directory of tables with the standard corpus settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shorecount.llm import (
    context_mixing,
    importance,
    language_id,
    language_profiles,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    spelling,
    suffix_dedup,
    unigram,
)
from shorecount.llm.columns import document_key
from shorecount.llm.inputs import read_table, tokenizer_path
from shorecount.operators.tables.joins import join_parent

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
FOLDS, HELD_OUT_FOLD = 7, 2


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the calibrated rules."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(documents, labels)
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", "guarantee"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line window that appears earlier in the corpus."""
    return line_dedup.cut_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% Jaccard similarity of word bigrams."""
    documents = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicate_groups(
        documents, near_dedup.Similarity(shingle_words=2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes to a mix 1.5 times the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Encode documents with the corpus tokenizer and pack them into sequences of 4,096 tokens."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    return packing.pack_documents(
        documents, tokenizer_file, END_OF_DOCUMENT_ID, by_word=True
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    pieces = packing.explode_pieces(
        training_sequences(read_table(spark, data_dir, "documents"))
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and add-one unigram models.

    Both models train on six of the seven folds and use only words, with ASCII letters lowercased.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    train_docs = documents.filter("held_out IS NOT TRUE")

    model = context_mixing.train_model(train_docs, words_only=True)
    scored = context_mixing.score_texts(
        documents.select("*", document_key()), model, carried=["key", "held_out"]
    )
    baseline = unigram.unigram_scores(documents, train_docs)
    return join_parent(scored, baseline, ["key"]).select(
        "key.doc_id",
        "held_out",
        *baseline.columns[1:],
        "score",
        "n_bytes",
        "bits_per_byte"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using profiles trained on all documents."""
    profiles = language_profiles.train_profiles(
        read_table(spark, data_dir, "documents")
    )
    predictions = language_id.identify_languages(
        read_table(spark, data_dir, "pages"), profiles
    )
    return predictions.drop("posterior")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary with each rare variant mapped to its common spelling."""
    documents = read_table(spark, data_dir, "documents")
    return spelling.group_variants(
        spelling.extract_letter_runs(documents, spelling.SpellingConfig.shortest)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing repeats of 200+ bytes, and a hash of what remains."""
    return suffix_dedup.cut_repeats(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.stop - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in the 5% sample."""
    documents, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance.rank_by_importance(documents, target)
