"""Tests for the queries against their reference SQL and the sample corpus labels."""

import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from shorecount.llm import queries, queries_sql
from shorecount.llm.inputs import tokenizer_path
from tests.support import assert_same_rows

FORBIDDEN_PLAN_PATTERN = re.compile("Python|Pandas|Arrow|Cartesian|NestedLoop")


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def check_against_sql(sql, df, data_dir):
    """Assert that `df` matches DuckDB on the columns `sql` selects, then return all of `df` as pandas."""
    with duckdb.connect() as connection:
        connection.register("documents", read(data_dir, "documents"))
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def test_quality_verdicts_keep_good_and_reject_bad_documents(
    spark, corpus_dir, plans_of
):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    assert not FORBIDDEN_PLAN_PATTERN.search(plans_of(verdicts_df))
    actual = check_against_sql(queries_sql.QUALITY_COUNTS, verdicts_df, corpus_dir)
    assert not actual[actual.base_failed].kept.any()
    labelled = actual[~actual.base_failed].merge(read(corpus_dir, "labels").to_pandas())
    keep_rates = labelled.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_deduplicated_lines(spark, corpus_dir, plans_of):
    deduped_df = queries.deduplicated_lines(spark, corpus_dir)
    assert not FORBIDDEN_PLAN_PATTERN.search(plans_of(deduped_df))
    assert check_against_sql(
        queries_sql.DEDUPLICATED_LINES, deduped_df, corpus_dir
    ).n_removed_lines.any()


def test_near_duplicate_groups(spark, corpus_dir):
    groups_df = queries.near_duplicate_groups(spark, corpus_dir)
    assert not check_against_sql(
        queries_sql.NEAR_DUPLICATE_GROUPS, groups_df, corpus_dir
    ).kept.all()


def test_source_mix_meets_each_target_within_half_a_document(
    spark, corpus_dir, plans_of
):
    mix_df = queries.source_mix(spark, corpus_dir)
    assert not FORBIDDEN_PLAN_PATTERN.search(plans_of(mix_df))
    actual = check_against_sql(queries_sql.SOURCE_TARGETS, mix_df, corpus_dir)
    assert (actual.taken <= 2 * actual["size"]).all()
    for _, source in actual.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.max()) <= source["size"].max() / 2


def test_language_model_gives_held_out_prose_low_bits_per_byte(spark, corpus_dir):
    scores_df = queries.language_model_scores(spark, corpus_dir)
    actual = check_against_sql(queries_sql.UNIGRAM_SCORES, scores_df, corpus_dir)
    assert (actual.score < 0).all()
    held_out = actual[actual.held_out].merge(read(corpus_dir, "labels").to_pandas())
    assert held_out[held_out.quality == 1].bits_per_byte.median() < 2.5


def test_packed_pieces_match_tokenizer_ids(spark, corpus_dir):
    pieces = queries.packed_pieces(spark, corpus_dir).toArrow().to_pandas()
    documents = read(corpus_dir, "documents")
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        documents["text"].fill_null("").to_pylist(), False, False
    )
    token_ids = {
        doc_id: [*encoding.ids, 2]
        for doc_id, encoding in zip(documents["doc_id"].to_pylist(), encodings)
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        k: len(v) for k, v in token_ids.items()
    }
    for piece in pieces.itertuples():
        expected_ids = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert (
            zlib.crc32(b"".join(n.to_bytes(4, "little") for n in expected_ids))
            == piece.ids_crc32
        )
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 4096 and sequence_lengths.mean() > 0.99 * 4096


def test_text_only_language_detection_matches_declared_language(spark, sample_dir):
    actual = queries.page_languages(spark, sample_dir).toArrow().to_pandas()
    assert len(actual) == len(read(sample_dir, "pages"))
    combined_accuracy, text_accuracy = (
        (actual[name] == actual.declared).mean() for name in ("lang", "text_lang")
    )
    assert combined_accuracy >= text_accuracy > 0.98
