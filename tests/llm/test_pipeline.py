"""End-to-end tests for the corpus pipeline stages. The low-quality text is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shorecount.llm.inputs import SCHEMAS
from shorecount.session import stored
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    random_text,
    split_words,
    with_clashing_columns,
)
from tests.support import arrow_table


def write_labels(data_dir, labels):
    pq.write_table(arrow_table(SCHEMAS["labels"], labels), data_dir / "labels.parquet")
    return str(data_dir)


def collect_stage_results(spark, docs_df, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            stored(stage(spark, results[-1] if results else docs_df, data_dir), name)
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_every_stage_takes_effect(spark, tmp_path):
    texts = {n: random_text(n) for n in range(150)}
    texts[200] = random_text(200).replace(" ", "$$$ ")
    texts[201] = f"{random_text(201)}\n{texts[1]}"
    texts[202] = texts[2].replace("\n", " ") + " more"
    docs_df = make_documents(spark, texts.items())
    data_dir = write_labels(tmp_path, [(n, 1, 0) for n in range(100)])
    filtered, line_deduped, near_deduped, mixed, packed = collect_stage_results(
        spark, docs_df, data_dir
    )

    assert {row.doc_id for row in filtered} == set(texts) - {200}
    changed = {
        row.doc_id: row.text for row in line_deduped if row.text != texts[row.doc_id]
    }
    assert changed == {201: random_text(201)}
    assert {row.doc_id for row in near_deduped} == set(texts) - {200, 202}
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        151 * 60 * 1.5, abs=30
    )

    def count_doc_starts(sequences):
        return Counter(
            p.doc_id for row in sequences for p in row.pieces if p.start == 0
        )

    assert count_doc_starts(packed) == Counter(row.doc_id for row in mixed)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    assert count_doc_starts(
        corpus_pipeline.run(spark, data_dir).collect()
    ) == count_doc_starts(packed)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    docs_df = with_clashing_columns(make_documents(spark, rows))
    assert bool(
        collect_stage_results(spark, docs_df, write_labels(tmp_path, []))[-1]
    ) == bool(rows)
