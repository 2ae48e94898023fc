"""Fixtures for text table directories and for capturing an operator's physical plans."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shorecount.llm.inputs import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import arrow_table


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory):
    """Write the sample documents and labels, adding two copies of each edge-case text."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = [
        (-1 - n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    tables = [sample, arrow_table(SCHEMAS["documents"], edge_case_rows)]
    pq.write_table(pa.concat_tables(tables), output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Capture the physical plans of a result and its intermediate checkpoints and Parquet writes."""
    dataframe_cls = type(spark.range(0))
    captured_dfs = []
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    def parquet_spy(writer, path):
        captured_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda result_df: "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*captured_dfs, result_df]
    )
