"""Helpers for partitioning Arrow UDF inputs and converting Arrow batches to NumPy arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so that AQE does not coalesce small but compute-heavy groups.

    Without ``keys``, rows are distributed round-robin. Use that after a join, because Spark
    optimises away a second shuffle on the join keys.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def to_matrix(batch: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a 2D array, converting nulls to NaN."""
    return np.column_stack([batch[column].to_numpy() for column in columns])


def factorize(column: pa.ChunkedArray) -> np.ndarray:
    """Encode a column's values as zero-based integer codes, in order of first appearance."""
    return (
        column.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
