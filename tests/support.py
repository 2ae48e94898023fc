"""Helpers for building small tables and comparing results."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shorecount.sources import store
from shorecount.sources.inputs import SCHEMAS

Rows = DataFrame | pa.Table


def timestamp_at(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after an arbitrary fixed midnight."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(minutes=minutes)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is DDL or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is DDL or the name of an input table."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each named input table to ``folder`` as Parquet and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read the rows of an input table without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL on the input tables in ``data_dir``. ``tables`` adds or overrides tables."""
    paths = {name: Path(data_dir, f"{name}.parquet") for name in SCHEMAS}
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        input_tables = {
            name: pq.read_table(path) for name, path in paths.items() if path.exists()
        }
        for name, rows in (input_tables | tables).items():
            connection.register(name, rows)
        return pa.table(connection.sql(sql))


@contextmanager
def stopping_at(folder: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing and committing a version in ``folder``.

    The first ``after`` such commits still succeed. Asserts that the wrapped job raises the error.
    """
    original_mark = store.mark
    commit_counter = count()

    def mark_or_fail(spark: SparkSession, version: str) -> None:
        if (
            folder in "/".join(Path(version).parts[-2:])
            and next(commit_counter) >= after
        ):
            raise InterruptedError("stopped by the test")
        original_mark(spark, version)

    with patch.object(store, "mark", mark_or_fail), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def assert_same_rows(actual: Rows, expected: Rows | list[tuple]) -> None:
    """Assert equal columns, types and rows, ignoring row order, within floating-point tolerance."""
    if isinstance(expected, list):
        expected = arrow_table(actual.schema.toDDL(), expected)
    result, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert result.num_rows == expected.num_rows
    assert [c.null_count for c in result.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(result), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-7
    )


def _to_sorted_pandas(rows: pa.Table) -> pd.DataFrame:
    fields = sorted(rows.schema, key=lambda field: pa.types.is_floating(field.type))
    return rows.sort_by([(field.name, "ascending") for field in fields]).to_pandas()
