"""Bucketed, sorted tables that can be joined and grouped on the bucket key without a shuffle.

Spark stores bucketing metadata in its catalog, which may not persist across sessions. Each version
therefore also saves its bucket spec in a sidecar file, and is registered in the catalog only while
it is being opened.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from shorecount.functions.templates import literal
from shorecount.sources import store
from shorecount.sources.folders import Folder

_BUCKET_SPEC_FILE = "_BUCKETS.json"


@dataclass(frozen=True)
class BucketSpec:
    """The column that a table is bucketed and sorted by, and its number of buckets."""

    key: str
    count: int


def publish_bucketed(df: DataFrame, path: str, spec: BucketSpec) -> DataFrame:
    """Replace the table at ``path`` with one sorted file per bucket and read it back."""
    spark = df.sparkSession
    version_path = store.get_next_version(spark, path, "full")
    folder = Folder(spark, version_path)
    writer = df.repartition(spec.count, spec.key).write.bucketBy(spec.count, spec.key)
    with _temp_table_name(spark) as table_name:
        writer.sortBy(spec.key).saveAsTable(
            table_name, format="parquet", path=folder.location()
        )
    folder.write_text(_BUCKET_SPEC_FILE, json.dumps(asdict(spec)))
    store.mark(spark, version_path)
    return read_bucketed(spark, version_path, df.schema.toNullable().toDDL(), spec)


def read_bucket_spec(spark: SparkSession, version_path: str) -> BucketSpec | None:
    """Return the bucket spec of a published version, or None if it is not bucketed."""
    folder = Folder(spark, version_path)
    return (
        BucketSpec(**json.loads(folder.read_text(_BUCKET_SPEC_FILE)))
        if folder.has(_BUCKET_SPEC_FILE)
        else None
    )


def read_bucketed(
    spark: SparkSession, version_path: str, schema: str, spec: BucketSpec
) -> DataFrame:
    """Read a bucketed version through the catalog so Spark can use its bucketing metadata."""
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema}) USING parquet
            CLUSTERED BY ({spec.key}) SORTED BY ({spec.key}) INTO {spec.count} BUCKETS
            LOCATION {literal(Folder(spark, version_path).location())}
        """)
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"shorecount_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
