"""Merge-on-read tables whose upsert cost scales with the update rather than the table size.

Each version contains one folder per modified bucket, plus a small manifest of the versions that
currently make up each bucket. Readers scan only the buckets they need, and each bucket is compacted
independently once it has accumulated enough changes.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shorecount.errors import SetupError
from shorecount.operators.tables.joins import broadcast_if_few, join_parent
from shorecount.operators.tables.reshape import latest_per_key, union_all
from shorecount.sources import store
from shorecount.sources.folders import Folder

# Spark config key for the number of buckets in a new table.
BUCKETS_SETTING = "spark.shorecount.buckets"

COUNTY_BUCKET_KEYS = ["left(geoid, 5)"]

_DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per key, where an upsert writes only the changed rows.

    Rows are bucketed by the SQL expressions in ``bucket_by``, which must be determined by the key.
    If there are none, the table has a single bucket. Concurrent writers are not supported.

    Set ``written_by`` if rows sharing values in those columns are always upserted together. Readers
    then identify stale rows by those columns instead of comparing keys across the whole table.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    max_changes: int = 8
    written_by: Sequence[str] = ()

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Return the keyed table stored at ``path``, or ``None`` if there isn't one."""
        layout = _read_layout(spark, path)
        return layout and cls(
            spark, path, layout["schema"], layout["keys"], layout["bucket_by"]
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return _read_layout(self.spark, self.path) is not None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot that is unaffected by later writes. It is empty before the first write.

        If ``near`` is given, the read is pruned to the buckets that its rows hash to.
        """
        layout = self._layout()
        buckets = list(layout["versions"])
        if near is not None and len(buckets) > 1:
            buckets = [
                str(row[0])
                for row in near.select(_bucket_expr(layout)).distinct().collect()
            ]
        return self._read(layout, buckets)

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Add a ``bucket`` column and rebalance by it, for an upsert with ``placed=True``."""
        return _rebalance_by_bucket(rows, self._layout())

    def in_key_ranges(self, rows: DataFrame) -> DataFrame:
        """Add a ``bucket`` column and range-partition by bucket and key.

        Rows can then be compared per key and upserted with ``placed=True`` without another shuffle.
        """
        range_cols = ["bucket", *self.keys] if self.bucket_by else self.keys
        return rows.withColumn(
            "bucket", _bucket_expr(self._layout())
        ).repartitionByRange(*range_cols)

    def upsert(self, rows: DataFrame, placed: bool = False) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return them as read back from storage.

        If ``placed`` is true, the rows already have a ``bucket`` and are written without a shuffle.
        """
        layout = self._layout()
        rows = rows if placed else _rebalance_by_bucket(rows, layout)
        version_path = self._write(
            rows, layout, "changes" if layout["versions"] else "full"
        )
        to_compact = [
            bucket
            for bucket, versions in layout["versions"].items()
            if len(versions) > self.max_changes
        ]
        if to_compact:
            compacted_df = _rebalance_by_bucket(self._read(layout, to_compact), layout)
            layout["versions"] |= {bucket: [] for bucket in to_compact}
            self._write(
                compacted_df,
                layout,
                "changes" if any(layout["versions"].values()) else "full",
            )
        return self.spark.read.schema(self.schema).parquet(version_path).drop("bucket")

    def _layout(self) -> dict:
        if layout := _read_layout(self.spark, self.path):
            return layout
        if store.get_latest_version(self.spark, self.path):
            raise SetupError(
                f"{self.path} holds a table without buckets; choose another output"
            )
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
        return {
            "schema": self.schema,
            "keys": list(self.keys),
            "bucket_by": list(self.bucket_by),
            "written_by": list(self.written_by),
            "buckets": num_buckets if self.bucket_by else 1,
            "versions": {},
        }

    def _read(self, layout: dict, buckets: Iterable[str]) -> DataFrame:
        paths_by_bucket = [
            [
                f"{self.path}/{name}/bucket={bucket}"
                for name in layout["versions"].get(bucket, [])
            ]
            for bucket in buckets
        ]
        reader = self.spark.read.schema(self.schema)
        layers = [
            reader.parquet(*filter(None, paths))
            for paths in zip_longest(*paths_by_bucket)
        ]
        if not layers:
            # The filter tells the optimiser that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], self.schema).filter("false")
        base_df, *deltas = layers
        if not deltas:
            return base_df
        changes_df = union_all(
            *(df.withColumn("layer", lit(i)) for i, df in enumerate(deltas))
        )
        if len(deltas) > 1:
            changes_df = latest_per_key(changes_df, self.keys, ["layer"])
        if group_cols := layout.get("written_by"):
            updated_groups = broadcast_if_few(
                union_all(*deltas).select(group_cols).distinct()
            )
            unchanged_df = join_parent(base_df, updated_groups, group_cols, "left_anti")
            return changes_df.drop("layer").unionByName(unchanged_df)
        return changes_df.drop("layer").unionByName(
            base_df.join(changes_df, list(self.keys), "left_anti")
        )

    def _write(self, placed: DataFrame, layout: dict, kind: str) -> str:
        """Commit bucketed rows as the next version, record it in ``layout`` and return its path."""
        writer = placed.write.format("parquet").partitionBy("bucket")
        version_path = store.write_version(self.spark, writer, self.path, kind)
        folder = Folder(self.spark, version_path)
        for name in folder.names("bucket=*"):
            bucket_versions = layout["versions"].setdefault(
                name.removeprefix("bucket="), []
            )
            bucket_versions.append(version_path.rpartition("/")[2])
        folder.write_text(store.KEYED_LAYOUT, json.dumps(layout))
        store.mark(self.spark, version_path)
        return version_path


def _rebalance_by_bucket(rows: DataFrame, layout: dict) -> DataFrame:
    # Rebalancing produces one file per small bucket and splits large buckets across tasks.
    return rows.withColumn("bucket", _bucket_expr(layout)).hint("rebalance", "bucket")


def _bucket_expr(layout: dict) -> Column:
    return expr(
        f"pmod(xxhash64({', '.join(layout['bucket_by']) or 0}), {layout['buckets']})"
    )


def _read_layout(spark: SparkSession, path: str) -> dict | None:
    version_path = store.get_latest_version(spark, path)
    if version_path is None or not Folder(spark, version_path).has(store.KEYED_LAYOUT):
        return None
    return json.loads(Folder(spark, version_path).read_text(store.KEYED_LAYOUT))
