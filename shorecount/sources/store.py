"""Versioned output tables with atomic commits, so an interrupted job can safely be rerun.

Each write goes to a new numbered folder under the table's path and is committed by a marker file::

    populations/00000001-full/_PUBLISHED
    populations/00000002-changes/_PUBLISHED
    populations/00000003-changes/              interrupted before commit, so readers skip it

Readers start from the latest committed version. Nothing is overwritten or deleted, so they never
see a partial write and earlier versions stay available.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shorecount.sources.folders import Folder

# Published CSV format: a header row, NA for null, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Manifest file written with every version of a ``KeyedTable``.
KEYED_LAYOUT = "_LAYOUT.json"

_log = logging.getLogger(__name__)

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_DIGITS = 8
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS + "-{full,changes}"


def get_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the path of a table's latest committed version, or ``None`` if there isn't one."""
    folder = Folder(spark, path)
    newest_first = sorted(folder.names(_VERSION_GLOB), reverse=True)
    return next(
        (
            f"{path}/{name}"
            for name in newest_first
            if folder.has(f"{name}/{_COMMIT_MARKER}")
        ),
        None,
    )


def publish(
    rows: DataFrame, path: str, check: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Replace the Parquet table at ``path`` and return it as read back from storage.

    ``check`` validates the written rows before the commit, and can abort it by raising.
    """
    version = write_version(
        rows.sparkSession, rows.write.format("parquet"), path, "full"
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(version)
    if check is not None:
        check(written_df)
    mark(rows.sparkSession, version)
    return written_df


def publish_csv(rows: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Replace the CSV table at ``path`` and return it as read back from storage.

    Part files are written in parallel. Read in file name order, the rows are sorted by ``order``.
    """
    writer = rows.orderBy(*order).write.format("csv").options(**CSV_OPTIONS)
    version = write_version(rows.sparkSession, writer, path, "full")
    mark(rows.sparkSession, version)
    return (
        rows.sparkSession.read.schema(rows.schema).options(**CSV_OPTIONS).csv(version)
    )


def get_published_folder(spark: SparkSession, path: str) -> str | None:
    """Return the latest published folder under ``path``, if any. Raises for a keyed table."""
    version = get_latest_version(spark, path)
    if version and Folder(spark, version).has(KEYED_LAYOUT):
        raise ValueError(f"{path} is updated by key; read it as a KeyedTable")
    return version


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the Parquet table at ``path``."""
    folder = get_published_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.parquet(folder)


def get_next_version(spark: SparkSession, path: str, kind: str) -> str:
    """Return the output path for the next version of a table."""
    version_numbers = [
        int(name[:_VERSION_DIGITS]) for name in Folder(spark, path).names(_VERSION_GLOB)
    ]
    return f"{path}/{max(version_numbers, default=0) + 1:0{_VERSION_DIGITS}d}-{kind}"


def write_version(
    spark: SparkSession, writer: DataFrameWriter, path: str, kind: str
) -> str:
    """Write the next version of a table without committing it, and return its path."""
    version = get_next_version(spark, path, kind)
    writer.save(version)
    return version


def mark(spark: SparkSession, version: str) -> None:
    """Write the commit marker that makes a version visible to readers."""
    Folder(spark, version).touch(_COMMIT_MARKER)
    _log.info("published %s", version)
