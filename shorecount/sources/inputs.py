"""Locations and read schemas of a job's input tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shorecount.domain import CENSUS_YEARS, TOTAL_COLUMNS
from shorecount.errors import SetupError
from shorecount.functions.templates import for_each
from shorecount.sources import raw_files
from shorecount.sources.bucketed import read_bucket_spec, read_bucketed
from shorecount.sources.folders import Folder
from shorecount.sources.keyed import COUNTY_BUCKET_KEYS, KeyedTable
from shorecount.sources.store import CSV_OPTIONS, get_latest_version

_RINGS_DDL = "rings array<array<struct<x: double, y: double>>>"

SCHEMAS = {
    "county_list": "line_no bigint, line string",
    "control_workbooks": "file_name string, saved_at timestamp, content binary",
    "responses": (
        "response_id bigint, product string, state_code string, county_code string, page int, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "county_history": "fips string, "
    + ", ".join(f"{name} double" for name in TOTAL_COLUMNS),
    "county_totals": "fips string, year int, housing double, population double",
    "census_long": "geoid string, name string, variable string, value double",
    "survey": "geoid string, variable string, estimate double, moe double",
    "future_controls": "fips string, year int, population double",
    "observed_counts": "geoid string, year int, housing double, population double",
    "later_counts": "geoid string, year int, population double",
    "cells": (
        "cell_id bigint, geoid string, grid_x int, grid_y int, area double, elevation_m double, "
        "population double"
    ),
    "flooded": "cell_id bigint, level_ft int, published_at timestamp",
    "dry_land": "geoid string, level_ft int, dry_area double",
    "tides": "fips string, tide_ft int",
    "outlines": f"outline_id bigint, layer string, geoid string, level_ft int, {_RINGS_DDL}",
    "source_outlines": f"outline_id bigint, geoid string, {_RINGS_DDL}",
    "source_counts": "geoid string, people double",
}

_RAW_READERS = {
    ("county_list", ".txt"): raw_files.read_county_list,
    ("county_list", ".csv"): raw_files.read_county_list,
    ("control_workbooks", ".xlsx"): raw_files.read_workbooks,
    ("responses", ".json"): raw_files.read_responses,
}


@dataclass(frozen=True)
class Inputs:
    """The input tables of a job.

    A table is read from ``<folder>/<name>.parquet`` unless ``locations`` overrides it with a path
    or glob. The file extension selects the reader: raw files as described in ``raw_files``,
    ``.csv`` with a header and ``NA`` for null, and Parquet for everything else. A location may also
    be a table that another job has published or updates incrementally.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.locations) - set(SCHEMAS))
        if unknown:
            raise SetupError(f"unknown input tables: {', '.join(unknown)}")

    def path(self, name: str) -> str:
        """Return the location of an input table."""
        if name in self.locations:
            return self.locations[name]
        if self.folder is None:
            raise SetupError(f"no location is given for the input table {name}")
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, counties: DataFrame | None = None) -> DataFrame:
        """Read a table with its declared schema. Nothing is inferred, so codes keep leading zeros.

        If ``counties`` is given, a keyed table bucketed by county is pruned to their buckets.
        """
        path = self.path(name)
        version = get_latest_version(self.spark, path)
        if version and (table := KeyedTable.found_at(self.spark, path)):
            can_prune = counties is not None and table.bucket_by == COUNTY_BUCKET_KEYS
            pruning_keys = counties.selectExpr("fips AS geoid") if can_prune else None
            return _conform_to_input_schema(table.read(pruning_keys), name)
        if version and (bucket_spec := read_bucket_spec(self.spark, version)):
            return read_bucketed(self.spark, version, SCHEMAS[name], bucket_spec)
        return _load(self.spark.read, name, version or path)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        path = self.path(name)
        if Folder(self.spark, path).is_file():
            # File streams require a folder or glob, so rewrite a single file's path as a glob.
            path = re.sub(r"([^/])([^/]*)$", r"{\1}\2", path, count=1)
        # By default Spark ignores new files that are over a week older than the latest file.
        stream_options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        return _load(self.spark.readStream.options(**stream_options), name, path)


def _conform_to_input_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform a keyed table to an input schema, pivoting county history by census year."""
    if name == "county_history":
        df = df.groupBy("fips").agg(
            *for_each(
                "max(housing) FILTER (WHERE year = {year}) AS h{year}",
                year=CENSUS_YEARS,
            ),
            *for_each(
                "max(population) FILTER (WHERE year = {year}) AS p{year}",
                year=CENSUS_YEARS,
            ),
        )
    schema = StructType.fromDDL(SCHEMAS[name])
    # The place name is the only column dropped when deliveries are merged.
    if missing_columns := set(schema.names) - {*df.columns, "name"}:
        raise SetupError(
            f"the table given as {name} lacks {', '.join(sorted(missing_columns))}"
        )
    return df.to(schema)


def _load(reader: raw_files.Reader, name: str, path: str) -> DataFrame:
    extension = PurePosixPath(path).suffix
    if (name, extension) in _RAW_READERS:
        return _RAW_READERS[name, extension](reader, path)
    reader = reader.schema(SCHEMAS[name])
    if extension == ".csv":
        return reader.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False).csv(
            path
        )
    return reader.parquet(path)
