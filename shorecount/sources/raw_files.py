"""Readers for inputs in their raw file formats.

Each reader returns the same columns as the corresponding Parquet table, so every job accepts
either format.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, xxhash64
from pyspark.sql.streaming import DataStreamReader

Reader = DataFrameReader | DataStreamReader

# Response files are named <product>_<state>_<county>.json, with _<page> from the second page on.
_RESPONSE_FILENAME_PATTERN = r"\A([a-z]+)_([0-9A-Z]+)_([0-9A-Z]+)(?:_([0-9]+))?\.json\z"


def read_county_list(reader: Reader, path: str) -> DataFrame:
    """Read the county code file, numbering lines from 1 with gaps between input splits."""
    lines = reader.text(path)
    return lines.selectExpr(
        "monotonically_increasing_id() + 1 AS line_no", "value AS line"
    )


def read_workbooks(reader: Reader, glob: str) -> DataFrame:
    """Read workbooks as binary files, using the modification time as ``saved_at``."""
    files = reader.format("binaryFile").load(glob)
    return files.selectExpr(
        "_metadata.file_name", "modificationTime AS saved_at", "content"
    )


def read_responses(reader: Reader, glob: str) -> DataFrame:
    """Read one response body per file, using the modification time as ``fetched_at``.

    A file whose name doesn't match the pattern has no known product, so validation quarantines it.
    """
    product, state, county, page = (
        regexp_extract("_metadata.file_name", _RESPONSE_FILENAME_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return reader.text(glob, wholetext=True).select(
        xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "response_id"
        ),
        product.alias("product"),
        state.alias("state_code"),
        county.alias("county_code"),
        coalesce(page.try_cast("int"), lit(1)).alias("page"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )
