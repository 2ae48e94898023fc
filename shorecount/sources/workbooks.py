"""Parse manually maintained workbooks of housing and population totals by county and census."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shorecount.domain import TOTAL_COLUMNS
from shorecount.functions.codes import zero_pad
from shorecount.functions.templates import for_each
from shorecount.functions.text import parse_numbers
from shorecount.operators.tables.reshape import latest_per_key
from shorecount.sources.xlsx import Cell, read_first_sheet

_ROW_SCHEMA = (
    "file_name string, saved_at timestamp, "
    "sheet struct<problem: string, row_no: int, fips: string, totals: array<string>>"
)
_SHEET_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "row_no": pa.int32(),
        "fips": pa.string(),
        "totals": pa.list_(pa.string()),
    }
)
_ROWS_PER_BATCH = 10_000


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse each file's first sheet into rows of strings, or one ``problem`` row on failure."""
    # Workbooks are cheap to shuffle but slow to parse, so rebalance them across tasks first.
    rebalanced_df = workbooks.hint("rebalance", "file_name")
    return rebalanced_df.mapInArrow(_read_files, _ROW_SCHEMA).select(
        "file_name", "saved_at", "sheet.*"
    )


def skipped_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name, saved_at, problem`` for each file that could not be parsed."""
    return parsed_df.filter("problem IS NOT NULL").select(
        "file_name", "saved_at", "problem"
    )


def get_latest_totals(parsed_df: DataFrame) -> DataFrame:
    """Return one row per county: ``fips``, ``h1940`` to ``p2010``, and the source ``file_name``.

    All values come from the county's last row in the most recently saved file that contains it.
    Blank and non-numeric cells default to 0.
    """
    county_rows = (
        parsed_df.filter("fips != ''")
        .drop("problem")
        .withColumn("fips", zero_pad("fips", 5))
    )
    latest_df = latest_per_key(
        county_rows, ["fips"], ["saved_at", "file_name", "row_no"]
    )
    numeric_df = latest_df.withColumn("totals", parse_numbers(col("totals")))
    total_exprs = for_each(
        "totals[{at}] AS {name}", at=range(len(TOTAL_COLUMNS)), name=TOTAL_COLUMNS
    )
    return numeric_df.select("fips", *total_exprs, "file_name").fillna(0.0)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, saved_at, content in zip(
            batch["file_name"], batch["saved_at"], batch["content"]
        ):
            for rows in _read_sheet(content.as_py()):
                columns = [
                    pa.repeat(name, len(rows)),
                    pa.repeat(saved_at, len(rows)),
                    rows,
                ]
                yield pa.record_batch(columns, names=["file_name", "saved_at", "sheet"])


def _read_sheet(content: bytes | None) -> list[pa.Array]:
    """Return all rows of a sheet or one error row, as corruption may only surface near the end."""
    try:
        rows = read_first_sheet(content) if content else iter([])
        header = {name: column for column, name in reversed(next(rows, {}).items())}
        if "FIPS" in header:
            chunks = batched(_parse_county_rows(rows, header), _ROWS_PER_BATCH)
            return [pa.array(chunk, _SHEET_TYPE) for chunk in chunks]
        problem = "no_fips_column" if content else "empty_file"
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can fail at any layer: archive, compression, XML or missing parts.
        problem = f"unreadable: {type(error).__name__}: {error}"
    return [pa.array([{"problem": problem}], _SHEET_TYPE)]


def _parse_county_rows(
    rows: Iterator[dict[int, Cell]], header: dict[Cell, int]
) -> Iterator[dict]:
    for row_no, row in enumerate(rows):
        fips, *totals = (row.get(header.get(name)) for name in ("FIPS", *TOTAL_COLUMNS))
        yield {
            "row_no": row_no,
            "fips": (
                f"{fips // 1:.0f}" if isinstance(fips, float) else (fips or "").strip()
            ),
            "totals": [None if cell is None else str(cell) for cell in totals],
        }
