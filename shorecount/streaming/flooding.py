"""Incrementally update county totals of flooded area and population as flood layers arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shorecount.domain import WATER_LEVELS_FT
from shorecount.functions.aggregates import sum_skip_missing
from shorecount.functions.templates import for_each, expand_template
from shorecount.operators.flooding.layers import assigned_cells
from shorecount.operators.tables.reshape import to_long
from shorecount.session import checkpoint
from shorecount.sources.inputs import Inputs
from shorecount.sources.keyed import KeyedTable
from shorecount.streaming.runner import Pace, run, read_affected_groups

_FIRST_PUBLISHED_COLUMNS = expand_template("first_{level}", level=WATER_LEVELS_FT)
_CELL_SCHEMA = "cell_id bigint, fips string, area double, population double"

# Cells are numbered area by area, so bucketing by id range keeps a county's layer in few buckets.
_ID_RANGE_BUCKET_KEYS = ["cell_id DIV 8192"]


def grid_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the grid snapshot taken on the stream's first run, keyed for lookups by cell id."""
    return KeyedTable(
        spark, f"{folder}/grid", _CELL_SCHEMA, ["cell_id"], _ID_RANGE_BUCKET_KEYS
    )


def listed_cells_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of cells listed as flooded, with their first publication time per level."""
    timestamp_fields = expand_template(
        "{name} timestamp", name=_FIRST_PUBLISHED_COLUMNS
    )
    schema = ", ".join([_CELL_SCHEMA, *timestamp_fields])
    return KeyedTable(spark, f"{folder}/listed_cells", schema, ["cell_id"], ["fips"])


def totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the totals table maintained by ``stream_flooded_population``."""
    schema = (
        "fips string, level_ft int, cell_count bigint, area double, people double, "
        "first_published_at timestamp"
    )
    return KeyedTable(spark, f"{folder}/totals", schema, ["fips", "level_ft"])


def stream_flooded_population(
    inputs: Inputs, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update flooded cell count, area and population per county and water level."""
    folder = f"{output}/flood_stream"
    listed_cells = listed_cells_table(inputs.spark, folder)
    totals = totals_table(inputs.spark, folder)
    grid = grid_table(inputs.spark, folder)
    if not grid.exists():
        cells = assigned_cells(inputs.read("cells"))
        grid.upsert(cells.select("cell_id", "fips", "area", "population"))

    def recompute_counties(batch_df: DataFrame) -> None:
        upserted_df = listed_cells.upsert(
            _merge_earliest_listings(batch_df, grid, listed_cells)
        )
        totals.upsert(
            _aggregate_county_totals(
                read_affected_groups(listed_cells, upserted_df, ["fips"])
            )
        )

    run(
        inputs.stream("flooded", pace.files_per_batch), recompute_counties, folder, pace
    )
    return totals.read()


def _merge_earliest_listings(
    batch_df: DataFrame, grid: KeyedTable, listed_cells: KeyedTable
) -> DataFrame:
    """Merge the batch's cells with stored rows, keeping the earliest publication time per level."""
    earliest_template = (
        "min(published_at) FILTER (WHERE level_ft = {level}) AS new_{level}"
    )
    merge_template = "least(first_{level}, new_{level}) AS first_{level}"
    listings = batch_df.filter(col("level_ft").isin(*WATER_LEVELS_FT))
    incoming_df = listings.groupBy("cell_id").agg(
        *for_each(earliest_template, level=WATER_LEVELS_FT)
    )
    enriched_df = checkpoint(incoming_df.join(grid.read(near=listings), "cell_id"))
    stored_df = listed_cells.read(near=enriched_df).select(
        "cell_id", *_FIRST_PUBLISHED_COLUMNS
    )
    return enriched_df.join(stored_df, "cell_id", "left").select(
        "cell_id",
        "fips",
        "area",
        "population",
        *for_each(merge_template, level=WATER_LEVELS_FT),
    )


def _aggregate_county_totals(cells: DataFrame) -> DataFrame:
    levels = {"level_ft": WATER_LEVELS_FT}
    return (
        to_long(
            cells,
            ["fips", "area", "population"],
            levels,
            published_at="first_{level_ft}",
        )
        .filter("published_at IS NOT NULL")
        .groupBy("fips", "level_ft")
        .agg(
            count("*").alias("cell_count"),
            F.sum("area").alias("area"),
            sum_skip_missing("population").alias("people"),
            F.min("published_at").alias("first_published_at"),
        )
    )
