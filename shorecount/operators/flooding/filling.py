"""Imputation of missing tides and elevations, which would otherwise cause undercounted exposure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from shorecount.domain import CELL_M
from shorecount.functions.codes import parent_key
from shorecount.functions.numeric import nan_to_null
from shorecount.operators.flooding.elevation import ElevationThresholds
from shorecount.operators.flooding.layers import assigned_cells
from shorecount.operators.spatial.gaps import fill_gaps
from shorecount.operators.spatial.nearest import nearest_sites
from shorecount.operators.spatial.schwarz import SolverConfig
from shorecount.operators.tables.joins import join_parent


def with_nearest_tide(land: DataFrame, cells: DataFrame, tides: DataFrame) -> DataFrame:
    """Add the county's ``tide_ft``, imputing missing values from the nearest gauged county.

    ``filled`` flags imputed values, ``source_fips`` is the source county, and ``distance_m`` is the
    distance between the closest cells of the block group and that county. Imputed tides are never
    used as a source. The tide, source and distance stay null for a block group without a tide if it
    has no cells, or if no gauged county has any.
    """
    known_tides = tides.filter("tide_ft IS NOT NULL")
    cell_tides = join_parent(assigned_cells(cells), known_tides, ["fips"])
    nearest = nearest_sites(
        cell_tides.filter("tide_ft IS NULL").withColumnRenamed("geoid", "label"),
        cell_tides.filter("tide_ft IS NOT NULL").withColumnRenamed("fips", "label"),
    )
    land_with_source = land.join(
        nearest.withColumnRenamed("label", "geoid"), "geoid", "left"
    ).withColumn("source_fips", coalesce("site", parent_key("geoid")))
    has_tide = col("tide_ft").isNotNull()
    return (
        join_parent(
            land_with_source,
            known_tides.withColumnRenamed("fips", "source_fips"),
            ["source_fips"],
        )
        .withColumn("filled", col("site").isNotNull())
        .withColumn("source_fips", when(has_tide, col("source_fips")))
        .withColumn("distance_m", when(has_tide, CELL_M * zeroifnull("distance")))
        .drop("site", "distance")
    )


def filled_elevations(
    cells: DataFrame,
    thresholds: ElevationThresholds = ElevationThresholds(),
    solver: SolverConfig = SolverConfig(),
) -> DataFrame:
    """Interpolate missing elevations, returning ``people, filled_m, tier`` for each such cell.

    Each gap is filled with the smoothest surface that meets the surrounding measured terrain, so
    values stay within that terrain's range. ``filled_m`` is null if a gap borders no measured cell.
    """
    filled = fill_gaps(cells, "elevation_m", solver).withColumn(
        "elevation_m", col("filled")
    )
    return filled.selectExpr(
        "cell_id",
        "geoid",
        "nvl(population, 0) AS people",
        "elevation_m AS filled_m",
        f"{thresholds.tier()} AS tier",
    )


def with_filled_elevations(cells: DataFrame, filled: DataFrame) -> DataFrame:
    """Merge ``filled_elevations`` into the grid and flag the imputed cells as ``filled``."""
    merged = cells.join(filled.select("cell_id", "filled_m"), "cell_id", "left")
    return merged.withColumns(
        {
            "elevation_m": coalesce("filled_m", "elevation_m"),
            "filled": isnotnull("filled_m"),
        }
    ).drop("filled_m")


def filling_errors(
    cells: DataFrame,
    gap_sizes: Sequence[int] = (1, 4, 16),
    thresholds: ElevationThresholds = ElevationThresholds(),
) -> DataFrame:
    """Measure interpolation error on held-out elevations, grouped by the gap's ``side`` length.

    One square of measured cells is held out in every block of the grid and then interpolated.
    ``same_tier`` is the share of interpolated cells whose tier matches their measured tier.
    """
    block_size = 2 * max(gap_sizes)
    block_hash = xxhash64(
        *(floor(col(axis) / block_size) for axis in ("grid_x", "grid_y"))
    )
    gap_size = lit(list(gap_sizes))[pmod(block_hash, lit(len(gap_sizes))).cast("int")]
    block_offset = expr(
        f"greatest(pmod(grid_x, {block_size}), pmod(grid_y, {block_size}))"
    )
    measured = nan_to_null("elevation_m")
    masked_cells = cells.select(
        "grid_x",
        "grid_y",
        gap_size.alias("side"),
        measured.alias("measured"),
        expr(thresholds.tier()).alias("measured_tier"),
        when(block_offset >= gap_size, measured).alias("shown"),
    )
    return (
        fill_gaps(masked_cells, "shown")
        .selectExpr("*", "filled AS elevation_m", "filled - measured AS error")
        .filter("error IS NOT NULL")
        .groupBy("side")
        .agg(
            expr("count(*) AS cell_count"),
            expr("avg(error) AS mean_error_m"),
            expr("sqrt(avg(error * error)) AS rmse_m"),
            expr(f"avg(int(measured_tier = {thresholds.tier()})) AS same_tier"),
        )
    )
