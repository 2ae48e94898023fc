"""Flood connectivity: contiguous flooded areas, distance to flooding and stranded population."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from shorecount.domain import PLANNING_LEVEL_FT
from shorecount.functions.aggregates import sum_skip_missing
from shorecount.functions.codes import parent_key
from shorecount.functions.templates import literal
from shorecount.operators.flooding.elevation import ElevationThresholds
from shorecount.operators.flooding.layers import (
    assigned_cells,
    flood_masks,
    flooded_at,
    with_packed_flood_mask,
)
from shorecount.operators.spatial.crests import with_minimax_height
from shorecount.operators.spatial.distance import with_distance
from shorecount.operators.spatial.halos import Tiling
from shorecount.operators.spatial.regions import ANCHORED, summarise_regions
from shorecount.operators.spatial.routes import with_route_lengths


def flood_patches(
    cells: DataFrame, flooded: DataFrame, level_ft: int = PLANNING_LEVEL_FT
) -> DataFrame:
    """Summarise the connected components of cells that are flooded at ``level_ft`` but not today.

    A component can span administrative boundaries.
    """
    newly_flooded = flood_masks(flooded, [0, level_ft]).filter(f"NOT {flooded_at(0)}")
    region_totals = summarise_regions(
        cells.join(newly_flooded, "cell_id").selectExpr(
            "cell_id",
            "geoid",
            "grid_x",
            "grid_y",
            "area",
            "population",
            "true AS patch",
        ),
        layers=["patch"],
        keys=["geoid"],
        sums=[
            F.min("cell_id").alias("first_cell"),
            count("*").alias("cells"),
            F.sum("area").alias("area"),
            sum_skip_missing("population").alias("people"),
        ],
    )
    patches = region_totals.groupBy("patch").agg(
        F.min("first_cell").alias("patch_id"),
        F.sum("cells").alias("cell_count"),
        F.sum("area").alias("area"),
        F.sum("people").alias("people"),
        count_distinct("geoid").alias("unit_count"),
        count_distinct(parent_key("geoid")).alias("county_count"),
    )
    return patches.drop("patch")


def stranded_population(
    cells: DataFrame,
    flooded: DataFrame,
    level_ft: int = PLANNING_LEVEL_FT,
    high_ground_m: float = ElevationThresholds.zone_m,
) -> DataFrame:
    """Count the cells and people per county that stay dry but have no dry route to high ground.

    ``newly_stranded_people`` is the subset that does have such a route today.
    """
    land = with_packed_flood_mask(cells, flooded, [0, level_ft]).withColumn(
        "fips", parent_key("geoid")
    )
    region_totals = summarise_regions(
        land.selectExpr(
            "fips",
            "grid_x",
            "grid_y",
            "population",
            f"NOT {flooded_at(0)} AS today",
            f"NOT {flooded_at(level_ft)} AS risen",
            f"(nanvl(elevation_m, NULL) > {literal(high_ground_m)}) IS TRUE AS high",
        ),
        layers=["today", "risen"],
        keys=["fips"],
        sums=[
            count("*").alias("cells"),
            sum_skip_missing("population").alias("people"),
        ],
        anchor="high",
    )
    is_stranded = f"risen != {ANCHORED}"
    is_newly_stranded = f"{is_stranded} AND today = {ANCHORED}"
    return (
        region_totals.filter("fips IS NOT NULL")
        .groupBy("fips")
        .agg(
            expr(f"sum(if({is_stranded}, cells, 0)) AS stranded_cells"),
            sum_skip_missing("people", is_stranded).alias("stranded_people"),
            sum_skip_missing("people", is_newly_stranded).alias(
                "newly_stranded_people"
            ),
        )
    )


def escape_detours(
    cells: DataFrame,
    flooded: DataFrame,
    level_ft: int = PLANNING_LEVEL_FT,
    high_ground_m: float = ElevationThresholds.zone_m,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Compute the shortest dry route to high ground, today and at ``level_ft``.

    Only cells that stay dry are returned. A route length is null if no route exists.
    ``detour_m`` is the extra distance caused by flooding.
    """
    land = with_packed_flood_mask(cells, flooded, [0, level_ft]).selectExpr(
        "cell_id",
        "geoid",
        "grid_x",
        "grid_y",
        f"NOT {flooded_at(0)} AS today_m",
        f"NOT {flooded_at(level_ft)} AS route_m",
        f"NOT {flooded_at(level_ft)} AS stays_dry",
        f"nanvl(elevation_m, NULL) > {literal(high_ground_m)} AS high",
    )
    passable_cells = land.filter("today_m OR route_m")
    routes = with_route_lengths(
        passable_cells, ["today_m", "route_m"], "high", tiling=tiling
    )
    return routes.filter("stays_dry").selectExpr(
        "cell_id", "geoid", "today_m", "route_m", "route_m - today_m AS detour_m"
    )


def flood_proximity(
    cells: DataFrame,
    flooded: DataFrame,
    level_ft: int = PLANNING_LEVEL_FT,
    max_distance: int = 10,
) -> DataFrame:
    """Count dry cells and people by county and distance to water, capped at ``max_distance + 1``."""
    flooded_cells = cells.join(flood_masks(flooded, [level_ft]), "cell_id")
    return (
        with_distance(assigned_cells(cells), flooded_cells, max_distance)
        .groupBy("fips", col("distance").alias("band"))
        .agg(
            count("*").alias("cell_count"),
            sum_skip_missing("population").alias("people"),
        )
        .filter("band > 0")
    )


def sea_connection_thresholds(cells: DataFrame, flooded: DataFrame) -> DataFrame:
    """Compute the minimum rise ``reach_m`` that connects each cell to the sea; null if none does.

    A cell is ``sheltered`` if higher ground raises that threshold above its own elevation. Cells
    with a missing elevation act as barriers.
    """
    is_sea = flooded_at(0)
    terrain = with_packed_flood_mask(cells, flooded, [0]).selectExpr(
        "cell_id",
        "geoid",
        "grid_x",
        "grid_y",
        f"{is_sea} AS source",
        f"if({is_sea}, 0, nanvl(elevation_m, NULL)) AS height",
    )
    return with_minimax_height(terrain).selectExpr(
        "cell_id", "geoid", "crest AS reach_m", "crest > height AS sheltered"
    )
