"""Flood exposure jobs, from land cells or outlines to published tables."""

from pyspark.sql import DataFrame

from shorecount.domain import CELL_M, PLANNING_LEVEL_FT, SCENARIOS
from shorecount.errors import SetupError
from shorecount.operators.flooding import (
    connectivity,
    elevation,
    exposure,
    layers,
    timeline,
)
from shorecount.operators.flooding.filling import with_nearest_tide
from shorecount.operators.population.census import counted_population
from shorecount.operators.spatial.overlay import TILE_M, overlay
from shorecount.operators.spatial.polygons import empty_outlines
from shorecount.operators.spatial.raster import rasterize
from shorecount.plans.grid import is_bucketed
from shorecount.plans.reports import publish_report
from shorecount.session import checkpoint
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import publish


def gridded_land(inputs: Inputs, hashed: bool = False) -> DataFrame:
    """Compute each gridded block group's dry cell count, area and population by water level.

    ``hashed`` avoids sorting the grid, so it is ignored for bucketed grids, which are pre-sorted.
    """
    if "dry_land" in inputs.locations:
        raise SetupError(
            "this job needs the grid's cells, which a dry_land table can't replace"
        )
    hashed = hashed and not is_bucketed(inputs)
    return layers.dry_land(inputs.read("cells"), inputs.read("flooded"), hashed)


def load_or_measure_land(inputs: Inputs, hashed: bool = False) -> DataFrame:
    """Load or compute each block group's dry area by water level, for jobs that only need areas.

    Aggregating the grid is by far the most expensive step of any exposure job. If the inputs have
    a precomputed ``dry_land`` table, from an earlier job or an external tool, it is used instead.
    """
    if "dry_land" in inputs.locations:
        return layers.land_from_rows(inputs.read("dry_land"))
    return gridded_land(inputs, hashed)


def coast_land(inputs: Inputs) -> DataFrame:
    """Compute every block group's dry area by water level, from both the grid and the outlines."""
    return layers.merge_land_sources(
        gridded_land(inputs), overlay(inputs.read("outlines"))
    )


def land_with_population(inputs: Inputs, land: DataFrame | None = None) -> DataFrame:
    """Add each block group's census population to ``land`` (default: ``load_or_measure_land``)."""
    population = counted_population(inputs.read("census_long"))
    return exposure.with_population(
        load_or_measure_land(inputs) if land is None else land, population
    )


def land_with_tide(inputs: Inputs, land: DataFrame | None = None) -> DataFrame:
    """Return ``land_with_population`` with each block group's highest tide."""
    return exposure.with_tide(land_with_population(inputs, land), inputs.read("tides"))


def land_with_nearest_tide(inputs: Inputs) -> DataFrame:
    """Return ``land_with_population`` with the highest tide, imputed where the county has none."""
    return with_nearest_tide(
        land_with_population(inputs), inputs.read("cells"), inputs.read("tides")
    )


def grid_dry_land(inputs: Inputs, output: str) -> DataFrame:
    """Publish the dry land of each block group on the grid, per water level."""
    return publish(
        layers.dry_land_area(gridded_land(inputs)), f"{output}/grid_dry_land"
    )


def exposure_report(
    inputs: Inputs,
    output: str,
    scenarios: timeline.Scenarios = SCENARIOS,
    borrow_tides: bool = False,
) -> DataFrame:
    """Publish the stacked tiers of exposed population per county and scenario.

    With ``borrow_tides``, missing tides are imputed from the nearest available one and the affected
    block groups are reported.
    """
    if borrow_tides:
        land = land_with_nearest_tide(inputs)
    else:
        land = land_with_tide(inputs, load_or_measure_land(inputs, hashed=True))
    land = checkpoint(land.drop("dry_cells", "dry_people"))
    if borrow_tides:
        imputed_tides = land.filter("filled").select(
            "geoid", "tide_ft", "source_fips", "distance_m"
        )
        publish_report(imputed_tides, output, "borrowed_tides")
    exposed = exposure.with_exposure(timeline.explode_scenarios(land, scenarios))
    publish_report(exposure.undefined_exposure(exposed), output, "undefined_exposure")
    tiers = exposure.unpivot_tiers(
        timeline.county_exposure(exposed), ["fips", "year", "level_ft"]
    )
    stacked = exposure.stack_tiers(tiers, ["fips", "year", "level_ft"])
    return publish(stacked, f"{output}/exposure_report")


def coast_exposure(
    inputs: Inputs, output: str, scenarios: timeline.Scenarios = SCENARIOS
) -> DataFrame:
    """Publish the whole coast's exposed population at county, state and national level."""
    land = checkpoint(land_with_tide(inputs, coast_land(inputs)))
    exposed = exposure.with_exposure(timeline.explode_scenarios(land, scenarios))
    publish_report(
        exposure.undefined_exposure(exposed), output, "undefined_coast_exposure"
    )
    return publish(timeline.coast_rollup(exposed), f"{output}/coast_exposure")


def escape_detours(
    inputs: Inputs,
    output: str,
    level_ft: int = PLANNING_LEVEL_FT,
    zone_m: float = elevation.ElevationThresholds.zone_m,
) -> DataFrame:
    """Publish the extra distance from each dry cell to high ground caused by flooded routes."""
    grid = map(inputs.read, ("cells", "flooded"))
    return publish(
        connectivity.escape_detours(*grid, level_ft, zone_m), f"{output}/escape_detours"
    )


def model_comparison(
    inputs: Inputs,
    output: str,
    rise_m: float = elevation.ElevationThresholds.rise_m,
    flood_m: float = elevation.ElevationThresholds.flood_m,
    zone_m: float = elevation.ElevationThresholds.zone_m,
) -> DataFrame:
    """Publish the exposed population per county under each elevation model."""
    thresholds = elevation.ElevationThresholds(rise_m, flood_m, zone_m)
    comparison = elevation.compare_models(inputs.read("cells"), thresholds)
    return publish(comparison, f"{output}/model_comparison")


def overlay_dry_land(inputs: Inputs, output: str, tile_m: float = TILE_M) -> DataFrame:
    """Publish dry area and land loss fraction from outlines, per block group and water level."""
    outlines = inputs.read("outlines")
    publish_report(empty_outlines(outlines), output, "empty_outlines")
    land_by_level = layers.explode_water_levels(overlay(outlines, tile_m)).selectExpr(
        "geoid",
        "fips",
        "level_ft",
        "total_area",
        "dry_area[level_ft] AS dry_area",
        f"{layers.land_loss_share_sql('level_ft')} AS loss",
    )
    return publish(land_by_level, f"{output}/overlay_dry_land")


def rasterize_outlines(
    inputs: Inputs, output: str, cell_m: float = CELL_M
) -> DataFrame:
    """Rasterize the coast's outlines and publish the resulting grid."""
    return publish(rasterize(inputs.read("outlines"), cell_m), f"{output}/outline_grid")
