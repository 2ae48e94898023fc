"""Queries for land, housing and population exposure to sea level rise."""

from pyspark.sql import DataFrame, SparkSession

from shorecount.domain import PLANNING_LEVEL_FT
from shorecount.operators.flooding import (
    connectivity,
    elevation,
    exposure,
    layers,
    timeline,
)
from shorecount.operators.flooding.filling import filled_elevations, filling_errors
from shorecount.operators.population.projection import project
from shorecount.operators.population.vintages import survey_units
from shorecount.operators.spatial.overlay import overlay
from shorecount.plans import exposure as jobs
from shorecount.plans import grid, retreat
from shorecount.plans.exposure import (
    gridded_land,
    load_or_measure_land,
    land_with_population,
    land_with_tide,
)
from shorecount.plans.population import coastal_backcast
from shorecount.session import checkpoint, new_temp_path
from shorecount.sources.inputs import Inputs


def exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the stacked table of exposed population per county, scenario and tier."""
    output_path = new_temp_path(spark, "exposure_report")
    return jobs.exposure_report(Inputs(spark, data_dir), output_path)


def coast_exposure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return combined grid- and polygon-based exposure, rolled up from counties."""
    output_path = new_temp_path(spark, "coast_exposure")
    return jobs.coast_exposure(Inputs(spark, data_dir), output_path)


def exposure_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the exposed population per county under each elevation model."""
    output_path = new_temp_path(spark, "model_comparison")
    return jobs.model_comparison(Inputs(spark, data_dir), output_path)


def overlay_dry_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dry land area of block group polygons at each water level."""
    output_path = new_temp_path(spark, "overlay_dry_land")
    return jobs.overlay_dry_land(Inputs(spark, data_dir), output_path)


def rasterize_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the rasterized coastal polygons, with each cell's lowest flood level."""
    output_path = new_temp_path(spark, "rasterize_outlines")
    return jobs.rasterize_outlines(Inputs(spark, data_dir), output_path)


def dry_land_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dry land area per block group and water level."""
    return layers.dry_land_area(gridded_land(Inputs(spark, data_dir)))


def land_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of baseline dry land lost per block group and water level."""
    return layers.land_loss(load_or_measure_land(Inputs(spark, data_dir)))


def exposure_inundated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population below the future high-water mark per block group and water level."""
    inundation_df = exposure.with_inundation(
        layers.explode_water_levels(land_with_population(Inputs(spark, data_dir)))
    )
    return inundation_df.select("geoid", "fips", "level_ft", "population", "inundated")


def exposure_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population exposed to the highest tide per block group and water level."""
    return _exposure_by_level(spark, data_dir).select(
        "geoid", "fips", "level_ft", "tide_level_ft", "direct"
    )


def exposure_indirect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population of block groups losing any land to the highest tide, by water level."""
    return _exposure_by_level(spark, data_dir).select(
        "geoid", "fips", "level_ft", "affected", "indirect"
    )


def exposure_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each block group's exposed population into three disjoint tiers."""
    return exposure.disjoint_tiers(_exposure_by_level(spark, data_dir))


def exposure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure per county and scenario year, using the base-year population."""
    return timeline.county_exposure(_exposure_by_scenario(spark, data_dir))


def outline_exposure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposed population per county and scenario year for coasts mapped as polygons."""
    inputs = Inputs(spark, data_dir)
    scenarios_df = timeline.explode_scenarios(
        land_with_tide(inputs, overlay(inputs.read("outlines")))
    )
    return timeline.county_exposure(exposure.with_exposure(scenarios_df))


def exposure_undercount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of exposure missed by inundation alone, by county, state and nation."""
    return timeline.undercount_rollup(_exposure_by_scenario(spark, data_dir))


def exposure_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure per county, using the projected population for each scenario year."""
    inputs = Inputs(spark, data_dir)
    coastal_land_df = checkpoint(land_with_tide(inputs).drop("dry_cells", "dry_people"))
    projections_df = project(
        coastal_backcast(inputs, coastal_land_df), inputs.read("future_controls")
    )
    return timeline.projected_exposure(coastal_land_df, projections_df)


def exposure_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population on land exposed at 3 ft, per county and census year since 1940."""
    inputs = Inputs(spark, data_dir)
    coastal_land_df = exposure.with_tide(
        load_or_measure_land(inputs), inputs.read("tides")
    )
    coastal_land_df = checkpoint(coastal_land_df.drop("dry_cells", "dry_people"))
    return timeline.historical_exposure(
        coastal_land_df, coastal_backcast(inputs, coastal_land_df)
    )


def exposure_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's first year of tidal flooding, any land loss and 50% land loss."""
    inputs = Inputs(spark, data_dir)
    return timeline.onset_years(
        exposure.with_tide(load_or_measure_land(inputs), inputs.read("tides"))
    )


def exposure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 block groups per state by inundated population at 3 ft."""
    return exposure.hotspots(land_with_population(Inputs(spark, data_dir)))


def exposure_by_cell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare area-weighted and population-weighted inundation estimates."""
    inputs = Inputs(spark, data_dir)
    return exposure.compare_inundation_weightings(
        land_with_population(inputs, gridded_land(inputs))
    )


def exposed_housing_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inundated housing units per county, water level and decade built."""
    inputs = Inputs(spark, data_dir)
    housing_df = survey_units(inputs.read("survey"), margins=True)
    return exposure.exposed_housing(load_or_measure_land(inputs), housing_df)


def exposure_coastal_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population and land area per block group in the low-elevation coastal zone."""
    return elevation.binary_exposure(
        Inputs(spark, data_dir).read("cells"), "coastal_zone"
    )


def exposure_floodplain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population and land area per block group in the 100-year floodplain."""
    return elevation.binary_exposure(
        Inputs(spark, data_dir).read("cells"), "floodplain"
    )


def exposure_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population and land area per block group below high water after 0.5 m of rise."""
    return elevation.binary_exposure(
        Inputs(spark, data_dir).read("cells"), "high_water"
    )


def classify_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cells, area and population by block group and elevation tier for 0.5 m of rise."""
    return elevation.classify_elevation(Inputs(spark, data_dir).read("cells"))


def flood_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's flood probability at current sea level and after 0.5 m of rise."""
    return elevation.flood_probability(Inputs(spark, data_dir).read("cells"))


def expected_flooded_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population weighted by flood probability, per county and amount of rise."""
    return elevation.expected_flooded_population(Inputs(spark, data_dir).read("cells"))


def elevation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative population and land area per county in 0.25 m elevation bins."""
    return elevation.elevation_profile(Inputs(spark, data_dir).read("cells"))


def elevation_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population-weighted 10th, 50th and 90th elevation percentiles per county."""
    return elevation.elevation_quantiles(Inputs(spark, data_dir).read("cells"))


def low_land_versus_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare elevation-based flooding with the flood layers, per county and water level."""
    inputs = Inputs(spark, data_dir)
    return layers.compare_low_land_to_layers(
        inputs.read("cells"), inputs.read("flooded")
    )


def flooded_units_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flooded cell, block group and tract counts per layer, by state and nationally."""
    inputs = Inputs(spark, data_dir)
    return layers.flooded_units(inputs.read("cells"), inputs.read("flooded"))


def flood_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population on dry land at 3 ft, by county and distance to water."""
    inputs = Inputs(spark, data_dir)
    return connectivity.flood_proximity(inputs.read("cells"), inputs.read("flooded"))


def flood_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous regions newly flooded at 3 ft, with their land area and population."""
    inputs = Inputs(spark, data_dir)
    return connectivity.flood_patches(inputs.read("cells"), inputs.read("flooded"))


def stranded_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population per county on dry land at 3 ft with no dry route to high ground."""
    inputs = Inputs(spark, data_dir)
    return connectivity.stranded_population(
        inputs.read("cells"), inputs.read("flooded")
    )


def sea_reach_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum rise at which each cell is hydrologically connected to the sea."""
    inputs = Inputs(spark, data_dir)
    return connectivity.sea_connection_thresholds(
        inputs.read("cells"), inputs.read("flooded")
    )


def bucketed_dry_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the grid and flood layers as co-bucketed tables, then compute ``dry_land_area``."""
    inputs = Inputs(spark, data_dir)
    output_path = new_temp_path(spark, "bucketed_grid")
    grid.bucket_grid(inputs, output_path)
    return layers.dry_land_area(
        gridded_land(grid.use_bucketed_grid(inputs, output_path))
    )


def escape_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dry cell's extra distance to high ground caused by flooding at 3 ft."""
    inputs = Inputs(spark, data_dir)
    return connectivity.escape_detours(inputs.read("cells"), inputs.read("flooded"))


def nearest_tides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's own or nearest highest tide and its direct exposure at 3 ft."""
    land_df = jobs.land_with_nearest_tide(Inputs(spark, data_dir))
    return exposure.with_exposure(
        layers.explode_water_levels(land_df, [PLANNING_LEVEL_FT])
    ).select(
        "geoid", "fips", "tide_ft", "filled", "source_fips", "distance_m", "direct"
    )


def fill_elevation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interpolated elevation and tier for each cell with a missing elevation."""
    return filled_elevations(Inputs(spark, data_dir).read("cells"))


def elevation_fill_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elevation interpolation errors against held-out measurements, by gap size."""
    return filling_errors(Inputs(spark, data_dir).read("cells"))


def retreat_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the projection with displaced people moved to the nearest capacity."""
    return retreat.retreat_projection(
        Inputs(spark, data_dir), new_temp_path(spark, "retreat")
    )


def _exposure_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.with_exposure(
        layers.explode_water_levels(land_with_tide(Inputs(spark, data_dir)))
    )


def _exposure_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.with_exposure(
        timeline.explode_scenarios(land_with_tide(Inputs(spark, data_dir)))
    )
