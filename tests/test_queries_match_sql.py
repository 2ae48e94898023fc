"""Each query returns what its DuckDB statement does, on sample, damaged and odd tables."""

from functools import partial

import pytest

from shorecount.queries import (
    audits,
    audits_sql,
    flooding,
    flooding_sql,
    ingest,
    ingest_sql,
    population,
    population_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from shorecount.session import run_concurrently
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    ingest.scan_county_codes: ingest_sql.SCAN_COUNTY_CODES,
    ingest.validate_responses: ingest_sql.VALIDATE_RESPONSES,
    ingest.scan_decennial: ingest_sql.SCAN_DECENNIAL,
    ingest.scan_survey: ingest_sql.SCAN_SURVEY,
    ingest.extract_variables: ingest_sql.EXTRACT_VARIABLES,
    ingest.refetch_plan: ingest_sql.REFETCH_PLAN,
    ingest.survey_upsert: ingest_sql.SURVEY_UPSERT,
    ingest.collapse_spaces: ingest_sql.COLLAPSE_SPACES,
    population.population_series: population_sql.POPULATION_SERIES,
    population.population_backcast: population_sql.POPULATION_BACKCAST,
    population.population_backcast_moe: population_sql.POPULATION_BACKCAST_MOE,
    population.seed_population: population_sql.SEED_POPULATION,
    population.housing_backcast: population_sql.HOUSING_BACKCAST,
    population.housing_factors: population_sql.HOUSING_FACTORS,
    population.household_size: population_sql.HOUSEHOLD_SIZE,
    population.parent_household_size: population_sql.PARENT_HOUSEHOLD_SIZE,
    population.relative_household_size: population_sql.RELATIVE_HOUSEHOLD_SIZE,
    population.implied_household_size: population_sql.IMPLIED_HOUSEHOLD_SIZE,
    population.pivot_vintages: population_sql.PIVOT_VINTAGES,
    population.moe_upper: population_sql.MOE_UPPER,
    population.county_vintage_totals: population_sql.COUNTY_VINTAGE_TOTALS,
    population.cumulative_stock: population_sql.CUMULATIVE_STOCK,
    population.rake_to_control: population_sql.RAKE_TO_CONTROL,
    population.rake_cells_to_census: population_sql.RAKE_CELLS_TO_CENSUS,
    population.fit_vintages_to_margins: population_sql.FIT_VINTAGES_TO_MARGINS,
    population.project_controlled: population_sql.PROJECT_CONTROLLED,
    population.population_rollup: population_sql.POPULATION_ROLLUP,
    population.population_growth: population_sql.POPULATION_GROWTH,
    audits.holdout_errors: audits_sql.HOLDOUT_ERRORS,
    audits.housing_holdout_errors: audits_sql.HOUSING_HOLDOUT_ERRORS,
    audits.projection_holdout: audits_sql.PROJECTION_HOLDOUT,
    audits.backcast_error_autocorrelation: audits_sql.BACKCAST_ERROR_AUTOCORRELATION,
    audits.control_total_audit: audits_sql.CONTROL_TOTAL_AUDIT,
    audits.backcast_gap_reasons: audits_sql.BACKCAST_GAP_REASONS,
    audits.input_coverage_audit: audits_sql.INPUT_COVERAGE_AUDIT,
    audits.survey_quality_audit: audits_sql.SURVEY_QUALITY_AUDIT,
    audits.flood_layer_audit: audits_sql.FLOOD_LAYER_AUDIT,
    audits.column_summary: audits_sql.COLUMN_SUMMARY,
    flooding.exposure_report: flooding_sql.EXPOSURE_REPORT,
    flooding.exposure_model_comparison: flooding_sql.EXPOSURE_MODEL_COMPARISON,
    flooding.dry_land_area: flooding_sql.DRY_LAND_AREA,
    flooding.bucketed_dry_land: flooding_sql.DRY_LAND_AREA,
    flooding.nearest_tides: flooding_sql.NEAREST_TIDES,
    flooding.land_loss: flooding_sql.LAND_LOSS,
    flooding.exposure_inundated: flooding_sql.EXPOSURE_INUNDATED,
    flooding.exposure_direct: flooding_sql.EXPOSURE_DIRECT,
    flooding.exposure_indirect: flooding_sql.EXPOSURE_INDIRECT,
    flooding.exposure_tiers: flooding_sql.EXPOSURE_TIERS,
    flooding.exposure_timeline: flooding_sql.EXPOSURE_TIMELINE,
    flooding.exposure_undercount_rollup: flooding_sql.EXPOSURE_UNDERCOUNT_ROLLUP,
    flooding.exposure_projected: flooding_sql.EXPOSURE_PROJECTED,
    flooding.exposure_historical: flooding_sql.EXPOSURE_HISTORICAL,
    flooding.exposure_onset: flooding_sql.EXPOSURE_ONSET,
    flooding.exposure_hotspots: flooding_sql.EXPOSURE_HOTSPOTS,
    flooding.exposure_by_cell_weights: flooding_sql.EXPOSURE_BY_CELL_WEIGHTS,
    flooding.exposed_housing_by_vintage: flooding_sql.EXPOSED_HOUSING_BY_VINTAGE,
    flooding.exposure_coastal_zone: flooding_sql.EXPOSURE_COASTAL_ZONE,
    flooding.exposure_floodplain: flooding_sql.EXPOSURE_FLOODPLAIN,
    flooding.exposure_high_water: flooding_sql.EXPOSURE_HIGH_WATER,
    flooding.classify_elevation: flooding_sql.CLASSIFY_ELEVATION,
    flooding.flood_probability: flooding_sql.FLOOD_PROBABILITY,
    flooding.expected_flooded_population: flooding_sql.EXPECTED_FLOODED_POPULATION,
    flooding.elevation_profile: flooding_sql.ELEVATION_PROFILE,
    flooding.low_land_versus_layers: flooding_sql.LOW_LAND_VERSUS_LAYERS,
    flooding.flooded_units_approx: flooding_sql.FLOODED_UNITS,
    flooding.flood_proximity: flooding_sql.FLOOD_PROXIMITY,
    streams.stream_survey_ingest: streams_sql.STREAM_SURVEY_INGEST,
    streams.stream_backcast: streams_sql.STREAM_BACKCAST,
    streams.stream_fetch_progress: streams_sql.STREAM_FETCH_PROGRESS,
    streams.stream_flooded_population: streams_sql.STREAM_FLOODED_POPULATION,
    steps.populations_csv: steps_sql.PUBLISHED_POPULATIONS,
    steps.upper_populations_csv: steps_sql.PUBLISHED_UPPER_POPULATIONS,
    steps.state_block_groups: steps_sql.STATE_BLOCK_GROUPS,
    steps.filled_totals: steps_sql.FILLED_TOTALS,
    steps.backcast_workings: steps_sql.BACKCAST_WORKINGS,
    steps.upper_survey: steps_sql.UPPER_SURVEY,
    steps.recent_decades: steps_sql.RECENT_DECADES,
    steps.labelled_survey: steps_sql.LABELLED_SURVEY,
    steps.ranked_elevation_tiers: steps_sql.RANKED_ELEVATION_TIERS,
    steps.wide_census: steps_sql.WIDE_CENSUS,
    steps.county_tiers: steps_sql.COUNTY_TIERS,
    steps.counts_beside_controls: steps_sql.COUNTS_BESIDE_CONTROLS,
    steps.stock_beside_county_stock: steps_sql.STOCK_BESIDE_COUNTY_STOCK,
    steps.survey_beside_census: steps_sql.SURVEY_BESIDE_CENSUS,
    steps.counts_beside_county_sum: steps_sql.COUNTS_BESIDE_COUNTY_SUM,
    steps.stock_beside_past_counts: steps_sql.STOCK_BESIDE_PAST_COUNTS,
    steps.strict_county_counts: steps_sql.STRICT_COUNTY_COUNTS,
    steps.known_county_counts: steps_sql.KNOWN_COUNTY_COUNTS,
    steps.ordered_populations: steps_sql.PUBLISHED_POPULATIONS,
    steps.delivered_values: steps_sql.DELIVERED_VALUES,
    steps.enclosing_areas: steps_sql.ENCLOSING_AREAS,
    steps.padded_request_codes: steps_sql.PADDED_REQUEST_CODES,
    steps.requested_counties: steps_sql.REQUESTED_COUNTIES,
    steps.group_quarters_share: steps_sql.GROUP_QUARTERS_SHARE,
    steps.anchored_backcast: steps_sql.ANCHORED_BACKCAST,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_its_statement(spark, sample_dir, damaged_dir, odd_dir, query):
    def compare(data_dir):
        assert_same_rows(query(spark, data_dir), run_sql(data_dir, STATEMENTS[query]))

    folders = (sample_dir, damaged_dir, odd_dir)
    run_concurrently(spark, *(partial(compare, folder) for folder in folders))
