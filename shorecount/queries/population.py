"""Housing and population queries by block group, from 1940 to 2100."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shorecount.domain import PAST_YEARS
from shorecount.operators.population import (
    backcast,
    census,
    fitting,
    intervals,
    projection,
    raking,
    trends,
    vintages,
)
from shorecount.plans import national, population, revision, updates
from shorecount.plans.population import (
    backcast_from_stored,
    read_stored_census,
    read_stored_totals,
    read_stored_units,
)
from shorecount.session import new_temp_path
from shorecount.sources.inputs import Inputs


def national_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the block group population CSV from the raw inputs."""
    output_path = new_temp_path(spark, "national_backcast")
    return national.national_backcast(Inputs(spark, data_dir), output_path)


def national_backcast_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the population CSV from survey estimates plus their margins of error."""
    output_path = new_temp_path(spark, "national_backcast_upper")
    return national.national_backcast_upper(Inputs(spark, data_dir), output_path)


def population_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time series of backcast, census and projected housing and population."""
    output_path = new_temp_path(spark, "population_series")
    return population.population_series(Inputs(spark, data_dir), output_path)


def backcast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored backcast after recomputing the counties with corrected totals."""
    output_path = new_temp_path(spark, "backcast_refresh")
    return updates.refresh_backcast(Inputs(spark, data_dir), output_path)


def backcast_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published backcast before and after merging each delivery type."""
    output_path = new_temp_path(spark, "backcast_revision")
    return revision.revise_backcast(Inputs(spark, data_dir), output_path)


def reconcile_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile housing units by vintage to county totals, minimizing deviation from the survey."""
    return population.reconciled_homes(Inputs(spark, data_dir))


def population_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's population for every census year from 1940 to 2010."""
    return backcast.unpivot_years(
        backcast_from_stored(Inputs(spark, data_dir)), "population"
    )


def population_backcast_moe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backcast with and without the margin of error added to each survey estimate."""
    inputs = Inputs(spark, data_dir)
    units_df = read_stored_units(inputs, margins=True)
    backcast_df = backcast.backcast(
        units_df, read_stored_totals(inputs), backcast.POINT_AND_UPPER
    )
    return backcast.unpivot_years(backcast_df, "population", "population_moe")


def seed_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed population derived from backcast housing, before scaling to county totals."""
    return backcast.unpivot_years(
        backcast_from_stored(Inputs(spark, data_dir)), "seed", years=PAST_YEARS
    )


def housing_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return housing units per block group and census year, scaled to county control totals."""
    inputs = Inputs(spark, data_dir)
    housing_df = vintages.survey_units(inputs.read("survey"))
    return backcast.housing_backcast(housing_df, read_stored_totals(inputs))


def housing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor that scales survey housing stock to the census count, per county and year."""
    inputs = Inputs(spark, data_dir)
    housing_df = vintages.survey_units(inputs.read("survey"))
    return backcast.housing_factors(housing_df, read_stored_totals(inputs))


def household_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's census counts and persons per housing unit in the base year."""
    return census.household_size(read_stored_census(Inputs(spark, data_dir)))


def parent_household_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's totals and persons per housing unit for every census year."""
    return census.county_household_size(read_stored_totals(Inputs(spark, data_dir)))


def relative_household_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's persons per housing unit relative to its county's."""
    inputs = Inputs(spark, data_dir)
    return census.relative_household_size(
        read_stored_census(inputs), read_stored_totals(inputs)
    )


def implied_household_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backcast's implied persons per housing unit, by block group and census year."""
    return backcast.implied_household_size(
        backcast_from_stored(Inputs(spark, data_dir))
    )


def pivot_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot survey housing units to one row per block group and one column per decade built."""
    survey_df = Inputs(spark, data_dir).read("survey")
    return population.build_vintage_table(
        survey_df, col("estimate"), new_temp_path(spark, "vintages")
    )


def moe_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV of housing units by decade built, as estimate plus margin of error."""
    output_path = new_temp_path(spark, "moe_upper")
    return population.upper_homes(Inputs(spark, data_dir), output_path)


def county_vintage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum survey housing units by county and decade built, both propagating and ignoring nulls."""
    housing_df = vintages.survey_units(
        Inputs(spark, data_dir).read("survey"), margins=True
    )
    return vintages.county_vintage_totals(housing_df)


def cumulative_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's cumulative survey housing stock as of each census year."""
    return vintages.cumulative_stock(
        vintages.survey_units(Inputs(spark, data_dir).read("survey"))
    )


def rake_to_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake each block group's survey housing units to the county's base-year control total."""
    inputs = Inputs(spark, data_dir)
    return raking.rake_surveyed_homes(inputs.read("survey"), read_stored_totals(inputs))


def rake_cells_to_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the population grid, with cells raked to each block group's census count."""
    output_path = new_temp_path(spark, "population_grid")
    return population.population_grid(Inputs(spark, data_dir), output_path)


def fit_vintages_to_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit housing units by vintage to both the census counts and the county's vintage distribution."""
    return fitting.fit_vintages(read_stored_units(Inputs(spark, data_dir)))


def backcast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backcast with 90% intervals derived from the survey's margins of error."""
    return intervals.backcast_intervals(
        backcast_from_stored(Inputs(spark, data_dir), margins=True)
    )


def project_controlled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each block group's population to 2100 and scale it to the county projections."""
    inputs = Inputs(spark, data_dir)
    return projection.project(
        backcast_from_stored(inputs), inputs.read("future_controls")
    )


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the backcast to tract, county, state and national levels."""
    return trends.population_rollup(backcast_from_stored(Inputs(spark, data_dir)))


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's growth per decade and its share of the county population."""
    return trends.population_growth(backcast_from_stored(Inputs(spark, data_dir)))
