"""Queries that audit input completeness and estimate accuracy."""

from pyspark.sql import DataFrame, SparkSession

from shorecount.operators.flooding import layers
from shorecount.operators.population import audits, bootstrap, validation
from shorecount.operators.population.backcast import unpivot_years, housing_backcast
from shorecount.operators.population.census import totals_by_year
from shorecount.operators.population.vintages import survey_units
from shorecount.operators.spatial.tiles import find_adjacent_geoids
from shorecount.operators.tables import summary
from shorecount.plans.ingest import listed_counties
from shorecount.plans.population import backcast_from_stored, read_stored_totals
from shorecount.sources.inputs import Inputs


def holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute back-cast errors against past block-group counts, by county and census year."""
    inputs = Inputs(spark, data_dir)
    return validation.holdout_errors(
        backcast_from_stored(inputs), inputs.read("observed_counts")
    )


def holdout_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute back-cast hold-out errors and 90% intervals by census year, per state and overall."""
    inputs = Inputs(spark, data_dir)
    pairs = validation.holdout_pairs(
        backcast_from_stored(inputs), inputs.read("observed_counts")
    )
    return bootstrap.error_intervals(pairs)


def housing_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute housing back-cast errors against past block-group counts, by county and year."""
    inputs = Inputs(spark, data_dir)
    observed = inputs.read("observed_counts")
    return validation.holdout_errors(backcast_from_stored(inputs), observed, "housing")


def projection_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-county errors when projecting the base year from the preceding decades."""
    inputs = Inputs(spark, data_dir)
    return validation.projection_holdout(
        backcast_from_stored(inputs), read_stored_totals(inputs)
    )


def projection_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute projection errors against post-2010 block-group counts, by county and year."""
    inputs = Inputs(spark, data_dir)
    future_tables = map(inputs.read, ("future_controls", "later_counts"))
    return validation.projection_errors(backcast_from_stored(inputs), *future_tables)


def backcast_error_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spatial autocorrelation of housing back-cast errors across adjacent block groups."""
    inputs = Inputs(spark, data_dir)
    housing = housing_backcast(
        survey_units(inputs.read("survey")), read_stored_totals(inputs)
    )
    cells = inputs.read("cells")
    observed = inputs.read("observed_counts")
    grid_geoids = cells.select("geoid").distinct()
    return validation.error_autocorrelation(
        housing, observed, grid_geoids, find_adjacent_geoids(cells)
    )


def control_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that back-cast block-group populations sum to the county total in each census year."""
    inputs = Inputs(spark, data_dir)
    populations = unpivot_years(backcast_from_stored(inputs), "population")
    return audits.control_total_audit(
        populations, totals_by_year(read_stored_totals(inputs))
    )


def backcast_gap_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the input responsible for each null value in the back-cast."""
    return audits.gap_reasons(backcast_from_stored(Inputs(spark, data_dir)))


def input_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs cover each county and how many block groups are unmatched across them."""
    inputs = Inputs(spark, data_dir)
    table_names = ("county_history", "tides", "census_long", "survey", "cells")
    return audits.input_coverage(
        listed_counties(inputs), *map(inputs.read, table_names)
    )


def survey_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, unknown, missing, inconsistent and unreliable survey values per county."""
    return audits.survey_quality(Inputs(spark, data_dir).read("survey"))


def flood_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flood layer's duplicates, unmatched cells and gaps versus the level below."""
    inputs = Inputs(spark, data_dir)
    return layers.audit_layers(inputs.read("cells"), inputs.read("flooded"))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact quartiles of the numeric survey and grid columns."""
    inputs = Inputs(spark, data_dir)
    survey = inputs.read("survey").select("estimate", "moe")
    cells = inputs.read("cells").select("area", "elevation_m", "population")
    return summary.summarise_columns({"survey": survey, "cells": cells})
