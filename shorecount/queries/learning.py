"""Queries that fit models to the input tables and return them with their predictions."""

from pyspark.sql import DataFrame, SparkSession

from shorecount.models import (
    churn,
    clusters,
    correction,
    flood_curve,
    household_size,
    state_space,
)
from shorecount.operators.population.vintages import survey_units
from shorecount.plans.population import backcast_from_stored, read_stored_units
from shorecount.sources.inputs import Inputs


def backcast_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the backcast using historical block group counts, cross-validated by tract."""
    inputs = Inputs(spark, data_dir)
    observed_df = inputs.read("observed_counts")
    return correction.cross_validate_correction(
        backcast_from_stored(inputs), observed_df
    )


def churn_adjusted_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demolished, rebuilt or misdated housing units and adjust the housing backcast."""
    inputs = Inputs(spark, data_dir)
    return churn.churn_adjusted_backcast(
        backcast_from_stored(inputs), inputs.read("observed_counts")
    )


def household_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict persons per housing unit from housing age, cross-validated by tract."""
    return household_size.predict_household_size(
        read_stored_units(Inputs(spark, data_dir))
    )


def growth_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign block groups to six clusters by housing growth curve, from oldest to newest."""
    return clusters.cluster_growth_curves(
        survey_units(Inputs(spark, data_dir).read("survey"))
    )


def state_space_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts to 2100 with 90% prediction intervals, scaled to the county projections."""
    inputs = Inputs(spark, data_dir)
    controls_df = inputs.read("future_controls")
    return state_space.state_space_projection(backcast_from_stored(inputs), controls_df)


def flood_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve of flood probability by height above water to the flood layers."""
    inputs = Inputs(spark, data_dir)
    return flood_curve.fit_flood_curve(inputs.read("cells"), inputs.read("flooded"))
