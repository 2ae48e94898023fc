"""Tests for the trend model on series simulated from known parameters and a held-out census."""

import numpy as np
import pytest

from shorecount.models import state_space
from shorecount.operators.population.projection import project
from shorecount.plans.population import backcast_from_stored, read_stored_totals
from shorecount.queries import learning, population
from shorecount.session import checkpoint
from shorecount.sources.inputs import Inputs
from tests.builders import YEARS
from tests.support import assert_same_rows, read_rows, table

TRUE_MODEL = state_space.TrendModel(damping=0.8, level=1.0, slope=1.0, noise=1.0)
SCHEMA = "geoid string, fips string, " + ", ".join(
    f"population_{year} double" for year in YEARS
)


@pytest.fixture(scope="module")
def simulated(spark):
    """Return a history DataFrame with missing values and the true populations for 1940-2060."""
    rng = np.random.default_rng(10)
    level = rng.uniform(100, 200, 4000)
    slope = rng.normal(size=4000) / 0.6
    sqrt_populations = []
    for _ in range(13):
        shocks = rng.normal(size=(3, 4000))
        level = level + TRUE_MODEL.damping * slope + shocks[0]
        slope = TRUE_MODEL.damping * slope + shocks[1]
        sqrt_populations.append(level + shocks[2])
    populations = np.square(sqrt_populations).T
    history = np.where(rng.random((4000, 8)) < 0.05, None, populations[:, :8])
    return (
        table(
            spark, SCHEMA, [(f"{n:05d}", "c", *row) for n, row in enumerate(history)]
        ),
        populations,
    )


def test_fit_recovers_true_parameters(simulated):
    model, _ = state_space.fit_trend_model(state_space.to_sqrt_series(simulated[0]))
    assert vars(model) == pytest.approx(vars(TRUE_MODEL), rel=0.1)


@pytest.mark.parametrize("year", [2020, 2060])
def test_prediction_intervals_have_90_percent_coverage(spark, simulated, year):
    history_df, populations = simulated
    truth = populations[:, (year - 1940) // 10]
    controls_df = table(spark, "future_controls", [("c", year, truth.sum())])
    result_pdf = (
        state_space.state_space_projection(history_df, controls_df)
        .orderBy("geoid")
        .toPandas()
    )
    assert np.mean(
        (result_pdf.low <= truth) & (truth <= result_pdf.high)
    ) == pytest.approx(0.9, abs=0.02)
    assert np.std(result_pdf.population - truth) < np.std(populations[:, 7] - truth)


def test_forecast_outperforms_baseline_on_held_out_census(spark, sample_dir):
    # Shift all years forward by a decade so the last census becomes the first forecast year.
    inputs = Inputs(spark, sample_dir)
    estimates_df = backcast_from_stored(inputs)
    shifted_columns = (f"population_{year} AS population_{year + 10}" for year in YEARS)
    history_df = checkpoint(
        estimates_df.selectExpr(
            "geoid", "fips", "double(NULL) population_1940", *shifted_columns
        )
    )
    controls_df = read_stored_totals(inputs).selectExpr(
        "fips", "2020 AS year", "p2010 AS population"
    )
    result_pdf = (
        state_space.state_space_projection(history_df, controls_df)
        .join(
            project(history_df, controls_df).selectExpr("geoid", "population AS plain"),
            "geoid",
        )
        .join(history_df.selectExpr("geoid", "population_2020 AS counted"), "geoid")
        .toPandas()
        .dropna()
    )
    assert np.std(result_pdf.population - result_pdf.counted) < np.std(
        result_pdf.plain - result_pdf.counted
    )
    assert (
        0.88 < result_pdf.counted.between(result_pdf.low, result_pdf.high).mean() < 0.97
    )


def test_projection_handles_short_zero_and_empty_histories(spark):
    rows = [
        ("none", "c", *[None] * 8),
        ("one", "c", *[None] * 7, 100),
        ("zero", "c", *[0] * 8),
    ]
    controls_df = table(spark, "future_controls", [("c", 2020, 50)])
    result_df = state_space.state_space_projection(
        table(spark, SCHEMA, rows), controls_df
    )
    expected = [("none", None), ("one", 50), ("zero", 0)]
    assert_same_rows(result_df.select("geoid", "population"), expected)
    assert_same_rows(
        state_space.state_space_projection(table(spark, SCHEMA, []), controls_df), []
    )


def test_forecasts_cover_all_units_and_match_control_totals(spark, damaged_dir):
    forecast_df = learning.state_space_projection(spark, damaged_dir)
    keys = ["geoid", "fips", "year"]
    baseline_df = population.project_controlled(spark, damaged_dir)
    assert_same_rows(forecast_df.select(keys), baseline_df.select(keys))
    result_pdf = forecast_df.toPandas().dropna()
    assert (
        (0 <= result_pdf.low)
        & result_pdf.population.between(result_pdf.low, result_pdf.high)
    ).all()
    county_totals = result_pdf.groupby(["fips", "year"]).population.sum()
    controls = {row[:2]: row[2] for row in read_rows(damaged_dir, "future_controls")}
    assert list(county_totals) == pytest.approx(
        [controls[key] for key in county_totals.index]
    )
