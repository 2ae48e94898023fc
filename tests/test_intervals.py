"""Tests for Monte Carlo intervals against a reference simulation with many more draws."""

import numpy as np
import pytest

from shorecount.functions.draws import keyed_normals
from shorecount.operators.population import backcast, census
from shorecount.operators.population.intervals import backcast_intervals
from shorecount.queries import population
from tests.builders import YEARS, make_census_rows, make_survey_rows
from tests.support import assert_same_rows, table


def make_estimates(spark, units):
    """Backcast ``{geoid: (vintage_counts, moe, pphu)}`` with county populations fixed at 1,000."""
    survey_rows = [
        row
        for geoid, (vintage_counts, moe, _) in units.items()
        for row in make_survey_rows(geoid, vintage_counts, moe)
    ]
    census_rows = [
        row
        for geoid, (_, _, pphu) in units.items()
        for row in make_census_rows(geoid, 1, pphu, 0)
    ]
    history_rows = [
        (fips, *[400] * 8, *[1000] * 8) for fips in {geoid[:5] for geoid in units}
    ]
    tables = table(spark, "survey", survey_rows), table(
        spark, "census_long", census_rows
    )
    totals_df = census.county_totals(table(spark, "county_history", history_rows))
    return backcast.backcast(
        backcast.build_block_groups(*tables, margins=True), totals_df
    )


def simulate(units, rng):
    """Simulate populations by draw, block group and year; NaN where county weights sum to zero."""
    vintage_counts, moe, pphu = (
        np.array(values, float) for values in zip(*units.values())
    )
    noise = (
        rng.normal(size=(20_000, *vintage_counts.shape)) * np.abs(moe)[:, None] / 1.645
    )
    weights = np.maximum(vintage_counts + noise, 0).cumsum(axis=2) * pphu[:, None]
    with np.errstate(invalid="ignore"):
        return 1000 * weights / weights.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("units_per_batch", [1000, 8])
def test_interval_bounds_approximate_reference_percentiles(spark, units_per_batch):
    rng = np.random.default_rng(3)

    def make_random_unit():
        vintage_counts = rng.integers(0, 60, 8) * (rng.random(8) < 0.6) + np.eye(8)[0]
        return vintage_counts, rng.choice([-20.0, 11.0, 40.0]), rng.uniform(1, 4)

    counties = [
        {f"{fips}{i:02d}": make_random_unit() for i in range(size)}
        for fips, size in {"01001": 40, "01002": 2, "01003": 1}.items()
    ]
    estimates_df = make_estimates(spark, counties[0] | counties[1] | counties[2])
    rows = backcast_intervals(estimates_df, units_per_batch=units_per_batch).collect()
    rows_by_key = {(row.geoid, row.year): row for row in rows}
    within_tolerance = []
    for units in counties:
        percentiles = np.nanpercentile(simulate(units, rng), [1, 12, 88, 99], axis=0)
        for unit_idx, geoid in enumerate(units):
            for year_idx, year in enumerate(YEARS[:-1]):
                row = rows_by_key[geoid, year]
                p1, p12, p88, p99 = percentiles[:, unit_idx, year_idx] + [
                    -1e-9,
                    1e-9,
                    -1e-9,
                    1e-9,
                ]
                within_tolerance.append(p1 <= row.low <= p12 and p88 <= row.high <= p99)
    assert np.mean(within_tolerance) >= 0.99


def test_bounds_equal_estimate_for_exact_and_null_values(spark):
    units = {
        "01001a": ([5] * 8, None, 2),
        "01001b": ([0, 9] * 4, 0, 3),
        "01001c": ([5] * 8, 30, None),
        "01002a": ([5, None] * 4, 30, 2),
    }
    intervals_df = backcast_intervals(make_estimates(spark, units))
    expected_df = intervals_df.selectExpr(
        "* EXCEPT (low, high)", "population AS low", "population AS high"
    )
    assert_same_rows(intervals_df, expected_df)


def test_intervals_match_backcast_rows_and_are_partition_independent(
    spark, settings, damaged_dir
):
    intervals_df = population.backcast_intervals(spark, damaged_dir)
    assert_same_rows(
        intervals_df.drop("low", "high"),
        population.population_backcast(spark, damaged_dir),
    )
    invalid_condition = """
        low > high OR isnull(low) != isnull(population) OR isnull(high) != isnull(population)
        OR year = 2010 AND (low != population OR high != population)
    """
    assert intervals_df.filter(invalid_condition).isEmpty()
    first_run = intervals_df.toArrow()
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(population.backcast_intervals(spark, damaged_dir), first_run)


def test_keyed_normals_are_distinct_and_uncorrelated_across_keys():
    normals = keyed_normals(np.arange(100_000), 21)
    assert len(np.unique(normals[:, :2], axis=0)) == 100_000
    assert np.percentile(normals, [5, 50, 95]) == pytest.approx(
        [-1.645, 0, 1.645], abs=0.01
    )
    adjacent_draws = np.hstack([normals[:-1], normals[1:]])
    assert np.corrcoef(adjacent_draws.T) == pytest.approx(np.eye(42), abs=0.02)


def test_identical_block_groups_get_distinct_draws(spark):
    units = {f"01001{i:04d}": ([500] * 8, 50, 2) for i in range(1500)}
    intervals_df = backcast_intervals(make_estimates(spark, units)).filter(
        "year = 1940"
    )
    assert intervals_df.select("low", "high").distinct().count() == 1500
