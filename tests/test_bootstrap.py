"""Tests for holdout error confidence intervals, using a classical bootstrap and simulated coverage."""

import numpy as np
import pytest

from shorecount.functions.draws import keyed_poissons
from shorecount.operators.population.bootstrap import BootstrapConfig, error_intervals
from shorecount.queries import audits, audits_sql
from tests.support import assert_same_rows, run_sql, table

PAIRS_SCHEMA = "geoid string, year int, estimated double, observed double"


def make_clustered_pairs(rng, state, year, num_tracts):
    """Generate three block groups per tract, with errors of mean 5 highly correlated by tract."""
    errors = 5 + rng.normal(0, 20, (num_tracts, 1)) + rng.normal(0, 4, (num_tracts, 3))
    return [
        (f"{state}{year:03d}{tract:06d}{group}", year, 100 + error, 100.0)
        for (tract, group), error in np.ndenumerate(errors)
    ]


def test_keyed_poissons_have_expected_moments_and_are_uncorrelated():
    draws = keyed_poissons(
        np.random.default_rng(1).integers(-(2**62), 2**62, 500), 1000
    )
    assert (draws.mean(), draws.var()) == pytest.approx((1, 1), abs=0.01)
    assert np.abs(np.corrcoef(draws) - np.eye(500)).max() < 0.2


def test_point_estimates_match_reference_sql(spark, damaged_dir, odd_dir):
    for data_dir in (damaged_dir, odd_dir):
        actual = audits.holdout_error_intervals(spark, data_dir).toArrow()
        expected = run_sql(data_dir, audits_sql.STATE_HOLDOUT_ERRORS)
        assert_same_rows(actual.drop_columns(["low", "high"]), expected)
        for row in actual.to_pylist():
            if row["value"] is None or row["tracts"] < 20:
                assert row["low"] is row["high"] is None
            else:
                assert row["low"] <= row["high"]


def test_intervals_have_90_percent_coverage_of_true_bias(spark):
    rng = np.random.default_rng(2)
    pairs = [
        pair
        for year in range(300)
        for pair in make_clustered_pairs(rng, "01", year, 60)
    ]
    actual = error_intervals(
        table(spark, PAIRS_SCHEMA, pairs), BootstrapConfig(resamples=300)
    ).toPandas()
    bias = actual[(actual.metric == "mean_error") & (actual.state_code == "01")]
    assert 0.85 <= ((bias.low <= 5) & (5 <= bias.high)).mean() <= 0.95


def test_bounds_match_tract_cluster_bootstrap_regardless_of_partitioning(
    spark, settings
):
    rng = np.random.default_rng(3)
    sizes = {"01": 20, "02": 45, "03": 3000}
    pairs = [
        pair
        for state in sizes
        for pair in make_clustered_pairs(rng, state, 1, sizes[state])
    ]
    actual = error_intervals(table(spark, PAIRS_SCHEMA, pairs)).toArrow()
    for row in actual.to_pylist():
        errors = [
            pair[2] - pair[3]
            for pair in pairs
            if row["state_code"] in (pair[0][:2], "all")
        ]
        transform = {"mean_error": np.positive, "rmse": np.square, "mape": np.abs}[
            row["metric"]
        ]
        tract_means = transform(errors).reshape(-1, 3).mean(axis=1)
        replicates = rng.choice(tract_means, (3000, len(tract_means))).mean(axis=1)
        replicates = np.sqrt(replicates) if row["metric"] == "rmse" else replicates
        assert 0.02 < (replicates < row["low"]).mean() < 0.08
        assert 0.02 < (replicates > row["high"]).mean() < 0.08

    settings(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(
        error_intervals(table(spark, PAIRS_SCHEMA, pairs[::-1]).repartition(7)), actual
    )


def test_mape_is_null_for_zero_observed_counts(spark):
    pairs = [(f"01001{tract:06d}1", 1990, 3, 0) for tract in range(20)] + [
        ("02", 1990, None, 1)
    ]
    actual = error_intervals(table(spark, PAIRS_SCHEMA, pairs)).where(
        "state_code != 'all'"
    )
    values = {"mean_error": 3, "rmse": 3, "mape": None}
    assert_same_rows(
        actual, [("01", 1990, name, 20, 20, v, v, v) for name, v in values.items()]
    )
