"""Tests that iterative proportional fitting does not depend on how counties are partitioned."""

import numpy as np
import pytest

from shorecount.operators.population.backcast import build_block_groups
from shorecount.operators.population.fitting import fit_vintages
from tests.builders import YEARS, make_census_rows, make_survey_rows
from tests.support import assert_same_rows, table

EXCLUDED_UNITS = {
    "01001gap": ([1] * 7 + [None], 5),
    "01001negative": ([-1] + [2] * 7, 5),
    "01001unbuilt": ([0] * 8, 5),
    "01001vacant": ([1] * 8, 0),
    "01001uncounted": ([1] * 8, None),
}


def make_block_groups(spark, units):
    survey_rows = [
        row
        for geoid, (vintage_counts, _) in units.items()
        for row in make_survey_rows(geoid, vintage_counts)
    ]
    census_rows = [
        row
        for geoid, (_, homes) in units.items()
        for row in make_census_rows(geoid, homes)
    ]
    return build_block_groups(
        table(spark, "survey", survey_rows), table(spark, "census_long", census_rows)
    )


def reference_fit(matrix, row_targets, sweeps):
    column_targets = matrix.sum(axis=0) / matrix.sum() * row_targets.sum()
    for _ in range(sweeps):
        matrix = matrix * [
            target / total if total else 0
            for target, total in zip(column_targets, matrix.sum(axis=0))
        ]
        matrix = np.array(
            [row * target / row.sum() for row, target in zip(matrix, row_targets)]
        )
    return matrix


@pytest.mark.parametrize("units_per_task", [1000, 10])
def test_fit_matches_reference_implementation(spark, units_per_task):
    rng = np.random.default_rng(2)
    units, expected = dict(EXCLUDED_UNITS), []
    for fips, size in {"01001": 40, "01002": 25, "01003": 6, "01004": 1}.items():
        vintage_counts = (
            rng.integers(0, 90, (size, 8)) * (rng.random((size, 8)) < 0.5) * 1.0
        )
        vintage_counts[:, 0] += 1
        vintage_counts[:, 3] = 0
        census_counts = rng.integers(1, 900, size) * 1.0
        for i, fitted in enumerate(
            reference_fit(vintage_counts, census_counts, sweeps=4)
        ):
            geoid = f"{fips}{i}"
            units[geoid] = (vintage_counts[i], census_counts[i])
            expected += [
                (geoid, fips, f"a{year - 1}", homes)
                for year, homes in zip(YEARS, fitted)
            ]
    assert_same_rows(
        fit_vintages(make_block_groups(spark, units), 4, units_per_task), expected
    )


def test_fit_is_empty_when_all_units_are_excluded(spark):
    assert_same_rows(fit_vintages(make_block_groups(spark, EXCLUDED_UNITS)), [])
