"""The reconciled survey, checked by hand and against a dense least-squares solver."""

import numpy as np
import pytest

from shorecount.operators.population.backcast import housing_factors
from shorecount.operators.population.vintages import survey_units
from shorecount.plans import population
from shorecount.queries.population import reconcile_survey
from shorecount.sources.inputs import Inputs
from tests.support import assert_same_rows, read_rows, write_tables

VARIABLES = [f"B25034_{number:03d}" for number in range(1, 11)]


def make_history_row(fips, housing):
    return (fips, *[None] * 7, housing, *[None] * 8)


def solve_dense_reference(estimates, margins, control):
    """Solve one county's full normal equations by an active-set method. Column 0 holds totals."""
    design = np.kron(np.eye(len(estimates)), np.vstack([np.ones(9), np.eye(9)]))
    weights = np.divide(
        1, margins**2, np.zeros(margins.shape), where=margins > 0
    ).ravel()
    normal = design.T * weights @ design
    rhs = design.T * weights @ estimates.ravel()
    constraint = np.tile([0.0] + [1.0] * 8, len(estimates)) * bool(control)
    system = np.block(
        [[normal, constraint[:, None]], [constraint, np.array([not control])]]
    )
    rhs = np.append(rhs, control or 0)
    free = np.ones(len(system), bool)
    while True:
        solution = np.zeros(len(system))
        solution[free] = np.linalg.solve(system[np.ix_(free, free)], rhs[free])
        violations = np.flatnonzero(
            np.where(free, solution, system @ solution - rhs)[:-1] < -1e-11
        )
        if not len(violations):
            return solution[:-1]
        free[violations[0]] ^= True


def test_estimates_with_large_moe_adjust_most_and_stay_non_negative(spark, tmp_path):
    def make_rows(geoid, total=None, first_moe=30):
        values = [(total, 30), (5, 10), (100, first_moe), (100, 10), *[(0, 10)] * 6]
        return [(geoid, variable, *pair) for variable, pair in zip(VARIABLES, values)]

    survey = (
        make_rows("010011") * 2
        + make_rows("010012", first_moe=0)
        + make_rows("010013")[:-1]
    )
    survey += (
        make_rows("010021")
        + make_rows("010031", total=145)
        + [("010011", "stray", 9, 9)]
    )
    controls = [make_history_row("01001", 150), make_history_row("01002", 0)]
    actual = reconcile_survey(
        spark, write_tables(tmp_path, survey=survey, county_history=controls)
    )
    housing = {"010011": [5, 55, 95], "010021": [5, 100, 100], "010031": [2, 73, 97]}
    expected = [
        (geoid, geoid[:5], *row)
        for geoid, adjusted in housing.items()
        for row in zip(VARIABLES[1:], [5, 100, 100] + [0] * 6, adjusted + [0] * 6)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", [1, 1000])
def test_random_counties_match_dense_solution_regardless_of_moe_scale(
    spark, tmp_path, scale
):
    rng = np.random.default_rng(6)
    survey = []
    controls = []
    expected = []
    for county in range(60):
        shape = (rng.integers(1, 5), 10)
        estimates = rng.choice([0, 0, 0, -4, 10, 10, 35, 400], shape).astype(float)
        margins = rng.choice([1, 12, 12, 90, 700], shape).astype(float)
        margins[:, 0] *= rng.random(len(margins)) < 0.8
        control = [None, 1, 60, 900, 20_000][county % 5]
        expected += solve_dense_reference(estimates, margins, control).tolist()
        controls.append(make_history_row(f"{county:05d}", control))
        for unit, row in enumerate(zip(estimates, scale * margins)):
            survey += [
                (f"{county:05d}{unit}", *values) for values in zip(VARIABLES, *row)
            ]
    actual = reconcile_survey(
        spark, write_tables(tmp_path, survey=survey, county_history=controls)
    )
    assert [row.homes for row in sorted(actual.collect())] == pytest.approx(
        expected, abs=1e-3
    )


def test_county_sums_match_control_totals_on_damaged_data(spark, damaged_dir):
    actual = reconcile_survey(spark, damaged_dir).toPandas()
    sums = actual[actual.variable != VARIABLES[1]].groupby("fips").homes.sum()
    controls = {
        row[0]: row[8] for row in read_rows(damaged_dir, "county_history") if row[8]
    }
    controls = {fips: count for fips, count in controls.items() if fips in sums}
    assert actual.homes.min() == 0 and len(controls) > 20
    assert sums[list(controls)].to_dict() == pytest.approx(controls, abs=1e-6)


def test_backcast_of_reconciled_survey_needs_no_base_year_scaling(spark, tmp_path):
    survey = [("010011", variable, 10, 1 + n) for n, variable in enumerate(VARIABLES)]
    survey += [("010021", variable, 10, None) for variable in VARIABLES]
    controls = [make_history_row("01001", 120), make_history_row("01002", 120)]
    data_dir = write_tables(tmp_path, survey=survey, county_history=controls)
    population.reconcile_survey(Inputs(spark, data_dir), data_dir)
    inputs = Inputs(spark, data_dir, {"survey": f"{data_dir}/reconciled_survey"})
    factors = housing_factors(
        survey_units(inputs.read("survey")), population.read_stored_totals(inputs)
    )
    factors = factors.where("year = 2010").select("fips", "factor")
    assert_same_rows(factors, [("01001", 1), ("01002", 1.5)])
