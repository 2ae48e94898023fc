"""Backcast tests using a small hand-computed county and one variant of it per edge case."""

from collections import defaultdict
from math import exp, log

import pytest

from shorecount.operators.population import audits, backcast, census, projection
from shorecount.queries.population import population_backcast
from tests.builders import VINTAGE_VARIABLES, YEARS, make_census_rows, make_survey_rows
from tests.support import assert_same_rows, table, write_tables

BUILT = {
    "A": [10] * 8,
    "B": [30, 10, 0, 20, 0, 20, 0, 40],
    "C": [0, 0, 0, 0, 50, 10, 20, 20],
}
MARGINS = {"A": 5, "B": 10, "C": 12}
COUNTS = {"A": (80, 160, 0), "B": (120, 400, 40), "C": (100, 250, 0)}
HOMES = [50, 90, 105, 120, 176, 210, 230, 300]
PEOPLE = [220, 320, 360, 390, 486, 612, 725, 810]

HOUSING = {
    "A": [12.5, 30, 45, 48, 55, 63, 70, 80],
    "B": [37.5, 60, 60, 72, 66, 84, 80, 120],
    "C": [0, 0, 0, 0, 55, 63, 80, 100],
}
POPULATION = {
    "A": [40, 80, 120, 120, 120, 144, 175, 160],
    "B": [180, 240, 240, 270, 216, 288, 300, 400],
    "C": [0, 0, 0, 0, 150, 180, 250, 250],
}
POPULATION_MOE = {
    "A": [36.6667, 64, 83.0769, 86.6667, 96.5563, 118.4516, 142.2897, 160],
    "B": [146.6667, 192, 193.8462, 216.6667, 212.4238, 276.3871, 304.9065, 400],
    "C": [36.6667, 64, 83.0769, 86.6667, 177.0199, 217.1613, 277.8037, 250],
}

# Overrides to the worked example, keyed by five-letter county code.
COUNTY_CASES = {
    "whole": {},
    "scale": {"built": {unit: [3 * n for n in homes] for unit, homes in BUILT.items()}},
    "exact": {"margins": dict.fromkeys(BUILT, 0)},
    "nomoe": {"margins": MARGINS | {"B": None}},
    "nullv": {"built": BUILT | {"A": [10, 10, None, *[10] * 5]}},
    "short": {"built": BUILT | {"A": [10, 10]}},
    "young": {"built": {unit: [0, *homes[1:]] for unit, homes in BUILT.items()}},
    "zeroh": {"homes": [0, *HOMES[1:]]},
    "nullp": {"people": [None, *PEOPLE[1:]]},
    "zerob": {"homes": [*HOMES[:-1], 0]},
    "nohis": {"homes": None},
    "dorms": {"counts": COUNTS | {"C": (0, 250, 250)}},
    "tents": {"counts": COUNTS | {"C": (0, 250, 0)}},
    "uncnt": {"counts": COUNTS | {"C": ()}},
    "extra": {"counts": COUNTS | {"D": (10, 30, 0)}},
    "empty": {"counts": dict.fromkeys(COUNTS, (10, 0, 0))},
}


def make_county_tables(
    fips, built=BUILT, margins=MARGINS, counts=COUNTS, homes=HOMES, people=PEOPLE
):
    return {
        "survey": [
            row
            for u in built
            for row in make_survey_rows(fips + u, built[u], margins[u])
        ],
        "census_long": [
            row for u in counts for row in make_census_rows(fips + u, *counts[u])
        ],
        "county_history": [(fips, *homes, *people)] if homes else [],
    }


@pytest.fixture(scope="module")
def estimates(spark):
    counties = [
        make_county_tables(fips, **overrides)
        for fips, overrides in COUNTY_CASES.items()
    ]
    survey, census_long, history = (
        table(spark, name, [row for tables in counties for row in tables[name]])
        for name in ("survey", "census_long", "county_history")
    )
    block_groups = backcast.build_block_groups(
        survey.union(survey), census_long, margins=True
    )
    return backcast.backcast(
        block_groups, census.county_totals(history), backcast.POINT_AND_UPPER
    )


@pytest.fixture(scope="module")
def series(estimates):
    """Collect the values from 1940 to 2010, indexed as ``series[measure, county][unit]``."""
    measures = ("housing", "population", "population_moe")
    result = defaultdict(lambda: defaultdict(list))
    for row in backcast.unpivot_years(estimates, *measures).orderBy("year").collect():
        for measure in measures:
            result[measure, row.fips][row.geoid[-1]].append(row[measure])
    return result


def approx_by_unit(expected):
    return {unit: pytest.approx(values, abs=1e-4) for unit, values in expected.items()}


def expected_with_null_years(first_year, last_year):
    return approx_by_unit(
        {
            unit: [
                None if first_year <= year <= last_year else n
                for year, n in zip(YEARS, values)
            ]
            for unit, values in POPULATION.items()
        }
    )


def test_worked_example(series):
    assert series["housing", "whole"] == approx_by_unit(HOUSING)
    assert series["population", "whole"] == approx_by_unit(POPULATION)
    assert series["population_moe", "whole"] == approx_by_unit(POPULATION_MOE)


def test_estimates_are_invariant_to_county_survey_scale(series):
    assert series["housing", "scale"] == approx_by_unit(HOUSING)
    assert series["population", "scale"] == approx_by_unit(POPULATION)


def test_margins_affect_only_moe_variant(series):
    assert series["population_moe", "exact"] == approx_by_unit(POPULATION)
    assert series["population", "nomoe"] == approx_by_unit(POPULATION)
    assert series["population_moe", "nomoe"] == expected_with_null_years(1940, 2000)


@pytest.mark.parametrize(
    ("fips", "first", "last"),
    [
        ("nullv", 1960, 2000),
        ("short", 1960, 2000),
        ("zeroh", 1940, 1940),
        ("nullp", 1940, 1940),
        ("zerob", 1940, 2000),
        ("nohis", 1940, 2000),
    ],
)
def test_missing_input_propagates_nulls_to_whole_county(series, fips, first, last):
    assert series["population", fips] == expected_with_null_years(first, last)


def test_year_without_surviving_housing_stock_is_null(series):
    first_two = {
        unit: values[:2] for unit, values in series["population", "young"].items()
    }
    assert first_two == approx_by_unit(
        {"A": [None, 128], "B": [None, 192], "C": [None, 0]}
    )


@pytest.mark.parametrize(
    ("fips", "counted"), [("dorms", 250), ("tents", 250), ("uncnt", None)]
)
def test_redistributes_share_of_unit_without_household_size(series, fips, counted):
    units = series["population", fips]
    assert units["C"] == [None] * 7 + [counted]
    assert [units["A"][4], units["B"][4]] == pytest.approx(
        [173.5714, 312.4286], abs=1e-4
    )


def test_unsurveyed_unit_has_only_census_count(series):
    assert series["population", "extra"] == approx_by_unit(
        POPULATION | {"D": [None] * 7 + [30]}
    )


def test_reports_reason_for_every_gap(estimates):
    reasons = {
        "missing_vintage": ["nullv", "short"],
        "no_stock": ["young"],
        "zero_control": ["zeroh", "nullp", "zerob"],
        "no_controls": ["nohis"],
        "no_household_size": ["dorms", "tents", "uncnt"],
        "not_counted": ["uncnt"],
        "not_surveyed": ["extra"],
        "zero_seed_sum": ["empty"],
    }
    expected = [
        (fips, reason) for reason, counties in reasons.items() for fips in counties
    ]
    assert_same_rows(
        audits.gap_reasons(estimates).select("fips", "reason").distinct(), expected
    )


@pytest.mark.parametrize(
    ("name", "row"),
    [
        ("survey", ("wholeA", VINTAGE_VARIABLES[0], 11, 5)),
        ("census_long", ("wholeA", None, "P0010001", 1)),
    ],
)
def test_backcast_raises_on_conflicting_rows(spark, tmp_path, name, row):
    tables = make_county_tables("whole")
    tables[name].append(row)
    with pytest.raises(
        Exception, match="conflicting values for one variable of geoid wholeA"
    ):
        population_backcast(spark, write_tables(tmp_path, **tables)).collect()


def test_growth_is_linear_and_decline_exponential(spark):
    units = {"up": (100, 150), "down": (80, 40), "new": (None, 40), "gone": (9, None)}
    history = table(
        spark,
        "geoid string, fips string, population_2000 double, population_2010 double",
        [(unit, "c", *populations) for unit, populations in units.items()],
    )
    controls = table(
        spark, "future_controls", [("c", 2030, 600), ("c", 2010, 1), ("x", 2030, 1)]
    )
    trends = {"up": 250, "down": 40 * exp(2 * log(0.5)), "new": 40, "gone": None}
    expected = [
        (unit, "c", 2030, trend, trend and 2 * trend) for unit, trend in trends.items()
    ]
    assert_same_rows(
        projection.project(history, controls, years=[2000, 2010]), expected
    )
