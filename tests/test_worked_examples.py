"""Tests for queries against hand-computed results for one small county.

Block group A has a quarter of the housing stock and B three quarters, at the same household size.
The county grows by 40 people a decade, from 40 in 1940, so A has 10, 20, ... 70 and B has
30, 60, ... 210. The 2010 census counts of 80 and 240 continue both linear trends. C has census
data but no survey data.
"""

import math

import pytest

from shorecount.queries import audits, flooding, population
from tests.builders import YEARS, make_census_rows, make_survey_rows
from tests.support import assert_same_rows, timestamp_at, write_tables

A = "010010001001"
B = "010010002001"
C = "020010001001"


@pytest.fixture(scope="module")
def county(tmp_path_factory):
    totals = [
        (A, "B25034_001", 8, 0),
        (A, "B25034_002", 0, 0),
        (B, "B25034_001", 32, 40),
    ]
    # A quarter of A's area floods at 1 ft and half at 3 ft; a sixth of B's floods at 3 ft.
    areas = [(A, 25), (A, 25), (A, 50), (B, 10), (B, 50), (None, 0)]
    min_flood_levels = {0: 1, 1: 3, 3: 3}
    flood_rows = [
        (cell_id, level)
        for cell_id, min_level in min_flood_levels.items()
        for level in range(min_level, 6)
    ]
    return write_tables(
        tmp_path_factory.mktemp("county"),
        county_list=[(1, "AA,01,001,One,H1"), (2, "AA,01,009,Nine,H1")],
        survey=make_survey_rows(A, [1] * 8) * 2
        + make_survey_rows(B, [3] * 8)
        + totals
        + [(B, "x", 1, 1)],
        census_long=make_census_rows(A, 40, 80, 0)
        + make_census_rows(B, 120, 240, 0)
        + make_census_rows(C, 1, 5),
        county_history=[("01001", *[20] * 8, *range(40, 281, 40), 400)],
        future_controls=[
            ("01001", year, 4 * (year - 1900)) for year in range(2020, 2101, 10)
        ],
        observed_counts=[(A, 1970, 4, 50), (B, 1970, 30, 80), (A, 1980, 0, 0)],
        later_counts=[(A, 2020, 100), (B, 2020, 400), (A, 2030, None)],
        cells=[(n, geoid, n, 0, area, 1, 1) for n, (geoid, area) in enumerate(areas)],
        flooded=[
            (*row, timestamp_at(0)) for row in [*flood_rows, (0, 1), (5, 1), (99, 1)]
        ],
        tides=[("01001", 1)],
    )


# Query -> (filter condition, expected rows).
EXPECTED = {
    population.housing_factors: (
        "true",
        [("01001", year, 4 * n, 20, 5 / n) for n, year in enumerate(YEARS, 1)],
    ),
    population.rake_to_control: (
        "true",
        [(A, "01001", 8, 0.5, 4), (B, "01001", 32, 0.5, 16)],
    ),
    population.population_growth: (
        "year = 1960",
        [
            (A, "01001", 1960, 30, 10, 50, 0.25),
            (B, "01001", 1960, 90, 30, 50, 0.75),
            (C, "02001", 1960, None, None, None, None),
        ],
    ),
    population.population_rollup: (
        "year = 1950 AND area_code NOT LIKE '020%' OR year = 2010 AND area_code = 'all'",
        [
            ("tract", A[:11], 1950, 1, 0, 20),
            ("tract", B[:11], 1950, 1, 0, 60),
            ("county", "01001", 1950, 2, 0, 80),
            ("state", "01", 1950, 2, 0, 80),
            ("state", "02", 1950, 1, 1, None),
            ("nation", "all", 1950, 3, 1, 80),
            ("nation", "all", 2010, 3, 0, 325),
        ],
    ),
    audits.control_total_audit: (
        "year >= 2000",
        [
            ("01001", 2000, 280, 280, 0, "balanced"),
            ("01001", 2010, 320, 400, -80, "off"),
            ("02001", 2000, None, None, None, "no_control"),
            ("02001", 2010, 5, None, None, "no_control"),
        ],
    ),
    audits.holdout_errors: (
        "true",
        [
            ("01001", 1970, 2, 15, math.sqrt(850), 35, 35),
            ("01001", 1980, 1, 50, 50, None, None),
        ],
    ),
    audits.housing_holdout_errors: (
        "year = 1970",
        [("01001", 1970, 2, -7, math.sqrt(113), 37.5, 37.5)],
    ),
    audits.projection_holdout: ("true", [("01001", 2, 40, math.sqrt(2000), 25, 25)]),
    audits.projection_errors: (
        "true",
        [("01001", 2020, 2, -10, math.sqrt(1000), 15, 15)],
    ),
    audits.backcast_error_autocorrelation: (
        "true",
        [("01", 1970, 2, 1, -1), ("all", 1970, 2, 1, -1)],
    ),
    audits.input_coverage_audit: (
        "true",
        [
            ("01001", True, True, True, 2, 0, 0, 2, 0),
            ("01009", True, False, False, 0, 0, 0, 0, 0),
            ("02001", False, False, False, 0, 1, 0, 0, 0),
        ],
    ),
    audits.survey_quality_audit: ("true", [("01001", 2, 8, 1, 1, 0, 1)]),
    audits.flood_layer_audit: (
        "level_ft <= 3",
        [(1, 4, 3, 1, 1, 0), (2, 1, 1, 0, 0, 2), (3, 3, 3, 0, 0, 0)],
    ),
    flooding.exposure_onset: (
        "true",
        [(A, "01001", 2010, 2058, 2100), (B, "01001", 2082, 2100, None)],
    ),
    # Both block groups have 40 people exposed, so geoid breaks the tie.
    flooding.exposure_hotspots: (
        "true",
        [("01", 1, A, 0.5, 40), ("01", 2, B, 1 / 6, 40)],
    ),
    flooding.exposure_historical: (
        "year IN (1940, 2010)",
        [("01001", 1940, 40, 10, 10, 40), ("01001", 2010, 320, 80, 80, 320)],
    ),
    flooding.exposure_projected: (
        "year != 2082",
        [
            ("01001", 2010, 0, 320, 0, 20, 80),
            ("01001", 2058, 1, 632, 39.5, 39.5, 158),
            ("01001", 2100, 3, 800, 200, 200, 800),
        ],
    ),
    flooding.exposure_undercount_rollup: (
        "year = 2082",
        [
            (*area, 2082, 2, 2, 20, 80, 320, 15 / 16)
            for area in [("county", "01001"), ("state", "01"), ("nation", "all")]
        ],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, county, query):
    condition, expected = EXPECTED[query]
    assert_same_rows(query(spark, county).filter(condition), expected)
