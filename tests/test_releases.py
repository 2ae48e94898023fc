"""Tests for backcasts with custom geographies, vintages and years, using synthetic responses."""

import pytest

from shorecount import cli
from shorecount.errors import IncompleteFetchError, SetupError
from shorecount.operators.population import backcast, census
from shorecount.plans.population import read_stored_totals
from shorecount.plans.release import release_backcast
from shorecount.releases import Release
from shorecount.sources import responses
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import get_published_folder, read_published
from tests.builders import make_response
from tests.support import assert_same_rows, table, write_tables

GEOGRAPHY_COLUMNS = ["state", "county", "tract"]
OPTIONS = (
    "--geography tract --vintages OLD=1900,WAR=1990,NEW=2004,NEXT=2030 "
    "--census-years 1995 2005 2015 --census-variables H P G"
).split()


@pytest.fixture
def data(tmp_path):
    census_body = [
        ["H", "P", "G", *GEOGRAPHY_COLUMNS],
        ["10", "25", "5", "1", "1", "1"],
        ["10", "40", "0", *"112"],
    ]
    survey_body = [
        ["NEWE", "WARE", "OLDE", *GEOGRAPHY_COLUMNS],
        [*"251", *"111"],
        [*"602", *"112"],
    ]
    block_group_body = [
        ["H", "P", "G", *GEOGRAPHY_COLUMNS, "block group"],
        [*"999", *"1111"],
    ]
    return write_tables(
        tmp_path,
        responses=[
            make_response(1, census_body),
            make_response(2, survey_body, "survey"),
            make_response(3, block_group_body, minute=9),
            make_response(4, [row[1:] for row in survey_body], "survey", fips="01002"),
        ],
        county_totals=[
            ("01001", 1995, 16, 50),
            ("01001", 2005, 20, 90),
            ("01001", 2015, 30, 120),
        ],
    )


def run_cli(spark, data_dir, *options):
    argv = [
        "release-backcast",
        "--data",
        data_dir,
        "--output",
        f"{data_dir}/output",
        *OPTIONS,
        *options,
    ]
    totals = f"county_totals={data_dir}/county_totals.parquet"
    return cli.run(spark, cli.parse_args([*argv, "--input", totals]))


def test_tract_backcast_supports_latest_and_earlier_base_years(spark, data):
    # The tracts have 6 and 2 housing units in 1995, then 8 each, and household sizes of 2 and 4.
    housing = {1995: (12, 4), 2005: (10, 10), 2015: (15, 15)}
    population = {1995: (30, 20), 2005: (30, 60), 2015: (40, 80)}
    for base_year in (2015, 2005):
        run_cli(spark, data, "--base-year", str(base_year))
        expected = [
            (f"0100100000{n + 1}", "01001", year, housing[year][n], counts[n])
            for year, counts in (population | {base_year: (25, 40)}).items()
            for n in (0, 1)
        ]
        assert_same_rows(
            read_published(spark, f"{data}/output/release_backcast"), expected
        )
    quarantined = read_published(spark, f"{data}/output/reports/quarantine")
    assert_same_rows(
        quarantined.select("response_id", "verdict"),
        [(3, "mismatched"), (4, "incomplete")],
    )


def test_strict_mode_raises_when_county_has_no_usable_response(spark, data):
    with pytest.raises(IncompleteFetchError, match="01002"):
        run_cli(spark, data, "--base-year", "2015", "--strict")
    assert get_published_folder(spark, f"{data}/output/release_backcast") is None


def test_default_release_matches_block_group_backcast(spark, tiny_dir, tmp_path):
    inputs = Inputs(spark, tiny_dir)
    records = responses.get_latest_records(
        responses.classify_responses(inputs.read("responses"))
    )
    estimates = backcast.backcast(
        responses.to_block_groups(records), read_stored_totals(inputs)
    )
    expected = backcast.unpivot_years(estimates, "housing", "population")
    assert_same_rows(release_backcast(inputs, str(tmp_path)), expected)


def test_relative_household_size_uses_given_base_year(spark):
    units = table(
        spark,
        "geoid string, fips string, housing double, population double, group_quarters double",
        [("a", "01001", 10, 30, 0)],
    )
    rows = table(spark, "county_totals", [("01001", 2020, 5, 10)])
    sizes = census.relative_household_size(
        units, census.totals_from_rows(rows, [2020]), 2020
    )
    assert_same_rows(sizes, [("a", "01001", 3, 2, 1.5)])


def test_conflicting_county_totals_raise_error(spark):
    rows = table(
        spark, "county_totals", [("01001", 2020, 5, 10), ("01001", 2020, 5, None)]
    )
    with pytest.raises(Exception, match="conflicting totals for county 01001"):
        census.totals_from_rows(rows, [2020]).collect()


@pytest.mark.parametrize(
    "settings",
    [
        {"geography": "county"},
        {"census_years": [2010, 2000]},
        {"base_year": 2020},
        {"vintages": {"NEW": 1950}},
        {"census_variables": ["H", "P", "P"]},
    ],
    ids=str,
)
def test_invalid_release_settings_are_rejected(settings):
    pytest.raises(SetupError, Release, **settings)
