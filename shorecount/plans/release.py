"""Back-cast pipeline for any release, from raw responses to a published table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shorecount.domain import CENSUS_VARIABLES
from shorecount.operators.population import backcast, census
from shorecount.operators.population.vintages import POINT_ESTIMATE, vintage_before
from shorecount.plans.ingest import load_responses
from shorecount.plans.population import read_stored_totals
from shorecount.releases import FIRST_CENSUS_YEAR_BY_VARIABLE, Release
from shorecount.session import checkpoint
from shorecount.sources import responses
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import publish


def release_backcast(
    inputs: Inputs,
    output: str,
    geography: str = Release.geography,
    vintages: Mapping[str, int] = FIRST_CENSUS_YEAR_BY_VARIABLE,
    census_years: Sequence[int] = Release.census_years,
    base_year: int = Release.base_year,
    census_variables: Sequence[str] = Release.census_variables,
    strict: bool = False,
) -> DataFrame:
    """Publish housing and population for a release with custom geography, vintages and years.

    County totals come from ``county_totals`` if its location is set, otherwise ``county_history``.
    """
    release = Release(geography, vintages, census_years, base_year, census_variables)
    if "county_totals" in inputs.locations:
        totals = inputs.read("county_totals")
    else:
        totals = census.totals_by_year(read_stored_totals(inputs))
    return publish_release(inputs.read("responses"), totals, release, output, strict)


def publish_release(
    raw_responses: DataFrame,
    totals: DataFrame,
    release: Release,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Publish ``geoid, fips, year, housing, population`` from a fetch log and totals by year.

    Responses are quarantined if they lack a code or variable required by the release, or cover a
    finer geography. Counties without a usable response are reported, or raise
    ``IncompleteFetchError`` if ``strict``.
    """
    columns = {
        "decennial": release.census_variables,
        "survey": [f"{code}E" for code in release.counted_vintages()],
    }
    requested_counties = raw_responses.selectExpr(
        "concat(state_code, county_code) AS fips"
    ).distinct()
    classified = load_responses(
        raw_responses, output, columns, requested_counties, strict, release.geography
    )
    units = checkpoint(
        _records_to_units(responses.get_latest_records(classified), release)
    )
    years = release.census_years
    totals = census.totals_from_rows(totals, years)
    estimates = backcast.backcast(
        units, totals, years=years, base_year=release.base_year
    )
    unpivoted = backcast.unpivot_years(estimates, "housing", "population", years=years)
    return publish(unpivoted, f"{output}/release_backcast")


def _records_to_units(records: DataFrame, release: Release) -> DataFrame:
    """Convert records to the ``build_block_groups`` schema, with one vintage per census year."""
    expr_by_code = {
        code: f"survey.entries[{i}]"
        for i, code in enumerate(release.counted_vintages())
    }
    vintage_exprs = [
        f"{' + '.join(['0D', *map(expr_by_code.get, codes)])} AS "
        + POINT_ESTIMATE.format(vintage=vintage_before(year))
        for year, codes in release.first_counted().items()
    ]
    indexed_columns = enumerate(CENSUS_VARIABLES.values())
    census_exprs = [f"decennial.entries[{i}] AS {name}" for i, name in indexed_columns]
    return records.selectExpr(
        "geoid", "fips", "survey IS NOT NULL AS surveyed", *census_exprs, *vintage_exprs
    )
