"""Population jobs that read the stored survey, census and county tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from shorecount.domain import BASE_YEAR, CENSUS_YEARS
from shorecount.errors import UnbalancedSeriesError
from shorecount.functions.templates import expand_template
from shorecount.operators.population import (
    audits,
    backcast,
    census,
    projection,
    raking,
    reconciling,
    vintages,
)
from shorecount.operators.tables.joins import broadcast_if_few, filter_by_counties
from shorecount.operators.tables.reshape import union_all
from shorecount.plans.reports import publish_report
from shorecount.session import checkpoint
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import publish, publish_csv

_MAX_FILTER_COUNTIES = 32


def read_stored_totals(inputs: Inputs) -> DataFrame:
    """Read the stored totals for each county."""
    return census.county_totals(inputs.read("county_history"))


def read_stored_census(inputs: Inputs) -> DataFrame:
    """Read the stored base-year census count for each block group."""
    return census.census_units(inputs.read("census_long"))


def read_stored_units(inputs: Inputs, margins: bool = False) -> DataFrame:
    """Read the stored survey and census values for each block group."""
    return backcast.build_block_groups(
        inputs.read("survey"), inputs.read("census_long"), margins
    )


def backcast_from_stored(inputs: Inputs, margins: bool = False) -> DataFrame:
    """Compute the back-cast from the stored tables, with one row per block group."""
    return backcast.backcast(
        read_stored_units(inputs, margins), read_stored_totals(inputs)
    )


def read_units_for_counties(inputs: Inputs, counties: DataFrame) -> DataFrame:
    """Read block groups like ``read_stored_units``, filtering to ``counties`` before the pivot.

    ``counties`` should be a checkpointed DataFrame of ``fips`` codes.
    """
    tables = [inputs.read(name, counties) for name in ("survey", "census_long")]
    fips_codes = [row.fips for row in counties.take(_MAX_FILTER_COUNTIES + 1)]
    if len(fips_codes) <= _MAX_FILTER_COUNTIES:
        # Prefix filters are pushed down to Parquet, which skips other counties' row groups.
        prefix_filter = reduce(
            or_, map(col("geoid").startswith, fips_codes), lit(False)
        )
        tables = [df.filter(prefix_filter) for df in tables]
    counties = broadcast_if_few(counties)
    return backcast.build_block_groups(
        *(filter_by_counties(df, counties) for df in tables)
    )


def coastal_backcast(inputs: Inputs, coastal_land: DataFrame) -> DataFrame:
    """Compute the back-cast for coastal counties only; counties are independent of each other."""
    counties = checkpoint(coastal_land.select("fips").distinct())
    return backcast.backcast(
        read_units_for_counties(inputs, counties), read_stored_totals(inputs)
    )


def reconciled_homes(inputs: Inputs) -> DataFrame:
    """Return the stored survey's housing counts by vintage, before and after reconciliation."""
    housing = vintages.survey_units(inputs.read("survey"), margins=True)
    return reconciling.reconcile_survey(housing, read_stored_totals(inputs))


def reconcile_survey(inputs: Inputs, output: str) -> DataFrame:
    """Publish survey housing counts reconciled to the block-group and county totals.

    ``reconciled_survey`` also includes the other estimates and can be any job's ``survey`` input.
    """
    reconciled = publish(reconciled_homes(inputs), f"{output}/reconciled_homes")
    survey = reconciling.with_reconciled_estimates(inputs.read("survey"), reconciled)
    publish(survey, f"{output}/reconciled_survey")
    return reconciled


def write_populations(estimates: DataFrame, path: str) -> DataFrame:
    """Publish a back-cast as CSV with the header GEOID, FIPS, p1940fin to p2010fin."""
    populations = backcast.to_published_layout(estimates)
    renamed = populations.withColumnsRenamed({"geoid": "GEOID", "fips": "FIPS"})
    return publish_csv(renamed, path, order=["FIPS", "GEOID"]).toDF(
        *populations.columns
    )


def build_vintage_table(survey: DataFrame, value: Column, output: str) -> DataFrame:
    """Pivot the survey by vintage and report block groups with conflicting variables."""
    pivoted = checkpoint(vintages.pivot_vintages(survey, value))
    publish_report(
        pivoted.filter("clash").select("geoid", "fips"), output, "clashing_variables"
    )
    return pivoted.drop("clash")


def upper_homes(inputs: Inputs, output: str) -> DataFrame:
    """Publish each block group's housing estimate plus margin of error, by vintage."""
    pivoted = build_vintage_table(inputs.read("survey"), expr("estimate + moe"), output)
    return publish_csv(pivoted, f"{output}/homes_upper", order=["geoid"])


def population_grid(inputs: Inputs, output: str) -> DataFrame:
    """Publish the population grid, scaled to each block group's census count."""
    grid = raking.rake_cells(inputs.read("cells"), read_stored_census(inputs))
    return publish(grid, f"{output}/population_grid")


def population_series(inputs: Inputs, output: str) -> DataFrame:
    """Publish 1940-2100 block-group housing and population, validated against county totals."""
    future_controls = inputs.read("future_controls")
    past_controls = census.totals_by_year(read_stored_totals(inputs))
    controls = union_all(
        past_controls.filter(f"year < {BASE_YEAR}"),
        future_controls.filter(f"year > {BASE_YEAR}"),
    )
    estimates = backcast_from_stored(inputs).select(
        "geoid",
        "fips",
        *expand_template("housing_{year}", year=CENSUS_YEARS),
        *expand_template("population_{year}", year=CENSUS_YEARS),
    )
    return publish(
        projection.population_series(checkpoint(estimates), future_controls),
        f"{output}/population_series",
        check=lambda series: require_balance(series, controls),
    )


def require_balance(series: DataFrame, controls: DataFrame) -> None:
    """Raise ``UnbalancedSeriesError`` if any county-year sum differs from its control total."""
    audit = audits.control_total_audit(series, controls)
    # Allow for floating-point error, which accumulates when summing many block groups.
    mismatch = audit.filter("abs(gap) > 1e-9 * abs(control_population)").first()
    if mismatch is not None:
        raise UnbalancedSeriesError(
            f"county {mismatch.fips} is off by {mismatch.gap} people in {mismatch.year}"
        )
