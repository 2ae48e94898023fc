"""Merge all incoming data into the stored tables and track each source's back-cast impact."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shorecount.domain import CENSUS_VARIABLES, CENSUS_YEARS, TOTAL_COLUMNS
from shorecount.operators.population.backcast import SourcePrefixes, backcast
from shorecount.operators.population.vintages import POINT_ESTIMATE
from shorecount.operators.tables.reshape import to_long
from shorecount.plans import updates
from shorecount.plans.ingest import load_records
from shorecount.plans.population import read_stored_totals, read_stored_units
from shorecount.session import run_concurrently, stored
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import publish

# Maps each output column to the sources for which it uses pre-merge values.
_STAGES = {
    "old_population": SourcePrefixes(survey="old_", census="old_", totals="old_"),
    "after_survey": SourcePrefixes(census="old_", totals="old_"),
    "after_census": SourcePrefixes(totals="old_"),
    "population": SourcePrefixes(),
}


def revise_backcast(inputs: Inputs, output: str) -> DataFrame:
    """Merge the incoming survey, census and totals, and publish the back-cast at each stage.

    ``old_population`` uses the original input tables, ``after_survey`` the merged survey,
    ``after_census`` the merged survey and census, and ``population`` all three merged tables.
    """
    records = stored(load_records(inputs, output), "records")
    run_concurrently(
        inputs.spark,
        lambda: updates.merge_survey(inputs, output, records),
        lambda: updates.merge_census(inputs, output, records),
        lambda: updates.upsert_controls(inputs, output),
    )

    def with_merged_tables(**tables: str) -> Inputs:
        locations = {name: f"{output}/{folder}" for name, folder in tables.items()}
        return replace(inputs, locations={**inputs.locations, **locations})

    # Together, these two pivots cover the pre- and post-merge values of both survey and census.
    new_survey = read_stored_units(with_merged_tables(survey="survey"))
    new_census = read_stored_units(with_merged_tables(census_long="census"))
    census_cols = ["counted", *CENSUS_VARIABLES.values()]
    survey_cols = new_census.drop("geoid", "fips", *census_cols).columns
    units = _add_old_prefix(new_survey, census_cols).join(
        _add_old_prefix(new_census, survey_cols), ["geoid", "fips"], "full"
    )
    old_totals = _add_old_prefix(read_stored_totals(inputs).distinct(), TOTAL_COLUMNS)
    totals = old_totals.join(
        read_stored_totals(with_merged_tables(county_history="controls")),
        "fips",
        "full",
    )

    stage_prefixes = {f"_{name}": prefixes for name, prefixes in _STAGES.items()}
    variants = {
        suffix: prefixes.survey + POINT_ESTIMATE
        for suffix, prefixes in stage_prefixes.items()
    }
    estimates = backcast(
        stored(units, "units"), totals, variants, editions=stage_prefixes
    )
    revised = to_long(
        estimates.filter("surveyed OR counted"),
        ["geoid", "fips"],
        {"year": CENSUS_YEARS},
        **{name: f"population_{name}_{{year}}" for name in _STAGES},
    )
    return publish(revised, f"{output}/backcast_revision")


def _add_old_prefix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({name: f"old_{name}" for name in columns})
