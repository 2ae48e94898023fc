"""National back-cast pipeline, from the raw county list, workbooks and responses to CSV output."""

from pyspark.sql import DataFrame

from shorecount.domain import SURVEY_VARIABLES, TOTAL_VARIABLE, VINTAGES
from shorecount.functions.templates import expand_template
from shorecount.operators.population import backcast
from shorecount.operators.population.vintages import UPPER_ESTIMATE
from shorecount.operators.tables.joins import filter_by_counties
from shorecount.plans.ingest import load_totals, require_complete_fetch
from shorecount.plans.population import write_populations
from shorecount.plans.reports import publish_report
from shorecount.session import checkpoint, run_concurrently, stored
from shorecount.sources import county_list, responses
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import publish_csv


def national_backcast(inputs: Inputs, output: str, strict: bool = False) -> DataFrame:
    """Publish the population of every block group in the listed counties from 1940 to 2010.

    Counties without a usable response are reported. If ``strict``, any such county raises
    ``IncompleteFetchError`` instead, before anything is written to ``output``.
    """
    units, totals = _load(inputs, output, strict)
    return write_populations(backcast.backcast(units, totals), f"{output}/populations")


def national_backcast_upper(
    inputs: Inputs, output: str, strict: bool = False
) -> DataFrame:
    """Publish upper-bound housing counts (estimate plus margin of error) and their back-cast."""
    units, totals = _load(inputs, output, strict)
    labels = (SURVEY_VARIABLES[TOTAL_VARIABLE], *VINTAGES)
    housing = units.filter("surveyed").selectExpr(
        "geoid",
        "fips",
        *expand_template(UPPER_ESTIMATE + " AS {vintage}", vintage=labels),
    )
    publish_csv(housing, f"{output}/homes_upper", order=["geoid"])
    estimates = backcast.backcast(units, totals, backcast.UPPER)
    return write_populations(estimates, f"{output}/populations_upper")


def _load(inputs: Inputs, output: str, strict: bool) -> tuple[DataFrame, DataFrame]:
    """Load the listed counties' block groups and the county totals, and publish all reports."""
    lines = county_list.parse_county_lines(inputs.read("county_list"))
    counties = county_list.extract_county_codes(lines)
    classified = stored(
        responses.classify_responses(inputs.read("responses")), "responses"
    )
    pending_requests = responses.find_pending_requests(classified, counties)
    if strict:
        require_complete_fetch(pending_requests)

    def load_listed_units() -> DataFrame:
        units = responses.to_block_groups(responses.get_latest_records(classified))
        return checkpoint(filter_by_counties(units, counties))

    units, totals, *_ = run_concurrently(
        inputs.spark,
        load_listed_units,
        lambda: load_totals(inputs, output),
        lambda: publish_report(pending_requests, output, "unanswered_requests"),
        lambda: publish_report(
            responses.get_unusable_responses(classified), output, "quarantine"
        ),
        lambda: publish_report(
            county_list.get_rejected_lines(lines), output, "rejected_county_lines"
        ),
    )
    return units, totals
