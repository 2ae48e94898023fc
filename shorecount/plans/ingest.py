"""Jobs that ingest a single raw input and report rejected data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from shorecount.errors import IncompleteFetchError, SetupError
from shorecount.operators.tables.joins import filter_by_counties
from shorecount.plans.reports import publish_report
from shorecount.session import checkpoint, stored
from shorecount.sources import county_list, responses, workbooks
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import publish


def listed_counties(inputs: Inputs) -> DataFrame:
    """Read the county code list, excluding territories, without publishing a report."""
    return county_list.extract_county_codes(
        county_list.parse_county_lines(inputs.read("county_list"))
    )


def load_counties(inputs: Inputs, output: str) -> DataFrame:
    """Read the county code list and report its rejected lines."""
    lines = county_list.parse_county_lines(inputs.read("county_list"))
    publish_report(
        county_list.get_rejected_lines(lines), output, "rejected_county_lines"
    )
    return county_list.extract_county_codes(lines)


def load_totals(inputs: Inputs, output: str) -> DataFrame:
    """Read county totals from the workbooks, parsing each once, and report the skipped files."""
    parsed = checkpoint(workbooks.parse_workbooks(inputs.read("control_workbooks")))
    publish_report(workbooks.skipped_workbooks(parsed), output, "skipped_workbooks")
    return workbooks.get_latest_totals(parsed)


def load_records(
    inputs: Inputs, output: str, columns: responses.ProductColumns = responses.PRODUCTS
) -> DataFrame:
    """Load each block group's latest record for the given products and quarantine bad responses."""
    classified = checkpoint(_check_products(inputs.read("responses"), columns))
    publish_report(responses.get_unusable_responses(classified), output, "quarantine")
    return responses.get_latest_records(classified)


def require_complete_fetch(pending_requests: DataFrame) -> None:
    """Raise ``IncompleteFetchError`` if any request is still pending."""
    if request := pending_requests.first():
        raise IncompleteFetchError(
            f"no usable {request.product} page {request.page} for county {request.fips}"
        )


def append_deliveries(inputs: Inputs, output: str, strict: bool = False) -> DataFrame:
    """Publish the latest census and survey values for all counties as one long-format table.

    Listed or requested counties without a usable response are reported. If ``strict``, any such
    county raises ``IncompleteFetchError`` instead, before anything is published.
    """
    requested_counties = inputs.read("responses").select(
        concat("state_code", "county_code")
    )
    counties = (
        listed_counties(inputs).select("fips").union(requested_counties).distinct()
    )
    classified = load_responses(
        inputs.read("responses"), output, responses.PRODUCTS, counties, strict
    )
    values = responses.to_combined_rows(responses.get_latest_records(classified))
    return publish(values, f"{output}/delivered_values")


def extract_variables(
    inputs: Inputs,
    output: str,
    decennial: Sequence[str] = (),
    survey: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Publish the selected decennial and survey columns for block groups in the listed counties.

    A response needs only the selected columns to be usable. Listed counties without one are
    reported. If ``strict``, they raise ``IncompleteFetchError`` before anything is published.
    """
    selected = {"decennial": decennial, "survey": survey}
    columns = {
        product: list(dict.fromkeys(names))
        for product, names in selected.items()
        if names
    }
    if not columns:
        raise SetupError("choose at least one column to extract")
    counties = listed_counties(inputs)
    classified = load_responses(
        inputs.read("responses"), output, columns, counties, strict
    )
    values = filter_by_counties(
        responses.get_latest_values(classified, columns), counties
    )
    return publish(values, f"{output}/extract")


def validate_responses(inputs: Inputs, output: str) -> DataFrame:
    """Validate all responses, quarantine the unusable ones and return a summary."""
    classified = checkpoint(
        responses.classify_responses(inputs.read("responses")).drop("rows")
    )
    publish_report(responses.get_unusable_responses(classified), output, "quarantine")
    return responses.summarize_verdicts(classified)


def refetch_plan(inputs: Inputs, output: str) -> DataFrame:
    """Publish the requests still pending after an interrupted or partially failed fetch."""
    classified = responses.classify_responses(inputs.read("responses"))
    pending_requests = responses.find_pending_requests(
        classified, listed_counties(inputs)
    )
    return publish(pending_requests, f"{output}/open_requests")


def load_responses(
    raw_responses: DataFrame,
    output: str,
    columns: responses.ProductColumns,
    counties: DataFrame,
    strict: bool,
    geography: str = "block group",
) -> DataFrame:
    """Parse each response once and report unusable responses and pending requests.

    If ``strict``, a pending request raises ``IncompleteFetchError`` before anything is reported.
    """
    classified = stored(_check_products(raw_responses, columns, geography), "responses")
    pending_requests = responses.find_pending_requests(classified, counties, columns)
    if strict:
        require_complete_fetch(pending_requests)
    publish_report(pending_requests, output, "unanswered_requests")
    publish_report(responses.get_unusable_responses(classified), output, "quarantine")
    return classified


def _check_products(
    raw_responses: DataFrame,
    columns: responses.ProductColumns,
    geography: str = "block group",
) -> DataFrame:
    product_responses = raw_responses.filter(col("product").isin(*columns))
    return responses.classify_responses(product_responses, columns, geography)
