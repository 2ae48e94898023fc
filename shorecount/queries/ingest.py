"""Queries that read, validate and upsert the raw inputs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shorecount.domain import CENSUS_VARIABLES, SURVEY_VARIABLES
from shorecount.functions import text
from shorecount.operators.population.census import totals_by_year
from shorecount.plans import ingest, updates
from shorecount.session import new_temp_path
from shorecount.sources import responses
from shorecount.sources.inputs import Inputs


def scan_county_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the headerless county code list, excluding territories and malformed lines."""
    output_path = new_temp_path(spark, "scan_county_codes")
    return ingest.load_counties(Inputs(spark, data_dir), output_path)


def scan_control_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return housing and population per county and census year from the latest saved workbook."""
    totals_df = ingest.load_totals(
        Inputs(spark, data_dir), new_temp_path(spark, "scan_workbooks")
    )
    return totals_by_year(totals_df, "file_name")


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each fetched response and quarantine invalid responses."""
    output_path = new_temp_path(spark, "validate_responses")
    return ingest.validate_responses(Inputs(spark, data_dir), output_path)


def scan_decennial(
    spark: SparkSession, data_dir: str, variables: Collection[str] = CENSUS_VARIABLES
) -> DataFrame:
    """Return each block group's latest census record with all ``variables``, in long format."""
    output_path = new_temp_path(spark, "scan_decennial")
    records_df = ingest.load_records(
        Inputs(spark, data_dir), output_path, {"decennial": variables}
    )
    return responses.to_census_rows(records_df, variables)


def scan_survey(
    spark: SparkSession, data_dir: str, variables: Collection[str] = SURVEY_VARIABLES
) -> DataFrame:
    """Return each block group's latest survey estimates and margins of error, in long format."""
    output_path = new_temp_path(spark, "scan_survey")
    columns = responses.get_survey_columns(variables)
    records_df = ingest.load_records(
        Inputs(spark, data_dir), output_path, {"survey": columns}
    )
    return responses.to_survey_rows(records_df, variables)


def extract_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and publish housing units, group quarters, and the newest and oldest vintages."""
    return ingest.extract_variables(
        Inputs(spark, data_dir),
        new_temp_path(spark, "extract_variables"),
        decennial=["H00010001", "P0430001"],
        survey=["B25034_002E", "B25034_010E", "B25034_010M"],
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests needed to complete an interrupted or partially failed national fetch."""
    output_path = new_temp_path(spark, "refetch_plan")
    return ingest.refetch_plan(Inputs(spark, data_dir), output_path)


def survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched values into the stored survey and return each row with its merge outcome."""
    output_path = new_temp_path(spark, "survey_upsert")
    return updates.upsert_survey(Inputs(spark, data_dir), output_path)


def controls_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into the stored county totals and return the new and previous values."""
    output_path = new_temp_path(spark, "controls_upsert")
    return updates.upsert_controls(Inputs(spark, data_dir), output_path)


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place name alongside a copy with repeated whitespace collapsed."""
    names_df = (
        Inputs(spark, data_dir)
        .read("census_long")
        .select("geoid", "name")
        .dropna()
        .distinct()
    )
    return names_df.withColumn("clean_name", text.collapse_spaces("name"))
