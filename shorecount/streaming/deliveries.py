"""Incrementally update the survey table and the back-cast as responses arrive in any order."""

from pyspark.sql import DataFrame, SparkSession

from shorecount.functions.templates import for_each
from shorecount.operators.population.backcast import backcast, unpivot_years
from shorecount.plans.population import read_stored_totals
from shorecount.session import checkpoint
from shorecount.sources import responses
from shorecount.sources.inputs import SCHEMAS, Inputs
from shorecount.sources.keyed import KeyedTable
from shorecount.streaming.runner import Pace, run, read_affected_groups


def records_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a stream's table of the latest delivery per product and block group."""
    return KeyedTable(
        spark, f"{folder}/records", responses.RECORD_SCHEMA, ["geoid"], ["fips"]
    )


def quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a stream's table of unusable responses."""
    schema = f"{SCHEMAS['responses']}, verdict string"
    return KeyedTable(
        spark, f"{folder}/quarantine", schema, ["response_id"], ["state_code"]
    )


def populations_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the back-cast table maintained by ``stream_backcast``."""
    schema = "geoid string, fips string, year int, population double"
    return KeyedTable(
        spark, f"{folder}/populations", schema, ["geoid", "year"], ["fips"]
    )


def stream_survey(inputs: Inputs, output: str, pace: Pace = Pace()) -> DataFrame:
    """Incrementally update the survey table as responses arrive."""
    folder = f"{output}/survey_stream"
    stream = inputs.stream("responses", pace.files_per_batch).filter(
        "product = 'survey'"
    )
    run(stream, lambda batch_df: _upsert_batch(batch_df, folder), folder, pace)
    return responses.to_survey_rows(records_table(inputs.spark, folder).read())


def stream_backcast(inputs: Inputs, output: str, pace: Pace = Pace()) -> DataFrame:
    """Update the back-cast by recomputing the counties affected by each batch of responses."""
    folder = f"{output}/backcast_stream"
    populations = populations_table(inputs.spark, folder)

    def recompute_counties(batch_df: DataFrame) -> None:
        upserted_df = _upsert_batch(batch_df, folder)
        records = read_affected_groups(
            records_table(inputs.spark, folder), upserted_df, ["fips"]
        )
        estimates = backcast(
            checkpoint(responses.to_block_groups(records)), read_stored_totals(inputs)
        )
        # Block groups are never deleted from the records, so this replaces all the counties' rows.
        populations.upsert(unpivot_years(estimates, "population"))

    run(
        inputs.stream("responses", pace.files_per_batch),
        recompute_counties,
        folder,
        pace,
    )
    return populations.read()


def _upsert_batch(batch_df: DataFrame, folder: str) -> DataFrame:
    """Quarantine a batch's unusable responses, upsert the rest, and return the affected records."""
    classified_df = checkpoint(responses.classify_responses(batch_df))
    quarantine_table(batch_df.sparkSession, folder).upsert(
        responses.get_unusable_responses(classified_df)
    )

    table = records_table(batch_df.sparkSession, folder)
    products = responses.PRODUCTS
    incoming_df = responses.get_latest_records(classified_df)
    stored_exprs = for_each("{name} AS stored_{name}", name=products)
    joined_df = incoming_df.join(
        table.read(near=incoming_df).select("geoid", *stored_exprs), "geoid", "left"
    )
    latest_exprs = for_each("greatest({name}, stored_{name}) AS {name}", name=products)
    return table.upsert(joined_df.select("geoid", "fips", *latest_exprs))
