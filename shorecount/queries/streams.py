"""Streaming queries that process all available input and then return their output table."""

from pyspark.sql import DataFrame, SparkSession

from shorecount.session import new_temp_path
from shorecount.sources.inputs import Inputs
from shorecount.streaming import deliveries, flooding, progress


def stream_survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of responses into the long-format survey table."""
    output_path = new_temp_path(spark, "stream_survey_ingest")
    return deliveries.stream_survey(Inputs(spark, data_dir), output_path)


def stream_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the backcast per county as census and survey responses arrive."""
    output_path = new_temp_path(spark, "stream_backcast")
    return deliveries.stream_backcast(Inputs(spark, data_dir), output_path)


def stream_fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, failures and fetched counties per product and hour of a running fetch."""
    output_path = new_temp_path(spark, "stream_fetch_progress")
    return progress.stream_fetch_progress(Inputs(spark, data_dir), output_path)


def stream_flooded_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update flooded area and population per county and water level as layers are published."""
    output_path = new_temp_path(spark, "stream_flooded_population")
    return flooding.stream_flooded_population(Inputs(spark, data_dir), output_path)
