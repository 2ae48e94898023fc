"""Hourly progress metrics for a nationwide fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shorecount.sources.inputs import Inputs
from shorecount.sources.keyed import KeyedTable
from shorecount.streaming.runner import Pace, run, read_affected_groups

_HOURLY_KEYS = ["product", "hour_start"]


def fetches_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of all processed responses, excluding their bodies."""
    schema = (
        "response_id bigint, product string, hour_start timestamp, state_code string, "
        "county_code string, failed boolean, bytes int"
    )
    return KeyedTable(
        spark, f"{base_dir}/fetches", schema, ["response_id"], _HOURLY_KEYS
    )


def progress_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the hourly metrics table maintained by ``stream_fetch_progress``."""
    schema = (
        "product string, hour_start timestamp, response_count bigint, failed_count bigint, "
        "counties_reached bigint, body_bytes bigint"
    )
    return KeyedTable(spark, f"{base_dir}/progress", schema, _HOURLY_KEYS)


def stream_fetch_progress(
    inputs: Inputs, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain counts of responses, failures and counties reached per product and UTC hour."""
    base_dir = f"{output}/progress_stream"
    fetches = fetches_table(inputs.spark, base_dir)
    progress = progress_table(inputs.spark, base_dir)

    def recompute_affected_hours(batch_df: DataFrame) -> None:
        upserted_df = fetches.upsert(_extract_fetch_metrics(batch_df))
        progress.upsert(
            _aggregate_hourly(read_affected_groups(fetches, upserted_df, _HOURLY_KEYS))
        )

    run(
        inputs.stream("responses", pace.files_per_batch),
        recompute_affected_hours,
        base_dir,
        pace,
    )
    return progress.read()


def _extract_fetch_metrics(batch_df: DataFrame) -> DataFrame:
    """Return deduplicated response metrics, keeping only body sizes to avoid shuffling or storing bodies."""
    return batch_df.selectExpr(
        "response_id",
        "product",
        "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600) AS hour_start",
        "state_code",
        "county_code",
        "NOT http_status <=> 200 AS failed",
        "octet_length(body) AS bytes",
    ).distinct()


def _aggregate_hourly(fetches_df: DataFrame) -> DataFrame:
    counties_reached_sql = (
        "count(DISTINCT state_code, county_code) FILTER (WHERE NOT failed)"
    )
    return fetches_df.groupBy(*_HOURLY_KEYS).agg(
        expr("count(*) AS response_count"),
        expr("count_if(failed) AS failed_count"),
        expr(f"{counties_reached_sql} AS counties_reached"),
        expr("nvl(sum(bytes), 0) AS body_bytes"),
    )
