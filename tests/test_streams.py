"""Tests that streaming results are independent of input order, batching and restarts."""

import json
import os

import pyarrow.parquet as pq
import pytest

from shorecount.queries import ingest_sql, streams_sql
from shorecount.sources.inputs import Inputs
from shorecount.sources.keyed import BUCKETS_SETTING
from shorecount.streaming import deliveries
from shorecount.streaming.flooding import grid_table, stream_flooded_population
from shorecount.streaming.progress import stream_fetch_progress
from shorecount.streaming.runner import Pace
from tests.builders import SURVEY_HEADER
from tests.support import assert_same_rows, timestamp_at, run_sql, stopping_at

# Job -> (source table, table whose write is interrupted, SQL for the expected result).
STREAM_JOB_SPECS = {
    deliveries.stream_survey: (
        "responses",
        "records",
        streams_sql.STREAM_SURVEY_INGEST,
    ),
    deliveries.stream_backcast: (
        "responses",
        "populations",
        streams_sql.STREAM_BACKCAST,
    ),
    stream_fetch_progress: ("responses", "progress", streams_sql.STREAM_FETCH_PROGRESS),
    stream_flooded_population: (
        "flooded",
        "totals",
        streams_sql.STREAM_FLOODED_POPULATION,
    ),
}
TIMESTAMP_COLUMNS = {"responses": "fetched_at", "flooded": "published_at"}

parametrize_stream_jobs = pytest.mark.parametrize(
    "job", STREAM_JOB_SPECS, ids=lambda job: job.__name__
)


@parametrize_stream_jobs
def test_stream_handles_reverse_order_duplicates_restart_and_late_file(
    spark, sample_dir, tmp_path, job
):
    source, interrupted_table, expected_sql = STREAM_JOB_SPECS[job]
    rows = pq.read_table(f"{sample_dir}/{source}.parquet").sort_by(
        [(TIMESTAMP_COLUMNS[source], "descending")]
    )
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    chunk_size = len(rows) // 3
    landing_dir.mkdir()
    inputs = Inputs(spark, sample_dir, {source: str(landing_dir)})
    trigger = Pace(files_per_batch=1)

    def write_landing_file(chunk, day):
        pq.write_table(chunk, landing_dir / f"{day}.parquet")
        os.utime(
            landing_dir / f"{day}.parquet",
            (timestamp_at(day * 24 * 60).timestamp(),) * 2,
        )

    write_landing_file(rows[:chunk_size], day=40)
    write_landing_file(rows[chunk_size // 2 : 2 * chunk_size], day=41)
    with stopping_at(interrupted_table, after=1):
        job(inputs, output_dir, trigger)
    # A file copied in with an old modification time must still be processed as new input.
    write_landing_file(rows[2 * chunk_size - 5 :], day=0)
    assert_same_rows(
        job(inputs, output_dir, trigger), run_sql(sample_dir, expected_sql)
    )


@parametrize_stream_jobs
def test_stream_without_input_returns_no_rows(spark, sample_dir, tmp_path, job):
    (tmp_path / "landing").mkdir()
    inputs = Inputs(
        spark, sample_dir, {STREAM_JOB_SPECS[job][0]: str(tmp_path / "landing")}
    )
    assert_same_rows(job(inputs, str(tmp_path / "output")), [])


def test_invalid_responses_are_quarantined_once(spark, damaged_dir, tmp_path):
    rows = pq.read_table(f"{damaged_dir}/responses.parquet")
    for file_stem in ("first", "second"):
        pq.write_table(rows, tmp_path / f"{file_stem}.parquet")
    inputs = Inputs(spark, locations={"responses": f"{tmp_path}/*.parquet"})
    deliveries.stream_survey(inputs, str(tmp_path), Pace(files_per_batch=1))
    quarantine_df = deliveries.quarantine_table(
        spark, f"{tmp_path}/survey_stream"
    ).read()
    expected_sql = f"""
        SELECT response_id, verdict FROM ({ingest_sql.VALIDATE_RESPONSES})
        WHERE product = 'survey' AND verdict != 'usable'
    """
    assert_same_rows(
        quarantine_df.select("response_id", "verdict"),
        run_sql(damaged_dir, expected_sql),
    )


def test_saved_response_files_can_be_streamed(spark, tmp_path):
    inputs = Inputs(spark, locations={"responses": f"{tmp_path}/*.json"})
    for county, housing_units in [("001", 5), ("002", 7)]:
        body = [SURVEY_HEADER, [housing_units] * 20 + ["01", county, "000100", "1"]]
        (tmp_path / f"survey_01_{county}.json").write_text(json.dumps(body, indent=1))
        result_df = deliveries.stream_survey(inputs, str(tmp_path))
    assert_same_rows(
        result_df.select("fips", "estimate").distinct(), [("01001", 5), ("01002", 7)]
    )


def test_single_county_read_prunes_most_of_grid(spark, settings, tmp_path):
    settings({BUCKETS_SETTING: "16"})
    cells_df = spark.range(400_000).selectExpr(
        "id AS cell_id", "string(id DIV 3000) AS fips", "1D AS area", "1D AS population"
    )
    grid = grid_table(spark, str(tmp_path))
    grid.upsert(cells_df)
    pruned_df = grid.read(near=cells_df.filter("fips = '51'").select("cell_id"))
    assert (
        pruned_df.filter("fips = '51'").count() == 3000
        and pruned_df.count() < 400_000 / 4
    )
