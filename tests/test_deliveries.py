"""Tests for extracting, appending and merging deliveries, and bucket pruning on small batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shorecount.errors import IncompleteFetchError
from shorecount.plans import ingest, population, revision, updates
from shorecount.queries import ingest as ingest_queries
from shorecount.sources.inputs import SCHEMAS, Inputs
from shorecount.sources.keyed import COUNTY_BUCKET_KEYS, KeyedTable
from shorecount.sources.store import read_published
from shorecount.streaming.deliveries import stream_backcast, stream_survey
from shorecount.streaming.flooding import stream_flooded_population
from shorecount.streaming.progress import stream_fetch_progress
from tests.builders import (
    CENSUS_HEADER,
    SURVEY_HEADER,
    make_census_rows,
    make_response,
    make_survey_rows,
    make_workbook,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_rows,
    stopping_at,
    write_tables,
)
from tests.test_jobs import TOTALS_HEADER

GEOGRAPHY_CODES = ["01", "001", "000100", "1"]
FIRST, SECOND, THIRD = (f"01001000100{group}" for group in "123")


@pytest.fixture
def delivery(tmp_path):
    """Write new census, survey and control data for one county and a failed fetch for another."""
    census_body = [
        CENSUS_HEADER,
        [10, 60, 0, *GEOGRAPHY_CODES],
        [1, 5, 0, *GEOGRAPHY_CODES[:3], "3"],
    ]
    return write_tables(
        tmp_path / "tables",
        county_list=[(1, "AA,01,001,One,H1"), (2, "AA,01,002,Two,H1")],
        responses=[
            make_response(1, census_body),
            make_response(2, [SURVEY_HEADER, [3] * 20 + GEOGRAPHY_CODES], "survey"),
            make_response(3, None, fips="01002", status=500),
        ],
        control_workbooks=[
            (
                "a.xlsx",
                timestamp_at(0),
                make_workbook([TOTALS_HEADER, [1001, *[200] * 16]]),
            )
        ],
        survey=make_survey_rows(FIRST, [1] * 8) + make_survey_rows(SECOND, [1] * 8),
        census_long=make_census_rows(FIRST, 10, 20, 0)
        + make_census_rows(SECOND, 10, 20, 0) * 2,
        county_history=[("01001", *[20] * 8, *[100] * 8)],
    )


def test_failed_fetch_is_reported_or_raises_in_strict_mode(spark, delivery, tmp_path):
    inputs = Inputs(spark, delivery)
    output = tmp_path / "output"
    with pytest.raises(IncompleteFetchError, match="01002"):
        ingest.append_deliveries(inputs, str(output), strict=True)
    with pytest.raises(IncompleteFetchError, match="survey page 1 for county 01002"):
        ingest.extract_variables(
            inputs, str(output), survey=["B25034_002E"], strict=True
        )
    assert not output.exists()

    assert ingest.append_deliveries(inputs, str(output)).count() == 2 * 3 + 10
    unanswered_df = read_published(spark, f"{output}/reports/unanswered_requests")
    expected = [("decennial", "01002", 1), ("survey", "01002", 0)]
    assert_same_rows(unanswered_df.select("product", "fips", "attempts"), expected)
    assert (
        read_published(spark, f"{output}/reports/quarantine").first().response_id == 3
    )


def test_scans_accept_custom_variables(spark, tmp_path):
    body = [
        ["X2", "X1", "X1E", "X1M", *CENSUS_HEADER[3:]],
        [2, 1, 7, -5, *GEOGRAPHY_CODES],
    ]
    data_dir = write_tables(
        tmp_path, responses=[make_response(1, body), make_response(2, body, "survey")]
    )
    census_df = ingest_queries.scan_decennial(spark, data_dir, ["X1", "X2"])
    assert_same_rows(census_df.select("variable", "value"), [("X1", 1), ("X2", 2)])
    survey_df = ingest_queries.scan_survey(spark, data_dir, ["X1"])
    assert_same_rows(survey_df, [(FIRST, "01001", "X1", 7, None, 2)])


def test_each_merge_revises_backcast_after_interrupted_run(spark, delivery, tmp_path):
    inputs = Inputs(spark, delivery)
    output = str(tmp_path / "output")
    with stopping_at("census/00000002"):
        revision.revise_backcast(inputs, output)
    # The first two block groups' weights go from 1:1 to 3:1 to 9:1, then the county total doubles.
    assert_same_rows(
        revision.revise_backcast(inputs, output)
        .filter("year IN (1970, 2010)")
        .drop("fips"),
        [
            (FIRST, 1970, 50, 75, 90, 180),
            (SECOND, 1970, 50, 25, 10, 20),
            (THIRD, 1970, None, None, None, None),
            (FIRST, 2010, 20, 20, 60, 60),
            (SECOND, 2010, 20, 20, 20, 20),
            (THIRD, 2010, None, None, 5, 5),
        ],
    )


def test_block_group_is_excluded_from_stages_before_its_insert(
    spark, delivery, tmp_path
):
    # Synthetic edge cases: a null geoid, and a county whose totals have not been loaded yet.
    survey_rows = [*make_survey_rows(SECOND, [1] * 8), (None, "B25034_010", 1, 1)]
    write_tables(Path(delivery), survey=survey_rows)
    inputs = Inputs(spark, delivery)

    def compute_1970_revisions(output):
        revised_df = revision.revise_backcast(inputs, str(tmp_path / output))
        return revised_df.filter("year = 1970").drop("fips", "year")

    undefined_row = (THIRD, None, None, None, None)
    expected = [(FIRST, None, 75, 90, 180), (SECOND, 100, 25, 10, 20), undefined_row]
    assert_same_rows(compute_1970_revisions("with totals"), expected)
    write_tables(Path(delivery), county_history=[])
    expected = [
        (FIRST, None, None, None, 180),
        (SECOND, None, None, None, 20),
        undefined_row,
    ]
    assert_same_rows(compute_1970_revisions("without totals"), expected)


def test_upsert_keeps_null_keys_and_conflicts_and_drops_duplicates(
    spark, delivery, tmp_path
):
    housing_var, population_var, quarters_var = CENSUS_HEADER[:3]
    # Synthetic census data with null keys, exact duplicates and conflicting rows.
    rows_with_nulls = [
        (None, population_var, 1),
        (None, population_var, 2),
        (FIRST, None, 3),
        (SECOND, housing_var, None),
    ]
    matched_rows = [
        (FIRST, housing_var, 10),
        (FIRST, housing_var, 11),
        (FIRST, population_var, None),
    ]
    census_rows = [
        (geoid, None, variable, value)
        for geoid, variable, value in rows_with_nulls + matched_rows
    ]
    write_tables(Path(delivery), census_long=census_rows * 2)
    updates.upsert_census(Inputs(spark, delivery), str(tmp_path))
    expected = [
        *((*row, row[-1], "kept") for row in rows_with_nulls),
        (FIRST, housing_var, 10, 10, "unchanged"),
        (FIRST, housing_var, 10, 11, "updated"),
        (FIRST, population_var, 60, None, "updated"),
        (FIRST, quarters_var, 0, None, "inserted"),
        *(
            (THIRD, *count, None, "inserted")
            for count in [(housing_var, 1), (population_var, 5), (quarters_var, 0)]
        ),
    ]
    assert_same_rows(updates.census_table(spark, str(tmp_path)).read(), expected)
    write_tables(Path(delivery), responses=[])
    updates.upsert_census(Inputs(spark, delivery), str(tmp_path))
    assert_same_rows(updates.census_table(spark, str(tmp_path)).read(), expected)


@pytest.fixture
def buckets_read(monkeypatch):
    """Record the number of buckets scanned by each read of a bucketed table."""
    bucket_counts, original_read = [], KeyedTable.read

    def read_spy(table, near=None):
        df = original_read(table, near)
        if table.bucket_by:
            bucket_counts.append(
                len({Path(file).parent.name for file in df.inputFiles()})
            )
        return df

    monkeypatch.setattr(KeyedTable, "read", read_spy)
    return bucket_counts


@pytest.mark.parametrize(
    ("job", "name", "reads"),
    [
        (stream_survey, "responses", 1),
        (stream_backcast, "responses", 2),
        (stream_fetch_progress, "responses", 1),
        (stream_flooded_population, "flooded", 3),
    ],
)
def test_single_row_batch_reads_one_bucket(
    spark, sample_dir, tmp_path, buckets_read, job, name, reads
):
    land_cell_ids = [row[0] for row in read_rows(sample_dir, "cells") if row[1]]
    filters_by_table = {
        "responses": [
            ("product", "=", "survey"),
            ("body", ">=", "[["),
            ("http_status", "=", 200),
        ],
        "flooded": [("level_ft", "=", 3), ("cell_id", "in", land_cell_ids)],
    }
    rows = pq.read_table(f"{sample_dir}/{name}.parquet", filters=filters_by_table[name])
    inputs = Inputs(spark, sample_dir, {name: f"{tmp_path}/*.parquet"})
    for batch_id, batch in enumerate([rows, rows[:1]]):
        pq.write_table(batch, tmp_path / f"{batch_id}.parquet")
        buckets_read.clear()
        job(inputs, str(tmp_path))
    # Allow one extra read for the full result, which the job returns as an unevaluated DataFrame.
    assert buckets_read[:reads] == [1] * reads and len(buckets_read) <= reads + 1


def test_single_county_reads_one_bucket_per_upserted_input(
    spark, sample_dir, tmp_path, buckets_read
):
    unbucketed_inputs = Inputs(spark, sample_dir)
    paths = {name: f"{tmp_path}/{name}" for name in ("survey", "census_long")}
    for name, path in paths.items():
        table = KeyedTable(
            spark, path, SCHEMAS[name], ["geoid", "variable"], COUNTY_BUCKET_KEYS
        )
        table.upsert(unbucketed_inputs.read(name).distinct())
    county_df = spark.sql("SELECT '07001' AS fips")
    actual = population.read_units_for_counties(
        Inputs(spark, sample_dir, paths), county_df
    ).collect()
    assert buckets_read == [1, 1]
    assert actual and set(actual) == set(
        population.read_units_for_counties(unbucketed_inputs, county_df).collect()
    )


def test_refreshing_one_county_reads_one_bucket(
    spark, sample_dir, tmp_path, buckets_read
):
    workbook_row = (
        "a.xlsx",
        timestamp_at(0),
        make_workbook([TOTALS_HEADER, [7001, *[200] * 16]]),
    )
    path = f"{write_tables(tmp_path, control_workbooks=[workbook_row])}/control_workbooks.parquet"
    updates.refresh_backcast(
        Inputs(spark, sample_dir, {"control_workbooks": path}), str(tmp_path)
    )
    assert buckets_read == [1, 3]
