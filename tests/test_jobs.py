"""End-to-end job tests: published outputs, reports, failure recovery and idempotent reruns."""

import json
import os
from pathlib import Path

import pytest

from shorecount.errors import IncompleteFetchError, UnbalancedSeriesError
from shorecount.operators.population import projection
from shorecount.plans import ingest, national, population, updates
from shorecount.queries import ingest as ingest_queries
from shorecount.queries import ingest_sql, population_sql, steps, steps_sql
from shorecount.queries import population as population_queries
from shorecount.sources import store
from shorecount.sources.inputs import Inputs
from shorecount.sources.workbooks import parse_workbooks, get_latest_totals
from tests.builders import (
    CENSUS_HEADER,
    SURVEY_HEADER,
    YEARS,
    make_census_rows,
    make_survey_rows,
    make_workbook,
)
from tests.support import (
    arrow_table,
    assert_same_rows,
    timestamp_at,
    read_rows,
    run_sql,
    stopping_at,
    write_tables,
)

TOTALS_HEADER = ["FIPS", *(f"{prefix}{year}" for prefix in "hp" for year in YEARS)]


@pytest.fixture(scope="module")
def delivered_totals(spark, damaged_dir):
    parsed_df = parse_workbooks(Inputs(spark, damaged_dir).read("control_workbooks"))
    return get_latest_totals(parsed_df).drop("file_name").toArrow()


@pytest.fixture(scope="module")
def raw_tables(damaged_dir, delivered_totals):
    """Return the raw inputs for the listed counties, converted to the stored table schemas."""
    county_filter = f"WHERE fips IN (SELECT fips FROM ({ingest_sql.SCAN_COUNTY_CODES}))"
    survey, census = (
        run_sql(
            damaged_dir,
            f"SELECT * EXCLUDE (fips, response_id) FROM ({scan_sql}) {county_filter}",
        )
        for scan_sql in (ingest_sql.SCAN_SURVEY, ingest_sql.SCAN_DECENNIAL)
    )
    return {"survey": survey, "census_long": census, "county_history": delivered_totals}


def read_csv_lines(spark, path):
    version_dir = store.get_latest_version(spark, str(path))
    (csv_file,) = Path(version_dir).glob("*.csv")
    return csv_file.read_text().splitlines()


def test_national_backcast(spark, damaged_dir, raw_tables):
    expected = run_sql(damaged_dir, steps_sql.PUBLISHED_POPULATIONS, **raw_tables)
    assert_same_rows(population_queries.national_backcast(spark, damaged_dir), expected)


def test_upper_backcast_publishes_both_files_and_reports(
    spark, damaged_dir, raw_tables, tmp_path
):
    published_df = national.national_backcast_upper(
        Inputs(spark, damaged_dir), str(tmp_path)
    )
    expected = run_sql(damaged_dir, steps_sql.PUBLISHED_UPPER_POPULATIONS, **raw_tables)
    assert_same_rows(published_df, expected)
    header, *lines = read_csv_lines(spark, tmp_path / "populations_upper")
    assert header == "GEOID,FIPS," + ",".join(f"p{year}fin" for year in YEARS)
    assert (
        lines == sorted(lines) and lines[0].startswith("0") and ",NA," in "".join(lines)
    )

    expected_homes = run_sql(
        damaged_dir, f"{population_sql.MOE_UPPER} ORDER BY geoid", **raw_tables
    )
    expected_lines = (
        expected_homes.to_pandas().to_csv(index=False, na_rep="NA").splitlines()
    )
    assert read_csv_lines(spark, tmp_path / "homes_upper") == expected_lines

    report_dirs = tmp_path.glob("reports/*")
    reports = {
        path.name: store.read_published(spark, str(path)) for path in report_dirs
    }
    assert_same_rows(
        reports["unanswered_requests"], run_sql(damaged_dir, ingest_sql.REFETCH_PLAN)
    )
    for name in ("quarantine", "rejected_county_lines", "skipped_workbooks"):
        assert not reports[name].isEmpty()


def test_strict_mode_raises_before_any_write(spark, damaged_dir, tmp_path):
    with pytest.raises(IncompleteFetchError, match="no usable"):
        national.national_backcast(
            Inputs(spark, damaged_dir), str(tmp_path), strict=True
        )
    assert not list(tmp_path.iterdir())


def test_national_backcast_from_raw_files_is_replaced_only_by_successful_rerun(
    spark, tmp_path
):
    def write_file(name, content, minute=0):
        (tmp_path / name).write_bytes(
            content if name.endswith("xlsx") else content.encode()
        )
        os.utime(tmp_path / name, (timestamp_at(minute).timestamp(),) * 2)

    geo_codes = [["01", "001", "000100", group] for group in "12"]
    census_body = [
        CENSUS_HEADER,
        [10, 20, 0, *geo_codes[0]],
        [10, 60, 0, *geo_codes[1]],
    ]
    write_file(
        "counties.txt", "AA,01,001,Made-up County,H1\r\nZZ,72,001,Made-up Island,H1\r\n"
    )
    write_file("z.xlsx", make_workbook([TOTALS_HEADER, [1001, *[20] * 8, *[100] * 8]]))
    write_file("decennial_01_001.json", json.dumps(census_body, indent=1))
    write_file(
        "survey_01_001.json", json.dumps([SURVEY_HEADER, [5] * 20 + geo_codes[0]])
    )
    write_file(
        "survey_01_001_2.json", json.dumps([SURVEY_HEADER, [5] * 20 + geo_codes[1]])
    )
    globs = {
        "county_list": "counties.txt",
        "control_workbooks": "*.xlsx",
        "responses": "*.json",
    }
    inputs = Inputs(
        spark, locations={name: f"{tmp_path}/{glob}" for name, glob in globs.items()}
    )
    output = str(tmp_path / "output")

    def make_expected_rows(county_population):
        shares = [("010010001001", 0.25, 20), ("010010001002", 0.75, 60)]
        return [
            (geoid, "01001", *[county_population * share] * 7, count)
            for geoid, share, count in shares
        ]

    assert_same_rows(
        national.national_backcast(inputs, output, strict=True), make_expected_rows(100)
    )
    original_lines = read_csv_lines(spark, f"{output}/populations")
    write_file(
        "a.xlsx",
        make_workbook([TOTALS_HEADER, [1001, *[20] * 8, *[200] * 8]]),
        minute=1,
    )
    with stopping_at("populations"):
        national.national_backcast(inputs, output)
    assert read_csv_lines(spark, f"{output}/populations") == original_lines
    assert_same_rows(
        national.national_backcast(inputs, output), make_expected_rows(200)
    )


def test_csv_inputs_preserve_leading_zeros_and_reject_mismatched_header(
    spark, tmp_path
):
    inputs = Inputs(spark, locations={"tides": f"{tmp_path}/tides.csv"})
    (tmp_path / "tides.csv").write_text("fips,tide_ft\n01001,2\n01002,NA\n")
    assert_same_rows(inputs.read("tides"), [("01001", 2), ("01002", None)])
    (tmp_path / "tides.csv").write_text("tide_ft,fips\n2,01001\n")
    with pytest.raises(Exception, match="header"):
        inputs.read("tides").collect()
    with pytest.raises(ValueError, match="no location"):
        inputs.read("cells")


def test_unusable_responses_are_quarantined(spark, damaged_dir, tmp_path):
    validated_df = ingest.validate_responses(Inputs(spark, damaged_dir), str(tmp_path))
    unusable_df = validated_df.where("verdict != 'usable'").select(
        "response_id", "verdict"
    )
    quarantine_df = store.read_published(spark, f"{tmp_path}/reports/quarantine")
    assert_same_rows(quarantine_df.select(unusable_df.columns), unusable_df)


def test_conflicting_variables_are_null_and_reported(spark, tmp_path):
    survey_rows = [
        ("a", "B25034_002", 1, 1),
        ("a", "other", None, 1),
        *[("b", "other", 2, 1)] * 2,
    ]
    inputs = Inputs(spark, write_tables(tmp_path, survey=survey_rows))
    homes_df = population.upper_homes(inputs, str(tmp_path))
    assert_same_rows(homes_df.select("geoid", "a2019"), [("a", None), ("b", 3)])
    conflicts_df = store.read_published(spark, f"{tmp_path}/reports/clashing_variables")
    assert_same_rows(conflicts_df, [("a", "a")])


def test_populations_are_sorted_by_geoid(spark, tiny_dir):
    geoids = [row.geoid for row in steps.ordered_populations(spark, tiny_dir).collect()]
    assert geoids == sorted(geoids)


def test_unbalanced_series_is_not_published(spark, tiny_dir, tmp_path, monkeypatch):
    original_series = projection.population_series
    monkeypatch.setattr(
        projection,
        "population_series",
        lambda *tables: original_series(*tables).where("geoid NOT LIKE '%1'"),
    )
    with pytest.raises(UnbalancedSeriesError, match="is off by"):
        population.population_series(Inputs(spark, tiny_dir), str(tmp_path))
    assert not store.get_latest_version(spark, f"{tmp_path}/population_series")


def test_control_workbook_scan_and_upsert(spark, damaged_dir, delivered_totals):
    def get_totals_by_key(**overrides):
        rows = run_sql(
            damaged_dir, population_sql.PARENT_HOUSEHOLD_SIZE, **overrides
        ).to_pylist()
        return {
            (row["fips"], row["year"]): (row["housing"], row["population"])
            for row in rows
        }

    def classify_change(key):
        if key in old and key in new:
            return "unchanged" if old[key] == new[key] else "updated"
        return "kept" if key in old else "inserted"

    old = get_totals_by_key()
    new = get_totals_by_key(county_history=delivered_totals)
    scanned_df = ingest_queries.scan_control_workbooks(spark, damaged_dir).drop(
        "file_name"
    )
    assert_same_rows(scanned_df, [(*key, *totals) for key, totals in new.items()])
    merged = [
        (*key, *totals, *old.get(key, (None, None)), classify_change(key))
        for key, totals in (old | new).items()
    ]
    assert len({row[-1] for row in merged}) == 4
    assert_same_rows(ingest_queries.controls_upsert(spark, damaged_dir), merged)


def test_incremental_refresh_matches_full_backcast_on_merged_totals(
    spark, damaged_dir, delivered_totals
):
    history_rows = read_rows(damaged_dir, "county_history")
    old = {fips: [total or 0 for total in totals] for fips, *totals in history_rows}
    new = {
        fips: totals for fips, *totals in map(dict.values, delivered_totals.to_pylist())
    }
    changed_fips = [fips for fips in new if new[fips] != old.get(fips)]
    merged = arrow_table(
        "county_history", [(fips, *row) for fips, row in (old | new).items()]
    )
    recomputed = run_sql(
        damaged_dir, population_sql.POPULATION_BACKCAST, county_history=merged
    )
    expected_sql = f"""
        SELECT geoid, fips, year, b.population AS old_population, a.population,
               fips IN {changed_fips} AS refreshed
        FROM ({population_sql.POPULATION_BACKCAST}) b JOIN redone a USING (geoid, fips, year)
    """
    refreshed_df = population_queries.backcast_refresh(spark, damaged_dir)
    assert_same_rows(
        refreshed_df, run_sql(damaged_dir, expected_sql, redone=recomputed)
    )


def test_refresh_writes_only_changed_counties(spark, tmp_path):
    def refresh_with_totals(*county_totals):
        sheet = [
            TOTALS_HEADER,
            *([fips, *[4] * 8, *[total] * 8] for fips, total in county_totals),
        ]
        write_tables(
            tmp_path,
            control_workbooks=[("a.xlsx", timestamp_at(0), make_workbook(sheet))],
        )
        refreshed_df = updates.refresh_backcast(
            Inputs(spark, str(tmp_path)), str(tmp_path)
        )
        written_df = spark.read.parquet(
            store.get_latest_version(spark, f"{tmp_path}/backcast")
        )
        population_by_fips = {
            row.fips: row.population
            for row in refreshed_df.where("year = 1940").collect()
        }
        return population_by_fips, {row.fips for row in written_df.collect()}

    write_tables(
        tmp_path,
        survey=make_survey_rows("01001a", [1] * 8)
        + make_survey_rows("01002a", [1] * 8),
        census_long=make_census_rows("01001a", 4, 9, 0)
        + make_census_rows("01002a", 4, 9, 0),
        county_history=[(fips, *[4] * 8, *[8] * 8) for fips in ("01001", "01002")],
    )
    assert refresh_with_totals((1001, 16), (1002, 8)) == (
        pytest.approx({"01001": 16, "01002": 8}),
        {"01001"},
    )
    assert refresh_with_totals((1001, 8), (1002, 8)) == (
        pytest.approx({"01001": 8, "01002": 8}),
        {"01001"},
    )


def test_refresh_inserts_new_block_groups_and_retains_those_missing_from_inputs(
    spark, tmp_path
):
    def refresh(geoids, county_population):
        sheet = [TOTALS_HEADER, [1001, *[4] * 8, *[county_population] * 8]]
        write_tables(
            tmp_path,
            survey=[
                row for geoid in geoids for row in make_survey_rows(geoid, [1] * 8)
            ],
            census_long=[
                row for geoid in geoids for row in make_census_rows(geoid, 4, 9, 0)
            ],
            county_history=[("01001", *[4] * 8, *[8] * 8)],
            control_workbooks=[("a.xlsx", timestamp_at(0), make_workbook(sheet))],
        )
        refreshed_df = updates.refresh_backcast(
            Inputs(spark, str(tmp_path)), str(tmp_path)
        )
        return refreshed_df.where("year = 1940").drop("fips", "year")

    # Synthetic edge cases: null geoids, duplicate rows and a county without totals.
    retained_row = ("01001b", 4, 4, False)
    undefined_row = ("01002a", None, None, False)
    first_df = refresh(
        ["01001a", "01001a", "01001b", "01002a", None], county_population=8
    )
    assert_same_rows(first_df, [("01001a", 4, 4, False), retained_row, undefined_row])
    second_df = refresh(["01001a", "01001c", "01001c", None], county_population=20)
    assert_same_rows(
        second_df,
        [
            ("01001a", 4, 10, True),
            ("01001c", None, 10, True),
            retained_row,
            undefined_row,
        ],
    )
    assert_same_rows(refresh([], county_population=40), second_df)


@pytest.mark.parametrize(
    "job", [updates.upsert_survey, updates.upsert_controls, updates.refresh_backcast]
)
def test_update_recovers_from_interruption_and_is_idempotent(
    spark, tiny_dir, tmp_path, job
):
    inputs = Inputs(spark, tiny_dir)
    output = str(tmp_path / "stopped")
    expected_df = job(inputs, str(tmp_path / "undisturbed"))
    with stopping_at("-changes"):
        job(inputs, output)
    assert_same_rows(job(inputs, output), expected_df)
    assert_same_rows(job(inputs, output), expected_df)
