"""Physical plan tests for scalability: scans, shuffles, pushdown, join strategies and skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from shorecount.operators.population import backcast, census, projection, raking
from shorecount.operators.tables.joins import broadcast_if_few, filter_by_counties
from shorecount.plans import revision, updates
from shorecount.queries import flooding, population
from shorecount.sources import responses
from shorecount.sources.inputs import Inputs
from tests.builders import CENSUS_HEADER, VINTAGE_VARIABLES
from tests.support import assert_same_rows, table

# Simulate large inputs: disable auto-broadcast and lower the AQE size thresholds to kilobytes.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def test_backcast_scans_each_table_once_and_shuffles_wide_rows_once(
    spark, tiny_dir, final_plan
):
    plan = final_plan(population.population_backcast(spark, tiny_dir))
    assert plan.count("FileScan") == 3
    assert re.findall(r"- Exchange hashpartitioning\((\w+)", plan) == ["geoid", "fips"]
    assert not re.search("Window|Python|Arrow|Cartesian|NestedLoop|moe|name", plan)


def test_exposure_backcasts_only_coastal_counties_and_scans_once(
    spark, tiny_dir, final_plan
):
    plan = final_plan(flooding.exposure_historical(spark, tiny_dir))
    assert plan.count("FileScan") == 3 and plan.count("LeftSemi") == 2


def test_exposure_pushes_down_filters_and_prunes_columns(spark, tiny_dir, final_plan):
    plan = final_plan(flooding.exposure_timeline(spark, tiny_dir))
    assert plan.count("FileScan") == 4
    assert (
        "PushedFilters: [In(level_ft" in plan
        and "PushedFilters: [IsNotNull(geoid)" in plan
    )
    assert "EqualTo(variable,P0010001)" in plan
    assert not re.search(
        "Window|Cartesian|NestedLoop|elevation_m|grid_x|published_at", plan
    )


def test_hotspots_apply_window_group_limit_before_shuffle(spark, tiny_dir, final_plan):
    plan = final_plan(flooding.exposure_hotspots(spark, tiny_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_response_bodies_are_parsed_once_for_both_products(spark, tiny_dir, final_plan):
    classified = responses.classify_responses(Inputs(spark, tiny_dir).read("responses"))
    plan = final_plan(
        responses.to_combined_rows(responses.get_latest_records(classified))
    )
    assert (
        plan.count("from_json")
        == plan.count("FileScan")
        == plan.count("- Exchange")
        == 1
    )


@pytest.mark.parametrize(
    ("most", "join"), [(50, "BroadcastHashJoin"), (49, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_row_limit(
    spark, settings, final_plan, most, join
):
    settings(LARGE_INPUT_SETTINGS)
    counties = spark.range(50).selectExpr("printf('%05d', id) AS fips")
    units = spark.range(1000).selectExpr("printf('%06d', id) AS geoid")
    filtered = filter_by_counties(units, broadcast_if_few(counties, most))
    assert join in final_plan(filtered)
    assert filtered.count() == 500


def test_backcast_uses_skew_join_for_large_county(spark, settings, final_plan):
    settings(LARGE_INPUT_SETTINGS)
    units = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "printf('%05d%07d', if(id % 3 = 0, 0, id % 500), id) AS geoid",
        "rand(1) + 1 AS size",
    )
    survey, counts = (
        units.select("geoid", explode(lit(codes)).alias("variable"), "size")
        for codes in (VINTAGE_VARIABLES, CENSUS_HEADER[:3])
    )
    counts = counts.withColumn("value", expr("if(variable = 'P0430001', 0, size)"))
    history = table(
        spark, "county_history", [(f"{n:05d}", *[9] * 16) for n in range(500)]
    )
    estimates = backcast.backcast(
        backcast.build_block_groups(
            survey.withColumnRenamed("size", "estimate"), counts
        ),
        census.county_totals(history),
    )
    # This downstream aggregation by county would stop AQE from splitting a plain join on fips.
    sums = (
        backcast.unpivot_years(estimates, "population")
        .groupBy("fips", "year")
        .sum("population")
    )
    assert "Join(skew=true)" in final_plan(sums)
    historical_totals = [row[2] for row in sums.collect() if row.year < 2010]
    assert historical_totals == pytest.approx([9] * 3500)


def test_both_projection_joins_handle_county_skew(spark, settings, final_plan):
    settings(LARGE_INPUT_SETTINGS)
    history = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(id) AS geoid",
        "string(if(id % 3 = 0, 0, id % 500)) AS fips",
        "rand(1) AS population_1990",
        "rand(2) AS population_2000",
    )
    controls = spark.range(500).selectExpr(
        "string(id) AS fips", "2010 AS year", "9D AS population"
    )
    projected = projection.project(history, controls, years=[1990, 2000])
    assert final_plan(projected).count("Join(skew=true)") == 2


def test_raking_uses_skew_join_for_large_block_group(spark, settings, final_plan):
    settings(LARGE_INPUT_SETTINGS)
    cells = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id AS cell_id",
        "string(if(id % 3 = 0, 0, id % 500)) AS geoid",
        "1D AS area",
        "rand(1) AS population",
    )
    counts = table(
        spark, "geoid string, population double", [(str(n), 7) for n in range(500)]
    )
    raked = raking.rake_cells(cells, counts)
    sums = raked.groupBy("geoid").agg(F.sum("population").alias("population"))
    assert "Join(skew=true)" in final_plan(sums)
    assert_same_rows(sums, counts)


def test_raking_uses_shuffled_hash_join_without_sorting(spark, settings, final_plan):
    settings(LARGE_INPUT_SETTINGS)
    cells = spark.range(100).selectExpr(
        "id AS cell_id", "string(id % 5) AS geoid", "1D AS area", "2D AS population"
    )
    counts = table(
        spark, "geoid string, population double", [(str(n), 60) for n in range(5)]
    )
    raked = raking.rake_cells(cells, counts)
    plan = final_plan(raked)
    assert (
        re.search("ShuffledHashJoin.* BuildRight", plan)
        and "Sort [join_key" not in plan
    )
    assert_same_rows(raked, [(n, str(n % 5), 3) for n in range(100)])


def test_revision_shuffles_once_per_write_and_joins_counties_once(
    spark, tiny_dir, tmp_path, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    revision.revise_backcast(Inputs(spark, tiny_dir), str(tmp_path))
    merge_plans = written_plans["survey"] + written_plans["census"]
    assert [plan.count("Exchange") for plan in merge_plans] == [1] * 4
    assert written_plans["backcast_revision"][0].count("Join [join_key") == 1


def test_refresh_shuffles_block_groups_before_unpivoting_years(
    spark, tiny_dir, tmp_path, settings, written_plans, final_plan
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    refreshed = updates.refresh_backcast(Inputs(spark, tiny_dir), str(tmp_path))
    assert set(
        re.findall(r"Exchange hashpartitioning\((\w+)", final_plan(refreshed))
    ) == {"fips"}
    assert len(written_plans["backcast"]) == 2
    assert all(
        plan.index("stack(") < plan.index("Exchange")
        for plan in written_plans["backcast"]
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
